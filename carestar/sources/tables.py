"""Typed reads of the source and feed tables.

Tables are Parquet, one dataset per table named ``<table>.parquet`` below a
location.  Each read uses the declared schema; a column that is missing or
stored with another type fails the read instead of coming back as NULLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import FEED_SCHEMAS, SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _declared(name: str) -> T.StructType:
    if name in SOURCE_SCHEMAS:
        return SOURCE_SCHEMAS[name]
    return FEED_SCHEMAS[name]


def check_stored_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _stored_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The schema of all files of a table; files that disagree on a type are a mismatch."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except (AnalysisException, SparkRuntimeException) as error:
        if error.getCondition() and "MERGE_SCHEMA" in error.getCondition():
            raise SchemaMismatch(f"{name}: files disagree on a column's type") from error
        raise


def read_table(spark: SparkSession, location: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one source or feed table with its declared columns and types.

    Every call compares the declared schema with the stored one, merged over
    all files by executors, so a replaced table or one file with another type
    fails the read.  A column that only some of the files lack reads as NULL there.
    """
    declared = _declared(name)
    path = table_path(location, name)
    if check:
        check_stored_schema(_stored_schema(spark, path, name), declared, name)
    return spark.read.schema(declared).parquet(path)


class SourceTables(Mapping[str, DataFrame]):
    """The source tables of a location, each read and checked on first use."""

    def __init__(self, spark: SparkSession, location: str, names: tuple[str, ...] = SOURCE_TABLES, check: bool = True):
        self._spark = spark
        self._location = location
        self._names = names
        self._check = check
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self._spark, self._location, name, check=self._check)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_source_tables(spark: SparkSession, location: str, *, check: bool = True) -> SourceTables:
    """The ten normalized source tables, keyed by table name, read on first use."""
    return SourceTables(spark, location, check=check)


def source_scan(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each table as read, nothing dropped or merged.

    One aggregate per table, unioned, so all counts come back from one job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_source_schemas(spark: SparkSession, location: str) -> None:
    """Raise SchemaMismatch unless every source table stores its declared columns and types."""
    for name in SOURCE_TABLES:
        read_table(spark, location, name)
