"""The star warehouse as a set of DataFrames built from the ten source tables.

``build_warehouse`` returns lazy DataFrames.  ``stored_warehouse`` writes each
table when it is first used, builds the next layer from what was written, and
serves all later reports from there while the source files stay the same.  The
full reload in :mod:`carestar.sources.warehouse` writes the same frames as
catalog tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions as D
from ..operators import facts as L
from ..session import new_work_path
from ..sources.schemas import SOURCE_TABLES
from ..sources.tables import read_source_tables, table_path

DEFAULT_AS_OF = dt.date(2025, 1, 1)

DIMENSION_TABLES = (
    "dim_date",
    "dim_patient",
    "dim_specialty",
    "dim_department",
    "dim_provider",
    "dim_encounter_type",
    "dim_diagnosis",
    "dim_procedure",
)


class LazyFrames(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, each built on first access."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._builders[name]()
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_dimensions(src: Mapping[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> LazyFrames:
    return LazyFrames(
        {
            "dim_date": lambda: D.dim_date(D.date_bounds(src["encounters"], src["billing"], src["encounter_procedures"])),
            "dim_patient": lambda: D.dim_patient(src["patients"], as_of),
            "dim_specialty": lambda: D.dim_specialty(src["specialties"]),
            "dim_department": lambda: D.dim_department(src["departments"]),
            "dim_provider": lambda: D.dim_provider(src["providers"]),
            "dim_encounter_type": lambda: D.dim_encounter_type(src["encounters"]),
            "dim_diagnosis": lambda: D.dim_diagnosis(src["diagnoses"]),
            "dim_procedure": lambda: D.dim_procedure(src["procedure_codes"]),
        }
    )


def build_fact(src: Mapping[str, DataFrame], dims: Mapping[str, DataFrame], keys: DataFrame | None = None) -> DataFrame:
    return L.fact_encounters(
        src["encounters"], dims, src["encounter_diagnoses"], src["encounter_procedures"], src["billing"], keys
    )


def build_warehouse(
    src: Mapping[str, DataFrame],
    as_of: dt.date = DEFAULT_AS_OF,
    keep: Callable[[str, DataFrame], DataFrame] | None = None,
) -> LazyFrames:
    """All eleven warehouse tables, keyed by table name, each built when first used.

    ``keep`` may store a table and return it as read back; layers above are
    then built from the stored one.
    """
    kept = keep or (lambda name, df: df)
    built = build_dimensions(src, as_of)
    dims = LazyFrames({name: (lambda n=name: kept(n, built[n])) for name in DIMENSION_TABLES})
    builders: dict[str, Callable[[], DataFrame]] = {name: (lambda n=name: dims[n]) for name in DIMENSION_TABLES}
    lazy_keys = LazyFrames({"keys": lambda: L.fact_keys(src["encounters"], dims)})
    fact = LazyFrames({"fact": lambda: kept("fact_encounters", build_fact(src, dims, lazy_keys["keys"]))})
    keys = (lambda: fact["fact"]) if keep else (lambda: lazy_keys["keys"])
    builders["fact_encounters"] = lambda: fact["fact"]
    builders["bridge_encounter_diagnoses"] = lambda: kept(
        "bridge_encounter_diagnoses", L.bridge_diagnoses(src["encounter_diagnoses"], keys(), dims["dim_diagnosis"])
    )
    builders["bridge_encounter_procedures"] = lambda: kept(
        "bridge_encounter_procedures", L.bridge_procedures(src["encounter_procedures"], keys(), dims["dim_procedure"])
    )
    return LazyFrames(builders)


def source_version(spark: SparkSession, location: str) -> int:
    """A number that changes when any file of the source tables is added, removed or rewritten.

    Files are listed, not read.
    """
    paths = [table_path(location, name) for name in SOURCE_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", "modificationTime").agg(F.expr("coalesce(bit_xor(xxhash64(*)), 0)")).first()[0]


_STORED: dict[tuple[str, str, dt.date], tuple[int, LazyFrames]] = {}


def stored_warehouse(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> LazyFrames:
    """The warehouse of the tables at ``location``, written below the shared working folder.

    A table is written once per session and set of source files.  A changed
    file makes the next call start a new warehouse in a new folder.
    """
    src = read_source_tables(spark, location)
    key, version = (spark.sparkContext.applicationId, location, as_of), source_version(spark, location)
    if key not in _STORED or _STORED[key][0] != version:
        folder = new_work_path(spark, "warehouse")

        def keep(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        _STORED[key] = (version, build_warehouse(src, as_of, keep))
    return _STORED[key][1]
