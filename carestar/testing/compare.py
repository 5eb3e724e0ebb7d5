"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Both sides are brought to plain Python values (decimals as exact strings,
dates and timestamps as ISO text, floats rounded) and compared as multisets
of rows, or in order when the result's order is part of its meaning.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_tables(location: str):
    """A DuckDB connection with every ``<name>.parquet`` at ``location`` as a view ``<name>``."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(location, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v: object) -> object:
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v, "f").rstrip("0").rstrip(".")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, normalise([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalise(cur.fetchall())


def diff(spark_side: tuple[list[str], list[tuple]], sql_side: tuple[list[str], list[tuple]], ordered: bool = False) -> str:
    """Empty when equal; otherwise a short description of the first differences."""
    scols, srows = spark_side
    qcols, qrows = sql_side
    if scols != qcols:
        return f"columns differ: {scols} vs {qcols}"
    if ordered:
        for i, (a, b) in enumerate(zip(srows, qrows)):
            if a != b:
                return f"row {i}: {a} vs {b}"
        if len(srows) != len(qrows):
            return f"row counts {len(srows)} vs {len(qrows)}"
        return ""
    a, b = Counter(srows), Counter(qrows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return f"{sum((a - b).values())} rows only in Spark, e.g. {only_spark}; {sum((b - a).values())} only in SQL, e.g. {only_sql}"
