"""Row-multiset comparison between a Spark DataFrame and DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = ["landing_rows", "snapshot_history", "report_files", "arrival_notices",
               "quote_responses"]


def duckdb_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value, float_digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{float_digits}g}")
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, float_digits) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return str(value)


def spark_rows(df: DataFrame, float_digits: int = 9) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        cols.append(c.alias(field.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(v, float_digits) for v in r) for r in rows]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, float_digits: int = 9) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v, float_digits) for v in r) for r in rel.fetchall()]


def _key(row):
    """Order by everything but floats, then by floats, whose last digits may differ."""
    floats = [v for v in row if isinstance(v, float)]
    return tuple((v is None, str(type(v)), "" if isinstance(v, float) else str(v)) for v in row), floats


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str,
                     ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df, 17)
    d_cols, d_rows = duck_rows(con, sql, 17)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    if not _same(tuple(s_rows), tuple(d_rows)):
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:5]
        only_d = [r for r in d_rows if r not in s_set][:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs duckdb {len(d_rows)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
