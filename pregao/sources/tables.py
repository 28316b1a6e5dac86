"""Typed readers for the input tables.

Every read passes an explicit schema, so types never depend on inference (a ticker
``007`` stays a string, dates stay ``yyyy-MM-dd`` text) and Parquet scans prune columns
and push filters down.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pregao import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def scan_history_or_empty(spark: SparkSession, path: str,
                          schema: T.StructType = schemas.REFINED) -> DataFrame:
    """Read stored refined history with its fixed schema.

    A missing location means no history yet and gives an empty frame of the same schema.
    Any other failure (permissions, corrupt files) propagates: it is never taken for
    "no history".
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve now so a missing path surfaces here
        return df
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else None
    if code is None:
        code = getattr(err, "getErrorClass", lambda: None)()
    if code == "PATH_NOT_FOUND":
        return True
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_catalog_table(spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table registered in the catalog by name, in its declared column order.

    Partition columns come last in a partitioned table; giving ``schema`` restores the
    declared order (and checks the columns exist).
    """
    df = spark.table(name)
    if schema is None:
        return df
    return df.select(*[f"`{f.name}`" for f in schema.fields])
