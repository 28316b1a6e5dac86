"""Partitioned Parquet writes that replace exactly the partitions present in a batch."""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.sinks.small_files import holds_other_files, mounted_folder, write_small_partitions


def write_partitioned(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite",
                      rebalance: bool = True, small: bool = False) -> None:
    """Write ``df`` partitioned by ``keys``.

    ``mode="overwrite"`` replaces only the partitions present in ``df`` (dynamic partition
    overwrite), so a rerun of the same batch rewrites the same partitions instead of adding
    duplicates, and partitions absent from the batch are left alone. ``mode="append"`` adds
    files. Rows are rebalanced by the partition keys first so each partition is written by few
    tasks (few files) while adaptive execution splits oversized ones. No _SUCCESS marker is
    written, so readers of the table never see a marker file.

    ``small`` says that there are many partitions and none is large, such as one per delivered file.
    Creating files then takes longest, so they are dealt to all tasks instead of a few, and tasks that
    reach ``path`` as a mounted folder create them without Spark's writer. A table that Spark's writer
    began is continued by it.
    """
    if small and mode == "overwrite":
        folder = mounted_folder(df.sparkSession, path)
        if folder and not holds_other_files(folder):
            write_small_partitions(df, folder, keys)
            return
    if small:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    elif rebalance and keys:
        df = df.hint("rebalance", *keys)
    (df.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy(*keys)
     .parquet(path))


def replace_rows(df: DataFrame, path: str, schema: T.StructType, folders: list[str], keys: list[str]) -> None:
    """Write ``df`` into a table with one file per ``folders``, replacing stored rows of the same ``keys``.

    Writing the same rows again changes nothing, and rows of other keys stay, though they share the
    file. So many small deliveries need few files. The first of ``folders`` must have few values,
    such as dates: they are listed to read only the files that change. Empty text there is no value.
    """
    day = folders[0]
    fresh = df.select(*schema.fieldNames()).withColumn(day, F.nullif(F.col(day), F.lit("")))
    stored = read_partitioned(df.sparkSession, path, schema)
    if not stored.isEmpty():
        days = [r[0] for r in fresh.select(day).distinct().collect()]
        same = F.col(day).isin([d for d in days if d is not None])
        stored = stored.where(F.coalesce(same, F.lit(None in days)))
        for name in folders[1:]:
            stored = stored.join(fresh.select(F.col(name).alias("_folder")).distinct(), F.col(name).eqNullSafe(F.col("_folder")), "left_semi")
        new = fresh.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        matches = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        # Written before the files it reads are replaced.
        fresh = stored.join(new, matches, "left_anti").unionByName(fresh).checkpoint(eager=True)
    write_partitioned(fresh, path, folders, small=True)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table back with its declared schema and column order.

    A location that does not exist yet reads as an empty table of that schema.
    """
    from pregao.sources.tables import scan_history_or_empty
    df = scan_history_or_empty(spark, path, schema)
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def _ddl(schema: T.StructType, keys: list[str]) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in keys]
    cols += [f"`{k}` {schema[k].dataType.simpleString()}" for k in keys]
    return ", ".join(cols)


def register_table(spark: SparkSession, name: str, schema: T.StructType, keys: list[str],
                   path: str) -> None:
    """Create an external Parquet table over ``path`` if it does not exist (database included)."""
    if "." in name:
        database = name.split(".", 1)[0].strip("`")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    partitioned = f" PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)})" if keys else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema, keys)}) USING parquet"
              f"{partitioned} LOCATION '{path}'")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Make partitions written straight to the table's location visible in the catalog.

    A table whose location has not been written yet has nothing to recover.
    """
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as err:
        if not re.search("PATH_NOT_FOUND|[Pp]ath does not exist|FileNotFoundException|File .* does not exist", str(err)):
            raise
