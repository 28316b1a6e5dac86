"""Import of stored price-stream files into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pregao import functions as PF
from pregao.sinks import read_partitioned, write_partitioned
from pregao.sources import read_tick_files

TICK_TABLE = T.StructType([T.StructField("instante", T.TimestampType()), T.StructField("preco", T.DoubleType())])


def import_tick_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the ticks stored below ``path`` to ``target`` by UTC day, and return the table.

    Equal records are separate rows. Importing the same files again replaces their days.
    """
    ticks = read_tick_files(spark, path).withColumn("dia", PF.utc_date_text("instante"))
    write_partitioned(ticks, target, ["dia"])
    return read_partitioned(spark, target, TICK_TABLE)
