"""A keyed table kept up to date by upserts, without a transactional table format.

Rows are spread over a fixed number of hash buckets of the key (a partition column). An
upsert reads only the buckets its updates touch, keeps the greatest version per key, and
replaces exactly those buckets. Replaying the same updates gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.sinks.storage import write_partitioned
from pregao.sources.tables import scan_history_or_empty

BUCKET = "_balde"


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, schema: T.StructType,
                  keys: list[str], version: list[str], buckets: int = 16) -> None:
    """Merge ``updates`` into the table at ``path``: per key, the row with the greatest ``version`` wins."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    fresh = updates.select(*[f.name for f in schema.fields]).withColumn(BUCKET, bucket)
    touched = fresh.select(BUCKET).distinct()
    stored_schema = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType())])
    stored = scan_history_or_empty(spark, path, stored_schema).join(touched, BUCKET, "left_semi")
    best = F.max(F.struct(*version, *[c for c in schema.fieldNames() if c not in keys + version]))
    merged = (stored.unionByName(fresh).groupBy(*keys, BUCKET).agg(best.alias("w"))
              .select(*keys, BUCKET, "w.*"))
    # Cut the lineage to the files about to be replaced before overwriting them.
    merged = merged.checkpoint(eager=True)
    write_partitioned(merged.select(*schema.fieldNames(), BUCKET), path, [BUCKET])


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a keyed table (empty before the first upsert)."""
    stored_schema = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType())])
    return scan_history_or_empty(spark, path, stored_schema).select(*schema.fieldNames())
