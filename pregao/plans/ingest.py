"""Report ingest: raw files -> archive, quarantine and landing rows, safe to rerun."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao import schemas
from pregao.operators import reports as R
from pregao.operators.sizing import released_after, written_once
from pregao.sinks import read_partitioned, replace_rows

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("data_carteira", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])
ARCHIVE_KEYS = ["data_carteira", "file_name"]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("motivo", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("data_carteira", T.StringType()),
])
QUARANTINE_KEYS = ["data_carteira", "file_name", "file_id"]

# Each part of a delivery is replaced alone, so a write never changes what another one stored.
LANDING_KEYS = ["data", "lote_id", "parte"]
STORED_LANDING = T.StructType([*schemas.LANDING_ROWS.fields, T.StructField("parte", T.LongType())])


@dataclass(frozen=True)
class IngestTargets:
    """Locations written by report ingest."""
    landing: str
    archive: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> "IngestTargets":
        root = root.rstrip("/")
        return cls(f"{root}/landing", f"{root}/raw_archive", f"{root}/quarantine")


def write_archive(files: DataFrame, path: str) -> None:
    """Archive original bytes by snapshot date and file name; the latest copy per name wins.

    Copies are compared with the stored ones too, so an old copy that arrives late changes nothing.
    """
    stored = read_archive(files.sparkSession, path).select(*ARCHIVE_KEYS, "modified_at", "file_id")
    replace_rows(R.archive_selection(files, stored), path, ARCHIVE_SCHEMA, ["data_carteira"], ARCHIVE_KEYS)


def write_quarantine(files: DataFrame, path: str, status: DataFrame | None = None) -> None:
    """Keep rejected files, bytes and reason, by snapshot date (or 'sem-data'), file name and delivery."""
    rejected = R.rejected_reports(files, keep_content=True, status=status)
    rejected = rejected.withColumn("data_carteira", F.coalesce("data", F.lit("sem-data"))).drop("data")
    replace_rows(rejected, path, QUARANTINE_SCHEMA, ["data_carteira"], QUARANTINE_KEYS)


def write_landing_batch(rows: DataFrame, path: str, part: int = 0) -> None:
    """Write landing rows by date and delivery; writing the same rows again changes nothing.

    ``part`` tells apart the writes of a delivery that arrives in pieces, such as the
    micro-batches of a stream: each piece replaces only itself.
    """
    replace_rows(rows.withColumn("parte", F.lit(part).cast("long")), path, STORED_LANDING, ["data", "parte"], LANDING_KEYS)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, schemas.LANDING_ROWS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, ARCHIVE_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, QUARANTINE_SCHEMA)


def ingest_reports(files: DataFrame, targets: IngestTargets) -> None:
    """Archive every file, quarantine rejected ones, and write landing rows of accepted ones.

    Copies of a file are collapsed first and the distinct files are kept for the three
    writes. They are validated once, for both the quarantine and the landing rows. Every write replaces exactly what is stored of the files in this batch, so the
    job can be rerun, or resumed after a failure, without duplicating anything.
    """
    distinct = R.distinct_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with released_after():
            write_archive(distinct, targets.archive)
            status = written_once(R.validated_reports(distinct))
            write_quarantine(distinct, targets.quarantine, status)
            write_landing_batch(R.landing_rows_from_reports(distinct, status), targets.landing)
    finally:
        distinct.unpersist()
