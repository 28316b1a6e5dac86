"""Queries over storage notices announcing uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.operators import arrivals as Ar
from pregao.operators.reports import accepted_reports
from pregao.session import source_lake_dir
from pregao.sinks import write_partitioned
from pregao.sources import read_table


def _notices(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "arrival_notices")


def flatten_arrival_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per object announced by each storage notice."""
    return Ar.flatten_arrival_notices(_notices(spark, source_dir))


def filter_arrival_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Announced objects that name a landing batch file (the refresh trigger)."""
    return Ar.filter_arrival_keys(Ar.flatten_arrival_notices(_notices(spark, source_dir)))


def dedupe_arrival_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One notice per distinct envelope, with its number of copies."""
    return Ar.dedupe_arrival_notices(_notices(spark, source_dir))


def _log_requests(spark: SparkSession, source_dir: str, notices: DataFrame) -> None:
    """Store the requested runs and the skipped keys, by day of receipt."""
    write_partitioned(Ar.run_requests(notices), source_lake_dir(spark, source_dir) + "/run_requests", ["dia"])


def trigger_transform_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each notice starts refresh runs, how many, or fails.

    Also stores the requested runs and the skipped keys, by day of receipt.
    """
    notices = _notices(spark, source_dir)
    _log_requests(spark, source_dir, notices)
    return Ar.trigger_transform_runs(notices)


def arrival_trigger_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily notice, record, trigger and error counts, with and without redeliveries."""
    return Ar.arrival_trigger_counts_daily(_notices(spark, source_dir))


def triggered_refresh_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each requested refresh run loads of the report files delivered before it.

    Also stores the requested runs and the skipped keys, by day of receipt.
    """
    notices = _notices(spark, source_dir)
    _log_requests(spark, source_dir, notices)
    return Ar.triggered_refresh_runs(notices, accepted_reports(read_table(spark, source_dir, "report_files")))


def report_notice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered report files without a notice, and announced ones that never came."""
    return Ar.report_notice_reconciliation(read_table(spark, source_dir, "report_files"), _notices(spark, source_dir))
