"""Queries over delivered raw report files (and their comparison with landing deliveries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.operators import comparisons as C
from pregao.operators import reports as R
from pregao.plans import ingest as I
from pregao.session import source_lake_dir
from pregao.sources import read_table

# Snapshot dates looked up by default by scan_reports_for_dates.
DEFAULT_REPORT_DATES = ["2031-06-02", "2031-06-03", "2031-06-16"]


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "report_files")


def ingest_targets(spark: SparkSession, source_dir: str) -> I.IngestTargets:
    """Where ingest of a source folder's report files writes."""
    return I.IngestTargets.under(source_lake_dir(spark, source_dir) + "/ingest")


def scan_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept lines of every report file (first line and last two dropped)."""
    return R.scan_report_lines(_files(spark, source_dir))


def parse_report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines split into the five report fields, bound by each file's header."""
    return R.parse_report_rows(_files(spark, source_dir))


def date_from_filename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot date of every report file, read from its name."""
    return R.date_from_filename(_files(spark, source_dir))


def parse_grouped_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report quantities ('4.530.877.465', '1.234,5') as doubles."""
    return R.parsed_measure(_files(spark, source_dir), "qtde_teorica")


def parse_decimal_comma(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weights ('2,778') as doubles."""
    return R.parsed_measure(_files(spark, source_dir), "part_pct")


def report_file_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and rejection reason of every delivered report file."""
    return R.report_file_quality(_files(spark, source_dir))


def stamp_snapshot_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parsed report row with its file's snapshot date and index code."""
    return R.stamp_snapshot_date(_files(spark, source_dir))


def scan_reports_for_dates(spark: SparkSession, source_dir: str,
                           dates: list[str] | None = None) -> DataFrame:
    """Report files named for chosen snapshot dates."""
    found = R.scan_reports_for_dates(_files(spark, source_dir), dates or DEFAULT_REPORT_DATES)
    return found if dates is None or dates else found.limit(0)


def latest_delivered_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently delivered report file of every index."""
    return R.latest_delivered_report(_files(spark, source_dir))


def reject_invalid_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rejected report files; returns the quarantined files with their reason."""
    files = _files(spark, source_dir)
    target = ingest_targets(spark, source_dir).quarantine
    I.write_quarantine(R.distinct_files(files), target)
    return (I.read_quarantine(spark, target)
            .select("file_id", "file_name", "path", "modified_at", "motivo"))


def archive_raw_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive original report bytes by date and file name; returns the archive read back."""
    target = ingest_targets(spark, source_dir).archive
    I.write_archive(_files(spark, source_dir), target)
    return I.read_archive(spark, target).drop("modified_at")


def ingest_report_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest report files (archive, quarantine, landing); returns the landing rows written."""
    targets = ingest_targets(spark, source_dir)
    I.ingest_reports(_files(spark, source_dir), targets)
    return I.read_landing(spark, targets.landing)


def reports_vs_landing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report files against landing deliveries of the same snapshots, holding by holding."""
    report_rows = R.landing_rows_from_reports(_files(spark, source_dir))
    return C.reports_vs_landing(report_rows, read_table(spark, source_dir, "landing_rows"))


def snapshot_redelivery_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a corrected landing delivery changed against the delivery it replaced."""
    return C.snapshot_redelivery_diff(read_table(spark, source_dir, "landing_rows"))
