"""Queries over landing deliveries and the stored snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.operators import membership as M
from pregao.operators import snapshots as S
from pregao.operators.faults import delivery_fault_model as fault_model
from pregao.operators.revisions import daily_series_revisions as revisions
from pregao.operators.sizing import broadcast_if_small
from pregao.session import source_lake_dir
from pregao.sinks import write_partitioned
from pregao.sources import read_table, scan_history_or_empty


def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landing_rows")


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "snapshot_history")


def merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged snapshot set M (with ``origem``) of a source folder."""
    return S.merged_snapshots(_history(spark, source_dir), _landing(spark, source_dir))


def merged_at(spark: SparkSession, source_dir: str, wanted: DataFrame) -> DataFrame:
    """The merged rows of the ``wanted`` (indice, data) alone; both inputs are filtered before the merge."""
    wanted = broadcast_if_small(wanted)
    keep = lambda rows: rows.join(wanted, S.SNAPSHOT, "left_semi")
    return S.merged_snapshots(keep(_history(spark, source_dir)), keep(_landing(spark, source_dir)))


def snapshot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(indice, data) of every merged snapshot, from a narrow scan of history and landing."""
    return S.snapshot_keys(_history(spark, source_dir), _landing(spark, source_dir))


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows over the merged set of a source folder."""
    return S.silver_snapshot_deltas(merged(spark, source_dir).drop("origem"),
                                    snapshot_keys(spark, source_dir))


def refine_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed refined rows of the newest delivery of every index and date."""
    return S.refine_landing_rows(_landing(spark, source_dir))


def merge_landing_into_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refined landing snapshots upserted over the stored history, whole snapshots at a time.

    Also written by date: the delivered dates are replaced, others are added when still missing.
    """
    rows = merged(spark, source_dir).checkpoint()
    target = source_lake_dir(spark, source_dir) + "/merged"
    stored = scan_history_or_empty(spark, target).select("data").distinct()
    dates = (rows.select("data").distinct().join(stored, "data", "left_anti")
             .union(rows.where("origem = 'landing'").select("data")).distinct())
    write_partitioned(rows.drop("origem").join(dates.checkpoint(), "data", "left_semi"), target, ["data"])
    return rows


def silver_snapshot_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each holding with its change since the index's previous snapshot (the silver layer)."""
    return silver(spark, source_dir)


def gold_class_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per index, date and share class: totals of holdings and their changes (the gold layer)."""
    return S.gold_class_totals(silver(spark, source_dir))


def daily_quantity_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per index and date: total change in theoretical quantity (the flagship series)."""
    return S.daily_quantity_change(silver(spark, source_dir))


def order_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship series with DATE-typed dates, ordered for charting."""
    return S.order_daily_series(daily_quantity_change(spark, source_dir))


def daily_weight_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per index and date: total change in index weight, new holdings and rows."""
    return S.daily_weight_change(silver(spark, source_dir))


def cumulative_quantity_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of the daily quantity change per index."""
    daily = S.daily_quantity_change(silver(spark, source_dir))
    return S.cumulative_quantity_change(daily)


def select_newest_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per index and date: the newest landing delivery and how many were delivered."""
    return S.select_newest_deliveries(_landing(spark, source_dir))


def rename_report_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing rows under the refined column names."""
    return S.rename_report_columns(_landing(spark, source_dir))


def cast_snapshot_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing measures cast to bigint quantity and decimal(5,3) weight, never failing."""
    renamed = S.rename_report_columns(_landing(spark, source_dir))
    return S.cast_measures(renamed).select("lote_id", "indice", "codigo", "data",
                                           "qtd_teorica", "participacao")


def forecast_daily_quantity_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of each index's next total quantity change, with its one-step backtest error."""
    from pregao.operators.forecast import forecast_daily_change
    return forecast_daily_change(S.daily_quantity_change(silver(spark, source_dir)))


def normalize_class_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct landing share-class labels with their normalised form and row counts."""
    return S.normalize_class_labels(_landing(spark, source_dir))


def composition_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickers that entered or left each index, or changed their quantity, at every snapshot."""
    return M.composition_changes(merged(spark, source_dir), snapshot_keys(spark, source_dir))


def next_membership_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of every ticker ever held to be in its index's next snapshot, learned from past ones."""
    return M.next_membership_model(merged(spark, source_dir), snapshot_keys(spark, source_dir))


def daily_series_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late and corrected deliveries changed each figure of the daily series since it came out."""
    return revisions(_history(spark, source_dir), _landing(spark, source_dir))


def delivery_fault_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing delivery with the learned chance that it is faulty and will be corrected."""
    return fault_model(_history(spark, source_dir), _landing(spark, source_dir))
