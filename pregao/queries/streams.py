"""Streaming queries: each runs its stream over the table until drained and returns the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.plans import ingest as I
from pregao.queries.layers import layer_tables
from pregao.session import source_lake_dir
from pregao.sources import read_table
from pregao.streaming import jobs as J


def _paths(spark: SparkSession, source_dir: str, name: str) -> J.StreamPaths:
    return J.StreamPaths.under(source_lake_dir(spark, source_dir) + "/streams/" + name)


def stream_price_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean bitcoin/usd ticks from captured responses, appended as JSON lines."""
    paths = _paths(spark, source_dir, "price_ticks")
    J.stream_price_ticks(J.table_stream(spark, source_dir, "quote_responses"), paths)
    return J.read_ticks(spark, paths.output)


def stream_report_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report files ingested as they arrive; returns the landing rows written."""
    paths = _paths(spark, source_dir, "report_ingest")
    targets = I.IngestTargets.under(paths.output)
    J.stream_report_ingest(J.table_stream(spark, source_dir, "report_files"), targets,
                           paths.checkpoint)
    return I.read_landing(spark, targets.landing)


def latest_price_per_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed table of the last valid price per asset and currency, upserted as captures arrive."""
    paths = _paths(spark, source_dir, "latest_prices")
    J.stream_latest_prices(J.table_stream(spark, source_dir, "quote_responses"), paths.output,
                           paths.checkpoint)
    return J.read_latest_prices(spark, paths.output)


def late_tick_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid quotes per asset and hour as a stream, dropping captures later than 10 minutes."""
    paths = _paths(spark, source_dir, "hourly_counts")
    J.replay_hourly_counts(read_table(spark, source_dir, "quote_responses"), paths.output + "-inbox",
                           paths.output, paths.checkpoint)
    return J.read_hourly_counts(spark, paths.output)


def stream_snapshot_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layers refreshed as landing deliveries arrive; returns rows per layer and snapshot."""
    from pregao.plans.layers import layer_row_counts
    paths = _paths(spark, source_dir, "snapshot_arrivals")
    tables = layer_tables(spark, source_dir, "streamed_layers")
    J.stream_snapshot_arrivals(spark, J.table_stream(spark, source_dir, "landing_rows"),
                               read_table(spark, source_dir, "snapshot_history"),
                               paths.output + "/deliveries", tables, paths.checkpoint)
    return layer_row_counts(spark, tables)
