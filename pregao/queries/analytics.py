"""Analytics queries over the merged snapshot set and its silver deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.operators import analytics as A
from pregao.operators import snapshots as S
from pregao.queries.snapshots import merged, merged_at, silver, snapshot_keys

# Default as-of date of snapshot_as_of_date (a market holiday in the sample calendar).
DEFAULT_AS_OF = "2031-03-03"


def _m(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged(spark, source_dir).drop("origem")


def latest_snapshot_per_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every index's most recent snapshot, all of its rows."""
    newest = snapshot_keys(spark, source_dir).groupBy("indice").agg(F.max("data").alias("data"))
    return A.latest_snapshot_per_index(merged_at(spark, source_dir, newest), newest)


def snapshot_as_of_date(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every index's composition as it stood on a chosen date."""
    current = snapshot_keys(spark, source_dir).where(F.col("data") <= as_of).groupBy("indice").agg(F.max("data").alias("data"))
    return A.snapshot_as_of_date(merged_at(spark, source_dir, current), as_of, current)


def ticker_membership_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticker's continuous spells of membership in each index."""
    return A.ticker_membership_spells(_m(spark, source_dir), snapshot_keys(spark, source_dir))


def share_class_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdings whose share-class label changed since the previous snapshot."""
    return A.share_class_changes(_m(spark, source_dir), snapshot_keys(spark, source_dir))


def implied_price_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each holding's price move against its index, inferred from weights and quantities."""
    return A.implied_price_moves(_m(spark, source_dir), snapshot_keys(spark, source_dir))


def rebalance_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each index was rebalanced at each snapshot."""
    return A.rebalance_turnover(silver(spark, source_dir))


def snapshot_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How concentrated each index is at each snapshot."""
    return A.snapshot_concentration(_m(spark, source_dir))


def snapshot_calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekdays without a snapshot inside each index's covered period."""
    return A.snapshot_calendar_gaps(_m(spark, source_dir), snapshot_keys(spark, source_dir))


def ticker_index_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every ticker and date, how many indices hold it and which."""
    return A.ticker_index_memberships(_m(spark, source_dir))


def index_pair_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date, overlap of the constituent lists of every pair of indices."""
    return A.index_pair_overlap(_m(spark, source_dir))


def approx_distinct_tickers_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct tickers per share class and date, across indices."""
    return A.approx_distinct_tickers_by_class(_m(spark, source_dir))


def ticker_name_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates on which a ticker's stock name changed."""
    return A.ticker_name_changes(_m(spark, source_dir))


def company_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight of every company in each index, its share classes and former names united."""
    return A.company_exposure(_m(spark, source_dir))


def gold_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold totals checked against the silver rows they summarise."""
    s = silver(spark, source_dir)
    return A.gold_consistency_check(s, S.gold_class_totals(s))


def index_total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total quantity per snapshot with its true change next to the flagship sum of deltas."""
    m = _m(spark, source_dir)
    daily = S.daily_quantity_change(S.silver_snapshot_deltas(m, snapshot_keys(spark, source_dir)))
    return A.index_total_quantity(m, daily)


def approx_weight_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of holding weights in each snapshot."""
    return A.approx_weight_quantiles(_m(spark, source_dir))


def weight_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each snapshot's weights add up to 100 percent, with the gap and missing weights."""
    return A.weight_total_check(_m(spark, source_dir))


def top_weighted_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest holdings by weight in every snapshot."""
    return A.top_weighted_holdings(_m(spark, source_dir), 10)


def ticker_weight_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each holding's weight smoothed over the index's last five snapshots."""
    return A.ticker_weight_moving_average(_m(spark, source_dir), 5, snapshot_keys(spark, source_dir))
