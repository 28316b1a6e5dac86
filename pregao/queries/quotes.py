"""Queries over captured price-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.operators import quotes as Qo
from pregao.sources import read_table


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "quote_responses")


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return Qo.valid_quotes(_responses(spark, source_dir))


def extract_quote_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quoted price of every capture, read from its JSON body."""
    return Qo.extract_quote_price(_responses(spark, source_dir))


def filter_valid_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct successful captures that carry a price."""
    return _valid(spark, source_dir)


def split_capture_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC date and time-of-day text of every capture."""
    return Qo.split_capture_time(_responses(spark, source_dir))


def format_tick_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid price as plain two-decimal text."""
    return Qo.format_tick_price(_valid(spark, source_dir))


def encode_tick_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three-field tick JSON of every valid bitcoin/usd quote."""
    ticks = Qo.tick_records(_valid(spark, source_dir))
    return ticks.select("response_id", ticks["tick_json"].alias("registro"))


def dedupe_quote_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per capture with the number of times it was recorded."""
    return Qo.dedupe_quote_captures(_responses(spark, source_dir))


def quote_status_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captures by outcome per asset and UTC hour."""
    return Qo.quote_status_windows(_responses(spark, source_dir))


def tick_price_ohlc_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly open, high, low and close prices per asset and currency."""
    return Qo.tick_price_ohlc_hourly(_valid(spark, source_dir))


def tick_price_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid quote with its series' mean price over the preceding hour."""
    return Qo.tick_price_moving_average(_valid(spark, source_dir))


def tick_price_ema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exponential moving average (alpha 0.1) of each series' valid prices."""
    return Qo.tick_price_ema(_valid(spark, source_dir), 0.1)


def price_jump_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid quotes that moved more than 5% from their series' previous quote."""
    return Qo.price_jump_alerts(_valid(spark, source_dir), 0.05)


def bitcoin_comovement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How closely every asset's daily price moves follow those of bitcoin."""
    return Qo.comovement(_valid(spark, source_dir))


def quote_outage_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of failed captures per asset, split by quiet gaps over 10 minutes."""
    return Qo.quote_outage_sessions(_responses(spark, source_dir), 10)


def approx_daily_price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate daily median, p90 and p99 price per asset and currency."""
    return Qo.approx_daily_price_percentiles(_valid(spark, source_dir))


def approx_distinct_assets_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct assets captured, and with valid prices, per UTC hour."""
    return Qo.approx_distinct_assets_hourly(_responses(spark, source_dir))


def price_anomaly_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust per-series model of log returns, scoring every valid quote for anomalies."""
    return Qo.price_anomaly_model(_valid(spark, source_dir))
