"""Captured price responses -> prices, valid quotes, ticks, and price analytics.

A capture is one row (response_id, asset, vs_currency, captured_at, status_code, body).
Rows sharing a response_id are copies of one capture. A valid quote is a capture with
status 200 whose body holds a price at [asset][vs_currency].
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao import functions as PF
from pregao.functions.timeparts import MICROS_PER_SECOND
from pregao.operators.series import (
    previous_in_series, running_max_in_series, trailing_window_stats, with_bucket,
)
from pregao.operators.sizing import broadcast_if_small, written_once

SERIES = ["asset", "vs_currency"]
ORDER = ["captured_at", "response_id"]
CAPTURE_COLUMNS = ["response_id", "asset", "vs_currency", "captured_at", "status_code", "body"]


def extract_quote_price(responses: DataFrame) -> DataFrame:
    """Every capture (copies kept) with ``preco``: the price at body[asset][vs_currency], or NULL."""
    return responses.select("response_id", "asset", "vs_currency", "captured_at", "status_code",
                            PF.quote_price("body", "asset", "vs_currency").alias("preco"))


def dedupe_quote_captures(responses: DataFrame) -> DataFrame:
    """One row per capture with ``copias``, the number of times it was recorded."""
    return responses.groupBy(*CAPTURE_COLUMNS).agg(F.count(F.lit(1)).alias("copias"))


def valid_quotes(responses: DataFrame) -> DataFrame:
    """Distinct captures with status 200 and a price (zero kept), the input of price analytics.

    Bodies are parsed in the scan and only their hash is shuffled, to tell captures apart.
    """
    priced = responses.where(F.col("status_code") == 200).select(
        "response_id", "asset", "vs_currency", "captured_at",
        PF.present(PF.quote_price("body", "asset", "vs_currency")).alias("preco"), F.xxhash64("body").alias("_corpo"))
    return priced.distinct().drop("_corpo")


def captures_with_validity(responses: DataFrame) -> DataFrame:
    """Distinct captures (without body) with ``valida``: whether the capture is a valid quote."""
    ok = F.col("status_code") == 200
    return (responses.select("response_id", "asset", "vs_currency", "captured_at", "status_code",
                             F.when(ok, PF.quote_price("body", "asset", "vs_currency")).isNotNull().alias("valida"),
                             F.when(ok, F.xxhash64("body")).alias("_corpo"))
            .distinct().drop("_corpo"))


def split_capture_time(responses: DataFrame) -> DataFrame:
    """Per capture: UTC date 'yyyy-MM-dd' and time 'HH:mm:ss' (seconds truncated)."""
    return (responses.select("response_id", "captured_at").distinct()
            .select("response_id", PF.utc_date_text("captured_at").alias("date"),
                    PF.utc_time_text("captured_at").alias("time")))


def format_tick_price(valid: DataFrame) -> DataFrame:
    """Per valid quote: the price as plain two-decimal text."""
    return valid.select("response_id", "preco", PF.format_price("preco").alias("texto"))


def tick_records(valid: DataFrame, asset: str = "bitcoin", currency: str = "usd") -> DataFrame:
    """Tick fields and compact JSON record of every valid quote of one asset and currency."""
    ticks = (valid.where((F.col("asset") == asset) & (F.col("vs_currency") == currency))
             .select("response_id",
                     PF.utc_date_text("captured_at").alias("date"),
                     PF.utc_time_text("captured_at").alias("time"),
                     PF.format_price("preco").alias("btc_price_usd")))
    return ticks.withColumn("tick_json", PF.tick_record("date", "time", "btc_price_usd"))


def quote_status_windows(responses: DataFrame) -> DataFrame:
    """Per asset and UTC hour: captures by outcome (valid, rate-limited, server error, no price)."""
    caps = captures_with_validity(responses)
    return (caps.withColumn("hora", PF.utc_hour_start("captured_at"))
            .groupBy("asset", "hora").agg(
                F.count(F.lit(1)).alias("total"),
                F.count(F.when(F.col("valida"), 1)).alias("validas"),
                F.count(F.when(F.col("status_code") == 429, 1)).alias("limitadas"),
                F.count(F.when(F.col("status_code").between(500, 599), 1)).alias("falhas_servidor"),
                F.count(F.when((F.col("status_code") == 200) & ~F.col("valida"), 1)).alias("sem_preco")))


def tick_price_ohlc_hourly(valid: DataFrame) -> DataFrame:
    """Open, high, low, close and count of valid quotes per asset, currency and UTC hour."""
    order = F.struct("captured_at", "response_id")
    return (valid.withColumn("hora", PF.utc_hour_start("captured_at"))
            .groupBy("asset", "vs_currency", "hora").agg(
                F.min_by("preco", order).alias("abertura"),
                F.max("preco").alias("maxima"),
                F.min("preco").alias("minima"),
                F.max_by("preco", order).alias("fechamento"),
                F.count(F.lit(1)).alias("n")))


def tick_price_moving_average(valid: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Each valid quote with the mean and count of its series' quotes in [t - span, t]."""
    span = span_minutes * 60 * MICROS_PER_SECOND
    stats = trailing_window_stats(valid, SERIES, "captured_at", "preco", span)
    return stats.select("response_id", "asset", "vs_currency", "captured_at",
                        F.col("_media").alias("media_1h"), F.col("_n").alias("n_1h"))


def price_jump_alerts(valid: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Valid quotes whose price moved more than ``threshold`` from the series' previous quote."""
    prev = previous_in_series(with_bucket(written_once(valid), "captured_at"), SERIES, ORDER, ["preco"])
    before = F.col("_anterior.preco")
    change = F.col("preco") / before - 1
    return (prev.where(F.col("_anterior").isNotNull() & (before != 0))
            .select("response_id", "asset", "vs_currency", "captured_at", "preco",
                    before.alias("preco_anterior"), change.alias("variacao"))
            .where(F.abs(F.col("variacao")) > threshold))


def comovement(valid: DataFrame, reference: str = "bitcoin", currency: str = "usd", least_days: int = 3) -> DataFrame:
    """Per other asset: correlation and beta of its daily log returns with those of ``reference``.

    A day's close is its last price; a return needs closes on two calendar days in a row. Both figures
    are NULL on fewer than ``least_days`` common days or if the reference never moved.
    """
    priced = valid.where((F.col("vs_currency") == currency) & (F.col("preco") > 0))
    closes = (priced.groupBy("asset", PF.utc_date("captured_at").alias("dia"))
              .agg(F.max_by("preco", F.struct(*ORDER)).alias("fechamento")))
    before = F.lag(F.struct("dia", "fechamento")).over(Window.partitionBy("asset").orderBy("dia"))
    returns = written_once(closes.withColumn("antes", before).select(
        "asset", "dia", F.when(F.date_diff("dia", "antes.dia") == 1, F.log(F.col("fechamento") / F.col("antes.fechamento"))).alias("retorno")))
    other = broadcast_if_small(returns.where((F.col("asset") == reference) & F.col("retorno").isNotNull())
                               .select("dia", F.col("retorno").alias("referencia")))
    both = F.col("retorno").isNotNull() & F.col("referencia").isNotNull()
    x, y = F.when(both, F.col("referencia")), F.when(both, F.col("retorno"))
    moved = (F.count(x) >= least_days) & (F.min(x) < F.max(x))
    return (returns.where(F.col("asset") != reference).join(other, "dia", "left").groupBy("asset")
            .agg(F.count(x).alias("dias"), F.when(moved & (F.min(y) < F.max(y)), F.corr(x, y)).alias("correlacao"),
                 F.when(moved, F.covar_pop(x, y) / F.var_pop(x)).alias("beta")))


def quote_outage_sessions(responses: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Per asset: sessions of failed captures, a new one after a quiet gap over ``gap_minutes``.

    A capture fails when it is not a valid quote; valid captures in between do not split a
    session.
    """
    failed = (captures_with_validity(responses).where(~F.col("valida"))
              .select("response_id", "asset", "captured_at", "status_code"))
    failed = with_bucket(written_once(failed), "captured_at")
    prev = previous_in_series(failed, ["asset"], ORDER, [])
    gap = F.unix_micros("captured_at") - F.unix_micros(F.col("_anterior.captured_at"))
    starts = prev.withColumn(
        "_inicio", F.when(F.col("_anterior").isNull() | (gap > gap_minutes * 60 * MICROS_PER_SECOND),
                          F.col("captured_at")))
    sessions = running_max_in_series(written_once(starts.drop("_anterior")), ["asset"], ORDER, F.col("_inicio"), name="inicio")
    return (sessions.groupBy("asset", "inicio").agg(
        F.max("captured_at").alias("fim"),
        F.count(F.lit(1)).alias("falhas"),
        F.count(F.when(F.col("status_code") == 429, 1)).alias("limitadas"))
        .select("asset", "inicio", "fim", "falhas", "limitadas"))


def approx_daily_price_percentiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per asset, currency and UTC day: exact count and approximate median, p90 and p99."""
    q = F.percentile_approx("preco", [0.5, 0.9, 0.99], accuracy)
    return (valid.withColumn("dia", PF.utc_date("captured_at"))
            .groupBy("asset", "vs_currency", "dia")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("asset", "vs_currency", "dia", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_assets_hourly(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: approximate distinct assets captured and with a valid quote."""
    caps = captures_with_validity(responses)
    return (caps.select(PF.utc_hour_start("captured_at").alias("hora"), "asset",
                        F.when(F.col("valida"), F.col("asset")).alias("_valido"))
            .groupBy("hora").agg(
                F.approx_count_distinct("asset", rsd).alias("ativos"),
                F.approx_count_distinct("_valido", rsd).alias("ativos_validos")))


# --------------------------------------------------------------------------- EMA

_EMA_PART = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("asset", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("preco", T.DoubleType()),
    T.StructField("_bucket", T.LongType()),
    T.StructField("_local", T.DoubleType()),
    T.StructField("_decay", T.DoubleType()),
])

_EMA_CARRY = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("_bucket", T.LongType()),
    T.StructField("_entrada", T.DoubleType()),
])


def _ema_from_zero(alpha: float):
    """EMA of each (series, bucket) run started from a zero state, plus the carried-state decay.

    Input partitions hold whole (series, bucket) runs sorted by time and id; Arrow batches
    are processed one at a time with pandas' grouped EWM (vectorised over all runs of the
    batch). A run that continues into the next batch carries its state and length over.
    """
    def run(batches):
        import numpy as np
        import pandas as pd
        carry_key, carry_state, carry_len = None, 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = (pdf["asset"].astype(str) + "\x00" + pdf["vs_currency"].astype(str) + "\x00"
                    + pdf["_bucket"].astype(str)).to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            seeds = np.zeros(len(starts))
            offsets = np.zeros(len(starts), dtype="int64")
            if keys[0] == carry_key:
                seeds[0], offsets[0] = carry_state, carry_len
            # Interleave one seed value before each run, then a grouped EWM over the runs.
            run_of_row = np.repeat(np.arange(len(starts)), sizes)
            data_pos = np.arange(len(keys)) + run_of_row + 1
            seed_pos = starts + np.arange(len(starts))
            values = np.empty(len(keys) + len(starts))
            values[data_pos] = pdf["preco"].to_numpy(dtype="float64")
            values[seed_pos] = seeds
            groups = np.repeat(np.arange(len(starts)), sizes + 1)
            smoothed = (pd.Series(values).groupby(groups).ewm(alpha=alpha, adjust=False).mean()
                        .to_numpy())
            local = smoothed[data_pos]
            position = np.arange(len(keys)) - starts[run_of_row] + offsets[run_of_row] + 1
            pdf = pdf.assign(_local=local, _decay=np.power(1.0 - alpha, position.astype("float64")))
            carry_key, carry_state, carry_len = keys[-1], float(local[-1]), int(position[-1])
            yield pdf[[f.name for f in _EMA_PART.fields]]
    return run


def tick_price_ema(valid: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponential moving average of each series' valid prices, ordered by time then id.

    ema(first) = its price; ema(next) = alpha * price + (1 - alpha) * ema(previous). Each
    hour of a series is computed in parallel from a zero state, then the state entering each
    hour is chained over the small per-hour summaries, and applied as
    ema = local + decay * entering_state. Python runs once per Arrow batch, not per group.
    """
    carry_columns = [f.name for f in _EMA_CARRY.fields]

    def _carry_between_buckets(batches):
        """EMA state entering each bucket, chaining each series' bucket summaries in order.

        Input partitions hold whole series sorted by bucket; one row per (series, bucket), so the
        loop runs over summaries, never over quotes.
        """
        key, state = None, None
        for pdf in batches:
            entering = []
            for asset, currency, first, last_local, last_decay in zip(
                    pdf["asset"], pdf["vs_currency"], pdf["_primeiro"], pdf["_ultimo_local"],
                    pdf["_ultimo_decay"]):
                if (asset, currency) != key:
                    key, state = (asset, currency), first
                entering.append(state)
                state = last_local + last_decay * state
            yield pdf.assign(_entrada=entering)[carry_columns]

    rows = with_bucket(valid.select("response_id", "asset", "vs_currency", "captured_at", "preco"),
                       "captured_at")
    runs = (rows.repartition(*SERIES, "_bucket")
            .sortWithinPartitions(*SERIES, "_bucket", "captured_at", "response_id"))
    local = runs.mapInPandas(_ema_from_zero(alpha), _EMA_PART).persist(StorageLevel.MEMORY_AND_DISK)
    order = F.struct("captured_at", "response_id")
    summary = local.groupBy(*SERIES, "_bucket").agg(
        F.min_by("preco", order).alias("_primeiro"),
        F.max_by("_local", order).alias("_ultimo_local"),
        F.max_by("_decay", order).alias("_ultimo_decay"))
    chained = (summary.repartition(*SERIES).sortWithinPartitions(*SERIES, "_bucket")
               .mapInPandas(_carry_between_buckets, _EMA_CARRY))
    carry = broadcast_if_small(chained)
    return (local.join(carry, SERIES + ["_bucket"])
            .select("response_id", "asset", "vs_currency", "captured_at", "preco",
                    (F.col("_local") + F.col("_decay") * F.col("_entrada")).alias("ema")))


# --------------------------------------------------------------------------- anomaly model

# Spread of log returns assumed where a series' own is zero: a hundredth of a percent.
LEAST_SPREAD = 1e-4


def price_anomaly_model(valid: DataFrame, train_fraction: float = 0.8,
                        threshold: float = 6.0) -> DataFrame:
    """Learn each series' normal log-return behaviour and score every quote against it.

    The model of a series is the median and the median absolute deviation (MAD) of its
    log returns between consecutive valid quotes captured before the training cutoff (the
    ``train_fraction`` quantile of capture times). Every quote with a previous positive price
    is scored with the robust z-score (return - median) / (1.4826 * MAD); ``anomalia`` is
    true when its magnitude exceeds ``threshold``. A series that never moved has no spread; there
    ``LEAST_SPREAD`` stands in, so that a jump shows. ``conjunto`` says whether the quote was
    used to learn ('treino') or only scored ('teste').
    """
    valid = written_once(valid)
    prev = previous_in_series(with_bucket(valid, "captured_at"), SERIES, ORDER, ["preco"])
    before = F.col("_anterior.preco")
    ret = F.when((F.col("preco") > 0) & (before > 0), F.log(F.col("preco") / before))
    returns = prev.select("response_id", "asset", "vs_currency", "captured_at", "preco",
                          ret.alias("retorno_log"))
    cutoff_micros = valid.agg(
        F.percentile_approx(F.unix_micros("captured_at"), train_fraction)).first()[0]
    in_train = F.unix_micros("captured_at") < F.lit(cutoff_micros if cutoff_micros is not None else 0)
    returns = returns.withColumn("conjunto", F.when(in_train, "treino").otherwise("teste"))
    train = returns.where((F.col("conjunto") == "treino") & F.col("retorno_log").isNotNull())
    center = broadcast_if_small(
        train.groupBy(*SERIES).agg(F.percentile_approx("retorno_log", 0.5).alias("mediana")))
    spread = broadcast_if_small(
        train.join(center, SERIES)
        .groupBy(*SERIES).agg(F.percentile_approx(F.abs(F.col("retorno_log") - F.col("mediana")),
                                                  0.5).alias("mad")))
    scored = returns.join(center, SERIES, "left").join(spread, SERIES, "left")
    spread_used = F.when(F.col("mad") > 0, F.col("mad")).when(F.col("mad") == 0, LEAST_SPREAD)
    score = (F.col("retorno_log") - F.col("mediana")) / (F.lit(1.4826) * spread_used)
    return scored.select("response_id", "asset", "vs_currency", "captured_at", "preco",
                         "retorno_log", "mediana", "mad", score.alias("escore"),
                         (F.abs(score) > threshold).alias("anomalia"), "conjunto")
