"""Snapshot layers: newest deliveries, refined rows, merged history, silver deltas, gold totals.

A snapshot is the full composition of one index (``indice``) at one date (``data``), one row
per ticker (``codigo``). Dates are ``yyyy-MM-dd`` text, so text order is date order.

Physical layout: the merge is an aggregation by (indice, data, codigo) whose partial
(map-side) step collapses repeated rows before anything is shuffled, so past reruns that
stored a snapshot many times never concentrate in one task. The silver window then
partitions the compact merged rows by (indice, codigo); each such group is bounded by the
number of dates. The per-index calendar (distinct (indice, data)) is tiny, built from a
narrow key scan, and joined by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao import functions as PF
from pregao.operators.sizing import broadcast_if_small

SNAPSHOT = ["indice", "data"]
HOLDING = ["indice", "data", "codigo"]
REFINED_COLUMNS = ["acao", "tipo", "qtd_teorica", "participacao", "data", "codigo", "indice"]
SILVER_COLUMNS = ["acao", "tipo", "qtd_teorica", "participacao", "variacao_participacao",
                  "variacao_qtd_teorica", "data_d-1", "data", "codigo", "indice"]
GOLD_COLUMNS = ["soma_qtd_teorica", "soma_participacao", "soma_variacao_participacao",
                "soma_variacao_qtd_teorica", "data", "tipo", "indice"]


# --------------------------------------------------------------------------- deliveries

def delivery_ranking(landing: DataFrame, source: str | None = None) -> DataFrame:
    """One row per delivery (indice, data, lote_id) with its time and its recency rank.

    ``ordem`` is 1 for the newest delivery of a snapshot (greatest recebido_em, ties to the
    greatest lote_id), 2 for the one before, and so on. When deliveries come from several
    sources, ``source`` names an integer column that is part of the delivery key and breaks
    time ties before lote_id (greater wins). Deliveries are few (one per index and date), so
    the window over them is small whatever the row volume.
    """
    key = ["indice", "data", "lote_id"] + ([source] if source else [])
    deliveries = landing.groupBy(*key).agg(F.max("recebido_em").alias("recebido_em"))
    order = [F.col("recebido_em").desc()] + ([F.col(source).desc()] if source else [])
    order.append(F.col("lote_id").desc())
    return (deliveries
            .withColumn("ordem", F.row_number().over(Window.partitionBy(*SNAPSHOT).orderBy(*order)))
            .withColumn("entregas", F.count(F.lit(1)).over(Window.partitionBy(*SNAPSHOT))))


def newest_delivery_keys(landing: DataFrame, source: str | None = None) -> DataFrame:
    """Key, time and delivery count of the newest delivery of every snapshot."""
    key = ["indice", "data", "lote_id"] + ([source] if source else [])
    return (delivery_ranking(landing, source).where(F.col("ordem") == 1)
            .select(*key, "recebido_em", "entregas"))


def newest_delivery_rows(landing: DataFrame, source: str | None = None,
                         keys: DataFrame | None = None) -> DataFrame:
    """Landing rows of the newest delivery of each (indice, data); older deliveries are ignored.

    ``keys`` may pass the (already size-checked) result of ``newest_delivery_keys``.
    """
    key = ["indice", "data", "lote_id"] + ([source] if source else [])
    if keys is None:
        keys = broadcast_if_small(newest_delivery_keys(landing, source).select(*key))
    return landing.join(keys, key, "left_semi")


def select_newest_deliveries(landing: DataFrame) -> DataFrame:
    """Per (indice, data): the newest delivery, how many deliveries arrived, and its distinct rows."""
    keys = broadcast_if_small(newest_delivery_keys(landing))
    rows = (landing.join(keys.select("indice", "data", "lote_id"), ["indice", "data", "lote_id"],
                         "left_semi")
            .distinct()
            .groupBy("indice", "data").agg(F.count(F.lit(1)).alias("linhas")))
    return (keys.join(rows, SNAPSHOT, "left")
            .select("indice", "data", "lote_id", "recebido_em", "entregas",
                    F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas")))


# --------------------------------------------------------------------------- refined rows

# Headers of the delivered report and the column each one fills.
REPORT_HEADERS = {
    "Código": "codigo", "Ação": "acao", "Tipo": "tipo", "Qtde. Teórica": "qtd_teorica",
    "Part. (%)": "participacao", "Data": "data",
}


def rename_report_columns(landing: DataFrame) -> DataFrame:
    """Landing column names -> refined names (qtde_teorica -> qtd_teorica, part_pct -> participacao).

    A file that kept the report's own headers gets the same names.
    """
    return landing.withColumnsRenamed(REPORT_HEADERS | {"qtde_teorica": "qtd_teorica", "part_pct": "participacao"})


def landing_from_report_headers(rows: DataFrame) -> DataFrame:
    """Rows under the report's own headers -> the columns of a landing table, for every later step."""
    return rename_report_columns(rows).withColumnsRenamed({"qtd_teorica": "qtde_teorica", "participacao": "part_pct"})


def cast_measures(df: DataFrame, qtd: str = "qtd_teorica", part: str = "participacao") -> DataFrame:
    """Quantity -> bigint (truncated), weight -> decimal(5,3) (half up), never failing on bad values."""
    return df.withColumns({qtd: PF.to_qtd_teorica(qtd), part: PF.to_participacao(part)})


def refine(landing: DataFrame) -> DataFrame:
    """Type and clean landing rows into refined columns (plus indice and lote_id)."""
    return landing.select(
        "acao",
        PF.normalize_class_label("tipo").alias("tipo"),
        PF.to_qtd_teorica("qtde_teorica").alias("qtd_teorica"),
        PF.to_participacao("part_pct").alias("participacao"),
        "data", "codigo", "indice", "lote_id",
    )


def refine_landing_rows(landing: DataFrame) -> DataFrame:
    """Typed refined rows of the newest delivery of every (indice, data); exact repeats once."""
    return refine(newest_delivery_rows(landing).distinct())


# --------------------------------------------------------------------------- merged set

def _pick_one_per_holding(rows: DataFrame) -> DataFrame:
    """One row per (indice, data, codigo): greatest qtd_teorica, then participacao, acao, tipo.

    NULL ranks lowest. Exact repeats collapse, first within each input partition (partial
    aggregation), so copies are combined before the shuffle.
    """
    best = F.max(F.struct("qtd_teorica", "participacao", "acao", "tipo", "origem")).alias("w")
    return (rows.groupBy(*HOLDING).agg(best)
            .select("w.acao", "w.tipo", "w.qtd_teorica", "w.participacao",
                    "data", "codigo", "indice", "w.origem"))


def merge_into_history(history: DataFrame, refined_landing: DataFrame,
                       landed: DataFrame | None = None) -> DataFrame:
    """Replace whole snapshots of ``history`` with the refined landing snapshots.

    Every (indice, data) present in ``refined_landing`` is taken from it; every other keeps its
    history rows. A date missing from landing never deletes history. Returns the refined
    columns plus ``origem`` ('landing' or 'history'), one row per (indice, data, codigo).
    ``landed`` may give those (indice, data) keys from a cheaper source than the refined rows.
    """
    landed = broadcast_if_small(
        (landed if landed is not None else refined_landing).select(*SNAPSHOT).distinct())
    kept = (history.join(landed, SNAPSHOT, "left_anti")
            .select(*REFINED_COLUMNS).withColumn("origem", F.lit("history")))
    fresh = refined_landing.select(*REFINED_COLUMNS).withColumn("origem", F.lit("landing"))
    return _pick_one_per_holding(kept.unionByName(fresh))


def merged_snapshots(history: DataFrame, landing: DataFrame, source: str | None = None) -> DataFrame:
    """The merged snapshot set M: newest landing deliveries upserted over stored history."""
    key = ["indice", "data", "lote_id"] + ([source] if source else [])
    newest = broadcast_if_small(newest_delivery_keys(landing, source).select(*key))
    refined = refine(newest_delivery_rows(landing, source, newest))
    return merge_into_history(history, refined, newest.select(*SNAPSHOT))


def snapshot_keys(history: DataFrame, landing: DataFrame) -> DataFrame:
    """The (indice, data) of every snapshot of the merged set, from a narrow scan of the inputs.

    Every landing snapshot has a newest delivery with rows, and every history snapshot is
    either kept or replaced, so these are exactly the merged set's snapshots, without
    computing the merge.
    """
    return history.select(*SNAPSHOT).unionByName(landing.select(*SNAPSHOT)).distinct()


# --------------------------------------------------------------------------- calendar

def snapshot_calendar(keys: DataFrame) -> DataFrame:
    """Each index's distinct snapshot dates with the previous one (``data_anterior``) and position.

    ``keys`` is any frame with (indice, data): the merged set itself or, cheaper, its
    snapshot keys. Small (indices x dates); the window runs per index over its dates only.
    """
    dates = keys.select(*SNAPSHOT).distinct()
    order = Window.partitionBy("indice").orderBy("data")
    return (dates.withColumn("data_anterior", F.lag("data").over(order))
            .withColumn("posicao", F.row_number().over(order)))


# --------------------------------------------------------------------------- silver

def holdings_with_previous(merged: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Merged rows at every date except each index's first, with the holding's previous row.

    The previous snapshot is one date for the whole index: the greatest stored date before
    this one. A ticker absent from that snapshot (new, or returning after a gap) has no
    previous row. Implemented as a per-(indice, codigo) lag, which is right exactly when the
    ticker's own previous date equals the index's previous date; a per-ticker group holds at
    most one row per date.
    """
    calendar = broadcast_if_small(
        snapshot_calendar(merged if keys is None else keys).where(F.col("data_anterior").isNotNull())
        .select("indice", "data", "data_anterior"))
    per_ticker = Window.partitionBy("indice", "codigo").orderBy("data")
    prev = F.lag(F.struct(
        F.col("data").alias("data"), F.col("acao").alias("acao"), F.col("tipo").alias("tipo"),
        F.col("qtd_teorica").alias("qtd_teorica"),
        F.col("participacao").alias("participacao"))).over(per_ticker)
    with_lag = merged.withColumn("_prev", prev)
    joined = with_lag.join(calendar, SNAPSHOT, "inner")
    matched = (F.col("_prev.data") == F.col("data_anterior")) & F.col("codigo").isNotNull()
    return joined.select(
        *[c for c in merged.columns],
        F.col("data_anterior"),
        F.when(matched, F.col("_prev")).alias("anterior"),
    )


def silver_from_previous(paired: DataFrame) -> DataFrame:
    """Silver rows: each holding with its change in weight and quantity since the previous snapshot.

    New holdings get zero changes and a NULL ``data_d-1``; departed holdings give no row.
    """
    prev = F.col("anterior")
    var_part = (F.col("participacao") - prev["participacao"]).cast("decimal(15,3)")
    var_qtd = F.try_subtract(F.col("qtd_teorica"), prev["qtd_teorica"])
    return paired.select(
        "acao", "tipo", "qtd_teorica", "participacao",
        F.coalesce(var_part, F.lit(0).cast("decimal(15,3)")).alias("variacao_participacao"),
        F.coalesce(var_qtd, F.lit(0).cast("long")).alias("variacao_qtd_teorica"),
        prev["data"].alias("data_d-1"),
        "data", "codigo", "indice",
    )


def silver_snapshot_deltas(merged: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The silver layer over a merged snapshot set (``keys``: its snapshot keys, if at hand)."""
    return silver_from_previous(holdings_with_previous(merged, keys))


# --------------------------------------------------------------------------- gold and series

def gold_class_totals(silver: DataFrame) -> DataFrame:
    """Per (indice, data, tipo): sums of quantity, weight and both changes (the gold layer)."""
    return (silver.groupBy("indice", "data", "tipo").agg(
        F.sum("qtd_teorica").alias("soma_qtd_teorica"),
        F.sum("participacao").cast("decimal(15,3)").alias("soma_participacao"),
        F.sum("variacao_participacao").cast("decimal(15,3)").alias("soma_variacao_participacao"),
        F.sum("variacao_qtd_teorica").alias("soma_variacao_qtd_teorica"),
    ).select(*GOLD_COLUMNS))


def daily_quantity_change(silver: DataFrame) -> DataFrame:
    """Per (indice, data): total change in theoretical quantity since the previous snapshot.

    New and returning tickers add 0 and departed tickers add nothing, so this is not the
    change in the index's total quantity. Ordered by indice, then date.
    """
    return (silver.groupBy("indice", "data")
            .agg(F.sum("variacao_qtd_teorica").alias("somatoria_variacao"))
            .orderBy("indice", "data"))


def order_daily_series(daily: DataFrame) -> DataFrame:
    """The daily series with ``data`` as a DATE, ordered for charting."""
    return (daily.select("indice", F.to_date("data", "yyyy-MM-dd").alias("data"),
                         "somatoria_variacao")
            .orderBy("indice", "data"))


def daily_weight_change(silver: DataFrame) -> DataFrame:
    """Per (indice, data): summed weight change, new holdings and rows."""
    return silver.groupBy("indice", "data").agg(
        F.sum("variacao_participacao").cast("decimal(15,3)").alias("soma_variacao_participacao"),
        F.count(F.when(F.col("data_d-1").isNull(), 1)).alias("novos"),
        F.count(F.lit(1)).alias("linhas"),
    )


def cumulative_quantity_change(daily: DataFrame) -> DataFrame:
    """Running total of the daily quantity change per index (small input: indices x dates)."""
    running = (Window.partitionBy("indice").orderBy("data")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("indice", "data", "somatoria_variacao",
                        F.sum("somatoria_variacao").over(running).alias("acumulado"))


# --------------------------------------------------------------------------- one-date steps

def filter_latest_snapshot(history: DataFrame, before: str | None = None) -> DataFrame:
    """All rows of the greatest stored date (optionally the greatest date before ``before``).

    This is every row of that date, not the latest row per ticker. The date comes from a
    one-column aggregate and is applied as a filter on the date column.
    """
    dates = history if before is None else history.where(F.col("data") < F.lit(before))
    latest = dates.agg(F.max("data").alias("max_data"))
    return dates.join(F.broadcast(latest), F.col("data") == F.col("max_data"), "left_semi")


def join_previous_snapshot(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Silver rows of one batch: each current holding with its row in ``previous``, by ticker.

    Left join on codigo (and indice): new tickers stay with zero changes and a NULL
    ``data_d-1``; tickers only in ``previous`` disappear.
    """
    prev = previous.select("indice", "codigo", F.struct(
        F.col("data").alias("data"), F.col("acao").alias("acao"), F.col("tipo").alias("tipo"),
        F.col("qtd_teorica").alias("qtd_teorica"),
        F.col("participacao").alias("participacao")).alias("anterior"))
    return silver_from_previous(current.join(prev, ["indice", "codigo"], "left"))


def normalize_class_labels(landing: DataFrame) -> DataFrame:
    """Every distinct raw share-class label with its normalised form and how many rows carry it.

    A NULL label is its own row (NULL in, NULL out).
    """
    return (landing.groupBy(F.col("tipo").alias("tipo_bruto"))
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select("tipo_bruto", PF.normalize_class_label("tipo_bruto").alias("tipo"), "linhas"))
