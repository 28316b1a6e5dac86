"""Analytics over the merged snapshot set M and its silver deltas.

Aggregations are keyed by (indice, data) or finer and run with partial (map-side)
aggregation. Windows run either over per-ticker series (bounded by the number of dates) or
over small per-index calendars; ranking windows with a row limit get Spark's map-side
group limit, so a very large snapshot never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.operators.sizing import broadcast_if_small, written_once
from pregao.operators.snapshots import (
    SNAPSHOT, holdings_with_previous, snapshot_calendar,
)

HOLDING_VALUES = ["codigo", "acao", "tipo", "qtd_teorica", "participacao"]


def _keys(merged: DataFrame, keys: DataFrame | None) -> DataFrame:
    return (merged if keys is None else keys).select(*SNAPSHOT)


def latest_snapshot_per_index(merged: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """All rows of each index's greatest stored date (not the latest row per ticker)."""
    newest = broadcast_if_small(_keys(merged, keys).groupBy("indice").agg(F.max("data").alias("max_data")))
    return (merged.join(newest, "indice")
            .where(F.col("data") == F.col("max_data"))
            .select("indice", "max_data", *HOLDING_VALUES))


def snapshot_as_of_date(merged: DataFrame, as_of: str, keys: DataFrame | None = None) -> DataFrame:
    """Each index's composition as it stood on ``as_of``: its greatest snapshot on or before it."""
    current = broadcast_if_small(
        _keys(merged, keys).where(F.col("data") <= F.lit(as_of))
        .groupBy("indice").agg(F.max("data").alias("data_vigente")))
    return (merged.where(F.col("data") <= F.lit(as_of))
            .join(current, "indice")
            .where(F.col("data") == F.col("data_vigente"))
            .select("indice", "data_vigente", *HOLDING_VALUES))


def ticker_membership_spells(merged: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Maximal runs of consecutive index calendar dates at which a ticker is held.

    Gaps-and-islands: position of the date in the index calendar minus the position of the
    row in the ticker's own series is constant along a spell.
    """
    calendar = broadcast_if_small(snapshot_calendar(_keys(merged, keys)).select("indice", "data", "posicao"))
    per_ticker = Window.partitionBy("indice", "codigo").orderBy("data")
    rows = (merged.select("indice", "codigo", "data")
            .join(calendar, SNAPSHOT)
            .withColumn("ilha", F.col("posicao") - F.row_number().over(per_ticker)))
    return (rows.groupBy("indice", "codigo", "ilha")
            .agg(F.min("data").alias("inicio"), F.max("data").alias("fim"),
                 F.count(F.lit(1)).alias("datas"))
            .select("indice", "codigo", "inicio", "fim", "datas"))


def share_class_changes(merged: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Holdings whose share-class label differs from their row in the previous snapshot."""
    paired = holdings_with_previous(merged, keys)
    prev_tipo = F.col("anterior.tipo")
    return (paired.where(F.col("anterior").isNotNull() & ~F.col("tipo").eqNullSafe(prev_tipo))
            .select("indice", "data", "codigo", prev_tipo.alias("tipo_anterior"), "tipo"))


def implied_price_moves(merged: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """How each holding's price moved against its index since the previous snapshot, as a factor.

    A weight is price times quantity as a share of the index, so weight per quantity follows the price.
    Only holdings with a positive weight and quantity in both snapshots have a factor.
    """
    before = F.col("anterior")
    price = lambda weight, quantity: weight.cast("double") / quantity
    sides = [F.col("participacao"), F.col("qtd_teorica"), before["participacao"], before["qtd_teorica"]]
    priced = holdings_with_previous(merged, keys).where((sides[0] > 0) & (sides[1] > 0) & (sides[2] > 0) & (sides[3] > 0))
    return priced.select("indice", "data", "codigo", "data_anterior", (price(*sides[:2]) / price(*sides[2:])).alias("fator_preco"))


def rebalance_turnover(silver: DataFrame) -> DataFrame:
    """Per snapshot: half the absolute weight change (turnover), changed holdings, absolute quantity change."""
    return silver.groupBy("indice", "data").agg(
        (F.sum(F.abs("variacao_participacao")) / 2).cast("decimal(16,4)").alias("giro"),
        F.count(F.when(F.col("variacao_qtd_teorica") != 0, 1)).alias("qtd_alteradas"),
        F.sum(F.abs("variacao_qtd_teorica")).alias("soma_abs_variacao_qtd"),
    )


def _top_rows(df: DataFrame, group: list[str], order: list, k: int,
              rank_name: str = "posicao") -> DataFrame:
    """The first ``k`` rows per group by ``order`` (map-side limited before the shuffle)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def snapshot_concentration(merged: DataFrame) -> DataFrame:
    """Per snapshot: members, largest weight, top-5 weight, Herfindahl index and effective members.

    hhi is summed exactly in decimal and converted to double once, so it does not depend on
    summation order.
    """
    weighted = merged.where(F.col("participacao").isNotNull())
    stats = merged.groupBy("indice", "data").agg(
        F.count(F.lit(1)).alias("membros"),
        F.max("participacao").alias("maior"),
        (F.sum(F.col("participacao") * F.col("participacao")).cast("double") / 10000.0).alias("hhi"),
    )
    top5 = (_top_rows(weighted.select("indice", "data", "participacao"), SNAPSHOT,
                      [F.col("participacao").desc()], 5)
            .groupBy("indice", "data")
            .agg(F.sum("participacao").cast("decimal(15,3)").alias("top5")))
    return (stats.join(top5, SNAPSHOT, "left")
            .select("indice", "data", "membros", "maior", "top5", "hhi",
                    F.when(F.col("hhi") != 0, 1.0 / F.col("hhi")).alias("membros_efetivos")))


def snapshot_calendar_gaps(merged: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Weekdays strictly inside each index's covered period with no snapshot of that index."""
    calendar = _keys(merged, keys).distinct()
    spans = calendar.groupBy("indice").agg(F.min("data").alias("ini"), F.max("data").alias("fim"))
    days = (spans.select("indice", F.explode(F.sequence(
                F.to_date("ini"), F.to_date("fim"), F.expr("INTERVAL 1 DAY"))).alias("dia"),
                "ini", "fim")
            .select("indice", F.date_format("dia", "yyyy-MM-dd").alias("data_ausente"),
                    (F.weekday("dia") + 1).alias("dia_semana"), "ini", "fim")
            .where((F.col("dia_semana") <= 5) & (F.col("data_ausente") > F.col("ini"))
                   & (F.col("data_ausente") < F.col("fim"))))
    present = calendar.withColumnRenamed("data", "data_ausente")
    return (days.join(present, ["indice", "data_ausente"], "left_anti")
            .select("indice", "data_ausente", "dia_semana"))


def ticker_index_memberships(merged: DataFrame) -> DataFrame:
    """Per (data, codigo): how many indices hold the ticker, which ones, and their total quantity."""
    grouped = merged.groupBy("data", "codigo").agg(
        F.array_sort(F.collect_set("indice")).alias("lista"),
        F.sum("qtd_teorica").alias("soma_qtd"),
    )
    return grouped.select("data", "codigo", F.size("lista").cast("long").alias("indices"),
                          "lista", "soma_qtd")


def index_pair_overlap(merged: DataFrame) -> DataFrame:
    """Per date and pair of indices sharing a ticker: shared tickers, union and Jaccard index.

    Pairs come from a self-join on (data, codigo), so only pairs that share something are
    produced, and their counts are combined map-side before the shuffle.
    """
    members = written_once(merged.where(F.col("codigo").isNotNull()).select("data", "codigo", "indice").distinct())
    sizes = members.groupBy("data", "indice").agg(F.count(F.lit(1)).alias("n"))
    a = members.alias("a")
    b = members.alias("b")
    shared = (a.join(b, (F.col("a.data") == F.col("b.data")) & (F.col("a.codigo") == F.col("b.codigo"))
                     & (F.col("a.indice") < F.col("b.indice")))
              .groupBy(F.col("a.data").alias("data"), F.col("a.indice").alias("indice_a"),
                       F.col("b.indice").alias("indice_b"))
              .agg(F.count(F.lit(1)).alias("comuns")))
    size_a = sizes.select("data", F.col("indice").alias("indice_a"), F.col("n").alias("n_a"))
    size_b = sizes.select("data", F.col("indice").alias("indice_b"), F.col("n").alias("n_b"))
    return (shared.join(size_a, ["data", "indice_a"]).join(size_b, ["data", "indice_b"])
            .select("data", "indice_a", "indice_b", "comuns",
                    (F.col("n_a") + F.col("n_b") - F.col("comuns")).alias("uniao"))
            .withColumn("jaccard", F.col("comuns").cast("double") / F.col("uniao")))


def approx_distinct_tickers_by_class(merged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (data, tipo): approximate distinct tickers (HyperLogLog++) and exact rows."""
    return merged.groupBy("data", "tipo").agg(
        F.approx_count_distinct("codigo", rsd).alias("papeis"),
        F.count(F.lit(1)).alias("linhas"),
    )


def ticker_name_changes(merged: DataFrame) -> DataFrame:
    """Dates on which a ticker's stock name differs from its name at its previous named date.

    The name of a ticker at a date is the greatest of its trimmed, non-NULL names across
    indices. The per-ticker window is bounded by the number of dates.
    """
    trimmed = F.regexp_replace("acao", r"^\s+|\s+$", "")
    names = (merged.where(F.col("acao").isNotNull())
             .groupBy("codigo", "data").agg(F.max(trimmed).alias("nome")))
    prev = F.lag("nome").over(Window.partitionBy("codigo").orderBy("data"))
    return (names.withColumn("nome_anterior", prev)
            .where(F.col("nome_anterior").isNotNull() & (F.col("nome") != F.col("nome_anterior")))
            .select("codigo", "data", "nome_anterior", "nome"))


def company_exposure(merged: DataFrame) -> DataFrame:
    """Per snapshot and company: how many of its tickers the index holds, and their total weight.

    A ticker belongs to the company of its latest non-empty name in any index, at all its dates, so a
    renamed company keeps one history. A ticker that never had a name is its own company.
    """
    held = written_once(merged.where(F.col("codigo").isNotNull()).select(*SNAPSHOT, "codigo", "acao", "participacao"))
    trimmed = F.regexp_replace("acao", r"^\s+|\s+$", "")
    names = held.groupBy("codigo", "data").agg(F.max(trimmed).alias("nome")).where("nome <> ''")
    companies = broadcast_if_small(names.groupBy("codigo").agg(F.max_by("nome", "data").alias("nome")))
    return (held.join(companies, "codigo", "left")
            .groupBy(*SNAPSHOT, F.coalesce("nome", "codigo").alias("empresa"))
            .agg(F.count(F.lit(1)).alias("papeis"), F.sum("participacao").cast("decimal(15,3)").alias("soma_participacao")))


def gold_consistency_check(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per snapshot: silver sums next to gold sums, and whether both pairs agree."""
    s = silver.groupBy("indice", "data").agg(
        F.sum("qtd_teorica").alias("soma_qtd_silver"),
        F.sum("variacao_qtd_teorica").alias("soma_var_silver"))
    g = gold.groupBy("indice", "data").agg(
        F.sum("soma_qtd_teorica").alias("soma_qtd_gold"),
        F.sum("soma_variacao_qtd_teorica").alias("soma_var_gold"))
    return (s.join(g, SNAPSHOT, "left")
            .select("indice", "data", "soma_qtd_silver", "soma_qtd_gold", "soma_var_silver",
                    "soma_var_gold",
                    (F.col("soma_qtd_silver").eqNullSafe(F.col("soma_qtd_gold"))
                     & F.col("soma_var_silver").eqNullSafe(F.col("soma_var_gold"))).alias("consistente")))


def index_total_quantity(merged: DataFrame, daily: DataFrame) -> DataFrame:
    """Per snapshot: total quantity, its true change since the previous snapshot, and the flagship sum.

    ``efeito_entradas_saidas`` is the part of the true change the sum of per-holding deltas
    misses: entries, exits and returns.
    """
    totals = merged.groupBy("indice", "data").agg(
        F.count(F.lit(1)).alias("membros"), F.sum("qtd_teorica").alias("total_qtd"))
    prev_total = F.lag("total_qtd").over(Window.partitionBy("indice").orderBy("data"))
    return (totals.withColumn("variacao_total", F.try_subtract(F.col("total_qtd"), prev_total))
            .join(daily.select("indice", "data", "somatoria_variacao"), SNAPSHOT, "left")
            .select("indice", "data", "membros", "total_qtd", "variacao_total",
                    "somatoria_variacao",
                    F.try_subtract(F.col("variacao_total"), F.col("somatoria_variacao"))
                    .alias("efeito_entradas_saidas")))


def approx_weight_quantiles(merged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per snapshot: count of weights and approximate quartiles (values taken from the data)."""
    q = F.percentile_approx("participacao", [0.25, 0.5, 0.75], accuracy)
    return (merged.where(F.col("participacao").isNotNull())
            .groupBy("indice", "data")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("indice", "data", "n", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def weight_total_check(merged: DataFrame) -> DataFrame:
    """Per snapshot: its rows, missing weights, the sum of weights and its gap to 100 percent."""
    total = F.sum("participacao").cast("decimal(15,3)")
    return merged.groupBy("indice", "data").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(F.col("participacao").isNull(), 1)).alias("sem_participacao"),
        total.alias("soma_participacao"), (total - 100).cast("decimal(15,3)").alias("desvio"))


def top_weighted_holdings(merged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest holdings by weight in every snapshot (ties by ticker)."""
    ranked = _top_rows(merged.where(F.col("participacao").isNotNull()), SNAPSHOT,
                       [F.col("participacao").desc(), F.col("codigo").asc_nulls_last()], k)
    return ranked.select("indice", "data", "posicao", "codigo", "acao", "participacao")


def ticker_weight_moving_average(merged: DataFrame, snapshots: int = 5,
                                 keys: DataFrame | None = None) -> DataFrame:
    """Each holding's mean weight over the index's last ``snapshots`` snapshot dates.

    Dates where the ticker is absent (or unweighted) are skipped, and ``n_5`` says how many
    weights were averaged. The window is per (indice, codigo), ranged over calendar positions.
    """
    calendar = broadcast_if_small(snapshot_calendar(_keys(merged, keys)).select("indice", "data", "posicao"))
    span = (Window.partitionBy("indice", "codigo").orderBy("posicao")
            .rangeBetween(-(snapshots - 1), 0))
    return (merged.join(calendar, SNAPSHOT)
            .select("indice", "data", "codigo",
                    (F.sum("participacao").over(span).cast("double") / F.nullif(F.count("participacao").over(span), F.lit(0)))
                    .alias("media_5"),
                    F.count("participacao").over(span).alias("n_5")))
