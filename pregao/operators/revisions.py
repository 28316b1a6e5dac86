"""The daily series as it was known at a past time, next to what is known now.

A figure compares two snapshots, and each of them is whatever had been delivered by then. Which
deliveries those are is decided on small tables of dates and deliveries; the rows are then read once,
for just the figures that they enter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao import functions as PF
from pregao.operators.sizing import broadcast_if_small
from pregao.operators.snapshots import SNAPSHOT

ALWAYS = -(1 << 63)


def _previous_dates(dates: DataFrame) -> DataFrame:
    """Per (indice, data): the greatest earlier date known when the date itself was first delivered, and now.

    ``dates`` has ``desde``, since when the date is known, and ``lida``, when its figure came out. The
    dates of an index are folded in order, keeping those that no later date was known before.
    """
    none = F.struct(F.expr("cast(array() as array<struct<data:string,desde:bigint>>)").alias("vistas"),
                    F.expr("cast(array() as array<struct<data:string,inicial:string>>)").alias("saida"))

    def step(state: Column, date: Column) -> Column:
        known = F.filter(state["vistas"], lambda d: d["desde"] <= date["lida"])
        kept = F.filter(state["vistas"], lambda d: d["desde"] <= date["desde"])
        own = date["data"].alias("data")
        previous = F.try_element_at(known, F.lit(-1))["data"].alias("inicial")
        return F.struct(F.concat(kept, F.array(F.struct(own, date["desde"].alias("desde")))).alias("vistas"),
                        F.concat(state["saida"], F.array(F.struct(own, previous))).alias("saida"))

    ordered = F.array_sort(F.collect_list(F.struct("data", "desde", "lida")))
    folded = dates.groupBy("indice").agg(F.aggregate(ordered, none, step, lambda s: s["saida"]).alias("saida"))
    return (folded.select("indice", F.inline("saida"))
            .withColumn("final", F.lag("data").over(Window.partitionBy("indice").orderBy("data"))))


def _latest(deliveries: Column, until: Column | None = None) -> Column:
    """The newest delivery (time, then lote_id), optionally of those up to a time."""
    return F.array_max(deliveries if until is None else F.filter(deliveries, lambda e: e["em"] <= until))


def _figures(history: DataFrame, landing: DataFrame) -> DataFrame:
    """Per delivered snapshot: when it came out, and the deliveries behind its figure then and now.

    ``versoes`` holds one or two different (anterior, atual, base): the previous date, the delivery of this
    snapshot and that of the previous one, which is null where the stored history supplies it.
    """
    delivered = (landing.select(*SNAPSHOT, F.struct(F.col("recebido_em").alias("em"), "lote_id").alias("entrega")).distinct()
                 .groupBy(*SNAPSHOT).agg(F.collect_list("entrega").alias("entregas"), F.min("entrega.em").alias("publicado_em")))
    known = delivered.select(*SNAPSHOT, F.unix_micros("publicado_em").alias("lida")).unionByName(
        history.select(*SNAPSHOT).distinct().withColumn("antiga", F.lit(ALWAYS)), allowMissingColumns=True)
    dates = known.groupBy(*SNAPSHOT).agg(F.max("lida").alias("lida"), F.coalesce(F.max("antiga"), F.max("lida")).alias("desde"))
    earlier = lambda name: delivered.select("indice", F.col("data").alias(name), F.col("entregas").alias(f"de_{name}"))
    out = F.col("publicado_em")
    version = lambda name, until: F.struct(F.col(name).alias("anterior"), _latest(F.col("entregas"), until).alias("atual"),
                                           _latest(F.col(f"de_{name}"), until).alias("base"))
    return (delivered.join(_previous_dates(dates), SNAPSHOT)
            .join(earlier("inicial"), ["indice", "inicial"], "left").join(earlier("final"), ["indice", "final"], "left")
            .select(*SNAPSHOT, "publicado_em", F.array_distinct(F.array(version("inicial", out), version("final", None))).alias("versoes")))


def daily_series_revisions(history: DataFrame, landing: DataFrame) -> DataFrame:
    """Per delivered (indice, data): the total quantity change as first published, as known now, and the difference.

    ``publicado_em`` is when the snapshot was first delivered. The first figure sees the stored history and
    all deliveries up to that time, of any date. An index's first date has no figure (NULL).
    """
    figures = _figures(history, landing).persist()
    versions = figures.select("indice", F.col("data").alias("figura"), F.posexplode("versoes").alias("versao", "v")).where("v.anterior is not null")
    use = lambda date, delivery, current: F.struct(date.alias("data"), delivery.alias("entrega"), F.lit(current).alias("atual"))
    uses = versions.select("indice", "figura", "versao", F.inline(F.array(
        use(F.col("figura"), F.col("v.atual"), True), use(F.col("v.anterior"), F.col("v.base"), False))))
    from_landing = broadcast_if_small(uses.where("entrega is not null").select(
        "indice", "data", F.col("entrega.lote_id").alias("lote_id"), F.col("entrega.em").alias("ate"), "figura", "versao", "atual"))
    from_history = broadcast_if_small(uses.where("entrega is null").select("indice", "data", "figura", "versao", "atual"))
    columns = ["indice", "figura", "versao", "codigo", "atual", "qtd_teorica"]
    rows = (landing.select(*SNAPSHOT, "lote_id", "recebido_em", "codigo", PF.to_qtd_teorica("qtde_teorica").alias("qtd_teorica"))
            .join(from_landing, [*SNAPSHOT, "lote_id"]).where("recebido_em <= ate").select(*columns)
            .unionByName(history.join(from_history, SNAPSHOT).select(*columns)))
    now, before = F.max(F.when(F.col("atual"), F.col("qtd_teorica"))), F.max(F.when(~F.col("atual"), F.col("qtd_teorica")))
    change = F.when(F.col("codigo").isNotNull(), F.try_subtract(F.col("agora"), F.col("antes")))
    values = (rows.groupBy("indice", "figura", "versao", "codigo").agg(now.alias("agora"), before.alias("antes"))
              .groupBy("indice", F.col("figura").alias("data")).agg(
                  *(F.sum(F.when(F.col("versao") == k, F.coalesce(change, F.lit(0)))).alias(f"valor_{k}") for k in (0, 1))))
    first = F.col("valor_0")
    last = F.when(F.size("versoes") == 2, F.col("valor_1")).otherwise(first)
    return (figures.join(values, SNAPSHOT, "left")
            .select(*SNAPSHOT, "publicado_em", first.alias("valor_inicial"), last.alias("valor_final"), F.try_subtract(last, first).alias("revisao")))
