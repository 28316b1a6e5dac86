"""Holding-by-holding comparison of two versions of the same snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.operators.snapshots import (
    delivery_ranking, newest_delivery_keys, newest_delivery_rows, refine,
)
from pregao.operators.sizing import broadcast_if_small

VALUES = ["acao", "tipo", "qtd_teorica", "participacao"]


def one_per_ticker(refined: DataFrame) -> DataFrame:
    """One row per (indice, data, codigo): greatest qtd_teorica, participacao, acao, tipo."""
    best = F.max(F.struct("qtd_teorica", "participacao", "acao", "tipo")).alias("w")
    return (refined.groupBy("indice", "data", "codigo").agg(best)
            .select("indice", "data", "codigo", *[F.col(f"w.{c}").alias(c) for c in VALUES]))


def _side(df: DataFrame, tag: str) -> DataFrame:
    return df.select("indice", "data", "codigo",
                     *[F.col(c).alias(f"{c}_{tag}") for c in VALUES],
                     F.lit(True).alias(f"em_{tag}"))


def _outer(a: DataFrame, b: DataFrame, ta: str, tb: str) -> DataFrame:
    left, right = _side(a, ta).alias("l"), _side(b, tb).alias("r")
    cond = ((F.col("l.indice") == F.col("r.indice")) & (F.col("l.data") == F.col("r.data"))
            & F.col("l.codigo").eqNullSafe(F.col("r.codigo")))
    joined = left.join(right, cond, "full_outer")
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"{c}_{ta}").eqNullSafe(F.col(f"{c}_{tb}"))
    return joined.select(
        F.coalesce("l.indice", "r.indice").alias("indice"),
        F.coalesce("l.data", "r.data").alias("data"),
        F.when(F.col(f"em_{ta}").isNotNull(), F.col("l.codigo")).otherwise(F.col("r.codigo")).alias("codigo"),
        F.coalesce(F.col(f"em_{ta}"), F.lit(False)).alias(f"em_{ta}"),
        F.coalesce(F.col(f"em_{tb}"), F.lit(False)).alias(f"em_{tb}"),
        *[F.col(f"{c}_{t}") for c in VALUES for t in (ta, tb)],
        same.alias("iguais"))


def reports_vs_landing(report_rows: DataFrame, landing: DataFrame) -> DataFrame:
    """Per (indice, data) with both an accepted file and a landing delivery: matching counts.

    A is the newest accepted file (greatest modified_at, then file_id), B the newest landing
    delivery, both refined with exact repeats once. Counts holdings equal in both, different,
    only in the file and only in landing.
    """
    key = ["indice", "data", "lote_id"]
    a_keys = broadcast_if_small(newest_delivery_keys(report_rows).select(*key))
    b_keys = broadcast_if_small(newest_delivery_keys(landing).select(*key))
    # Snapshots with both a file and a landing delivery, from the small key tables.
    both = broadcast_if_small(a_keys.select("indice", "data")
                              .join(b_keys.select("indice", "data"), ["indice", "data"]))
    a_keys = a_keys.join(both, ["indice", "data"], "left_semi")
    b_keys = b_keys.join(both, ["indice", "data"], "left_semi")
    a = one_per_ticker(refine(newest_delivery_rows(report_rows, keys=a_keys).distinct()))
    b = one_per_ticker(refine(newest_delivery_rows(landing, keys=b_keys).distinct()))
    cmp = _outer(a, b, "arquivo", "landing")
    in_both = F.col("em_arquivo") & F.col("em_landing")
    return cmp.groupBy("indice", "data").agg(
        F.count(F.when(in_both & F.col("iguais"), 1)).alias("iguais"),
        F.count(F.when(in_both & ~F.col("iguais"), 1)).alias("diferentes"),
        F.count(F.when(F.col("em_arquivo") & ~F.col("em_landing"), 1)).alias("so_arquivo"),
        F.count(F.when(F.col("em_landing") & ~F.col("em_arquivo"), 1)).alias("so_landing"))


def snapshot_redelivery_diff(landing: DataFrame) -> DataFrame:
    """What the newest delivery of a snapshot changed against the delivery before it.

    Only snapshots delivered at least twice. One row per ticker that entered ('entrou'),
    left ('saiu') or changed any of name, class, quantity or weight ('alterado').
    """
    ranked = delivery_ranking(landing).where(F.col("entregas") >= 2)
    pair = broadcast_if_small(
        ranked.groupBy("indice", "data").agg(
            F.max(F.when(F.col("ordem") == 1, F.col("lote_id"))).alias("lote_novo"),
            F.max(F.when(F.col("ordem") == 2, F.col("lote_id"))).alias("lote_anterior")))
    rows = landing.join(pair, ["indice", "data"])
    nova = one_per_ticker(refine(rows.where(F.col("lote_id") == F.col("lote_novo"))
                                 .select(*landing.columns).distinct()))
    anterior = one_per_ticker(refine(rows.where(F.col("lote_id") == F.col("lote_anterior"))
                                     .select(*landing.columns).distinct()))
    cmp = _outer(nova, anterior, "nova", "anterior")
    mudanca = (F.when(F.col("em_nova") & ~F.col("em_anterior"), "entrou")
               .when(F.col("em_anterior") & ~F.col("em_nova"), "saiu")
               .when(~F.col("iguais"), "alterado"))
    return (cmp.withColumn("mudanca", mudanca).where(F.col("mudanca").isNotNull())
            .join(pair, ["indice", "data"])
            .select("indice", "data", "lote_novo", "lote_anterior", "codigo", "mudanca",
                    F.col("qtd_teorica_anterior").alias("qtd_anterior"),
                    F.col("qtd_teorica_nova").alias("qtd_nova"),
                    F.col("participacao_anterior").alias("part_anterior"),
                    F.col("participacao_nova").alias("part_nova")))
