"""How likely a landing delivery is faulty, learned from the deliveries that were later corrected.

A delivery is compared with the two snapshots before it, as they were first delivered: quantities that
agree with neither, and tickers held in both that are gone. How often such deliveries were corrected gives
the chance. Nothing that came in after a delivery for its own snapshot has a part in its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.operators.sizing import broadcast_if_small, written_once
from pregao.operators.snapshots import HOLDING, REFINED_COLUMNS, SNAPSHOT, delivery_ranking, refine

DELIVERY = ["indice", "data", "lote_id"]
# A quantity counts as moved when it is off by more than this share.
SAME_QUANTITY = 0.02
# What is known of a delivery, each a small number up to LAST_GRADE.
SIGNS = ["movidos", "ausentes", "repetida"]
LAST_GRADE = 5


def corrected_deliveries(rows: DataFrame, ranking: DataFrame) -> DataFrame:
    """Deliveries with ``corrigida``: whether the newest one of the same snapshot holds other rows.

    ``rows`` are distinct refined landing rows, ``ranking`` their deliveries by recency. NULLs are equal.
    """
    newest = F.col("ordem") == 1
    shared = F.max(newest.cast("int")).over(Window.partitionBy(*REFINED_COLUMNS))
    counts = (rows.join(ranking, DELIVERY).withColumn("comum", shared)
              .groupBy(*DELIVERY, "recebido_em", "ordem", "entregas")
              .agg(F.count("*").alias("linhas"), F.sum("comum").alias("comuns")))
    wanted = F.max(F.when(newest, F.col("linhas"))).over(Window.partitionBy(*SNAPSHOT))
    return (counts.withColumn("corrigida", (F.col("comuns") != F.col("linhas")) | (F.col("linhas") != wanted))
            .select(*DELIVERY, "recebido_em", "corrigida", (F.col("ordem") < F.col("entregas")).cast("int").alias("repetida")))


def _expected(history: DataFrame, first: DataFrame) -> DataFrame:
    """(indice, data, codigo, antes): a ticker's quantities in the two snapshots before each date.

    ``first`` holds the rows of first deliveries. Stored history stands in for dates never delivered.
    """
    landed = broadcast_if_small(first.select(*SNAPSHOT).distinct())
    known = (history.join(landed, SNAPSHOT, "left_anti").select(*HOLDING, "qtd_teorica").unionByName(first.select(*HOLDING, "qtd_teorica"))
             .where(F.col("codigo").isNotNull()).groupBy(*HOLDING).agg(F.max("qtd_teorica").alias("qtd_teorica")))
    dates = history.select(*SNAPSHOT).unionByName(first.select(*SNAPSHOT)).distinct()
    order = Window.partitionBy("indice").orderBy("data")
    following = F.array_compact(F.array(F.lead("data", 1).over(order), F.lead("data", 2).over(order)))
    return (known.join(broadcast_if_small(dates.withColumn("seguintes", following)), SNAPSHOT)
            .select("indice", F.explode("seguintes").alias("data"), "codigo", F.struct("qtd_teorica").alias("antes"))
            .groupBy(*HOLDING).agg(F.collect_list("antes").alias("antes")))


def _grade(n: Column) -> Column:
    """0 for none, then one more each time the number about doubles, below ``LAST_GRADE``."""
    return F.least(F.floor(F.log2(n + 1)), F.lit(LAST_GRADE - 1)).cast("int")


def delivery_signs(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """Per delivery ``movidos`` and ``ausentes``, the graded numbers of moved and of missing tickers.

    A delivery in which a quarter of the tickers moved has the last grade: whole indices are rebalanced at times.
    """
    now, before = F.col("qtd_teorica"), F.col("antes")
    same = F.exists(before, lambda b: F.coalesce(F.abs(now - b["qtd_teorica"]) <= SAME_QUANTITY * F.abs(b["qtd_teorica"]), F.lit(True)))
    held_in_both = F.coalesce(F.size(before), F.lit(0)) == 2
    # One row per ticker first, so a ticker listed twice counts once.
    found = (rows.join(expected, HOLDING, "left")
             .groupBy(*DELIVERY, "codigo").agg(F.max((before.isNotNull() & ~same).cast("int")).alias("movido"),
                                               F.max(held_in_both.cast("int")).alias("esperado"))
             .groupBy(*DELIVERY).agg(F.count("*").alias("n"), F.sum("movido").alias("movidos"), F.sum("esperado").alias("presentes")))
    total = broadcast_if_small(expected.where(F.size("antes") == 2).groupBy(*SNAPSHOT).agg(F.count("*").alias("esperados")))
    moved, missing = F.coalesce("movidos", F.lit(0)), F.coalesce(F.col("esperados") - F.col("presentes"), F.lit(0))
    return (found.join(total, SNAPSHOT, "left")
            .select(*DELIVERY, F.when(moved * 4 >= F.col("n"), LAST_GRADE).otherwise(_grade(moved)).alias("movidos"),
                    _grade(missing).alias("ausentes")))


def fault_chances(deliveries: DataFrame) -> DataFrame:
    """Add ``prob`` to deliveries with ``corrigida`` and the ``SIGNS``: a naive Bayes estimate.

    The counts leave out all deliveries of the snapshot that is scored. They are whole numbers and added
    in a fixed order, so reruns agree exactly.
    """
    deliveries = deliveries.withColumn("falha", F.col("corrigida").cast("int"))
    whole, own = Window.partitionBy(F.lit(0)), Window.partitionBy(*SNAPSHOT)
    odds = None
    for sign in SIGNS:
        # At most LAST_GRADE + 1 rows, whatever the number of deliveries.
        seen = deliveries.groupBy(sign).agg(F.count("*").alias("n"), F.sum("falha").alias("f"))
        seen = seen.withColumns({"total_n": F.sum("n").over(whole), "total_f": F.sum("f").over(whole)})
        alike = Window.partitionBy(*SNAPSHOT, sign)
        deliveries = deliveries.join(F.broadcast(seen), sign)
        faulty, all_faulty = F.col("f") - F.sum("falha").over(alike), F.col("total_f") - F.sum("falha").over(own)
        right = F.col("n") - F.count("*").over(alike) - faulty
        all_right = F.col("total_n") - F.count("*").over(own) - all_faulty
        share = lambda part, total: (part + 1) / (total + LAST_GRADE + 1)
        deliveries = deliveries.withColumns({f"{sign}_razao": F.log(share(faulty, all_faulty) / share(right, all_right)),
                                             "antes_de_ver": F.log((all_faulty + 1) / (all_right + 1))}).drop("n", "f", "total_n", "total_f")
        odds = F.col(f"{sign}_razao") if odds is None else odds + F.col(f"{sign}_razao")
    return deliveries.withColumn("prob", 1 / (1 + F.exp(-(F.col("antes_de_ver") + odds))))


def delivery_fault_model(history: DataFrame, landing: DataFrame) -> DataFrame:
    """Per landing delivery: whether it was corrected later, and the learned chance that it would be."""
    rows = written_once(refine(landing).distinct())
    ranking = broadcast_if_small(delivery_ranking(landing))
    first = rows.join(ranking.where(F.col("ordem") == F.col("entregas")), DELIVERY, "left_semi")
    signs = delivery_signs(rows, written_once(_expected(history, first)))
    deliveries = written_once(corrected_deliveries(rows, ranking).join(signs, DELIVERY))
    return fault_chances(deliveries).select(*DELIVERY, "recebido_em", "corrigida", "prob")
