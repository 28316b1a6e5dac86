"""Hand-worked cases of what entered, left and was revised; the membership model on held-out snapshots."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pregao.operators import snapshots as S
from pregao.operators.revisions import daily_series_revisions
from pregao.sources import read_table

LANDING = ("lote_id long, indice string, recebido_em timestamp, codigo string, acao string, tipo string, "
           "qtde_teorica double, part_pct double, data string")
REFINED = "acao string, tipo string, qtd_teorica long, participacao decimal(5,3), data string, codigo string, indice string"


def merged_set(spark, held):
    """Made-up holdings {date: {ticker: quantity}} of one index."""
    return spark.createDataFrame([("n", "ON", q, None, d, t, "I") for d, tickers in held.items() for t, q in tickers.items()], REFINED)


def at(hour):
    return dt.datetime(2031, 1, 10, hour, tzinfo=dt.timezone.utc)


def test_late_and_corrected_deliveries_revise_published_figures(spark):
    """Made-up deliveries: the 2nd arrives after the 3rd; the 3rd is corrected twice, once after the 6th came out."""
    deliveries = [(1, "2031-01-03", 2, {"A": 30}), (2, "2031-01-02", 4, {"A": 20, "B": 1}), (3, "2031-01-03", 5, {"A": 33}),
                  (4, "2031-01-06", 6, {"A": 40, "B": 2}), (5, "2031-01-03", 7, {"A": 35, "B": 2}), (6, "2031-01-03", 7, {"A": 36})]
    landing = spark.createDataFrame([(lot, "I", at(h), t, t, "ON", float(q), 1.0, d) for lot, d, h, own in deliveries for t, q in own.items()], LANDING)
    history = merged_set(spark, {"2031-01-01": {"A": 10}})
    found = {r.data: tuple(r)[3:] for r in daily_series_revisions(history, landing).collect()}
    assert found == {"2031-01-02": (10, 10, 0), "2031-01-03": (20, 16, -4), "2031-01-06": (7, 4, -3)}
    bare = {r.data: tuple(r)[3:] for r in daily_series_revisions(history.limit(0), landing).collect()}
    assert bare == {"2031-01-02": (None, None, None), "2031-01-03": (None, 16, None), "2031-01-06": (7, 4, -3)}
    assert daily_series_revisions(history, landing.limit(0)).count() == 0


def test_revisions_equal_the_series_recomputed_at_each_publication(spark, odd_dir):
    history, landing = (read_table(spark, odd_dir, t) for t in ("snapshot_history", "landing_rows"))
    found = daily_series_revisions(history, landing).where("revisao <> 0").orderBy("data").limit(3).collect()
    assert found
    for r in found:
        seen = landing.where(F.col("recebido_em") <= F.lit(r.publicado_em))
        series = S.daily_quantity_change(S.silver_snapshot_deltas(S.merged_snapshots(history, seen).drop("origem")))
        assert series.where(f"indice = '{r.indice}' and data = '{r.data}'").first().somatoria_variacao == r.valor_inicial
