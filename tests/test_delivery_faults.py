"""Corrected deliveries, and the learned chance that a delivery will be corrected."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pregao.operators.faults import delivery_fault_model
from pregao.queries import snapshots as Q
from tests.conftest import data_root

LANDING = ("lote_id long, indice string, recebido_em timestamp, codigo string, acao string, tipo string, "
           "qtde_teorica double, part_pct double, data string")
REFINED = "acao string, tipo string, qtd_teorica long, participacao decimal(5,3), data string, codigo string, indice string"
START = dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)


def delivered(spark, correct):
    """Made-up deliveries of 30 dates. Every third has three wrong quantities and comes again the next hour.

    The second delivery of the date ``correct`` repeats the wrong one.
    """
    rows = []
    for day in range(30):
        date = (START + dt.timedelta(days=day)).strftime("%Y-%m-%d")
        for again in range(2 if day % 3 == 2 else 1):
            wrong = day % 3 == 2 and (again == 0 or day == correct)
            for t in range(20):
                quantity = 100.0 + t + (50 if wrong and t < 3 else 0)
                rows.append((2 * day + again, "I", START + dt.timedelta(days=day, hours=again), f"T{t}", None, "ON", quantity, 5.0, date))
    return spark.createDataFrame(rows + rows[:3], LANDING)


def test_faulty_deliveries_get_higher_chances(spark):
    history = spark.createDataFrame([], REFINED)
    found = {r.lote_id: r for r in delivery_fault_model(history, delivered(spark, None)).collect()}
    assert len(found) == 40 and {k for k, r in found.items() if r.corrigida} == {2 * d for d in range(2, 30, 3)}
    faulty, right = ([r.prob for r in found.values() if r.corrigida == c] for c in (True, False))
    assert min(faulty) > 0.5 > max(right) and 0 < min(right) and max(faulty) < 1


def test_own_outcome_has_no_part_in_the_score(spark):
    history = spark.createDataFrame([], REFINED)
    corrected, repeated = ({r.lote_id: r for r in delivery_fault_model(history, delivered(spark, day)).collect()} for day in (None, 14))
    assert corrected[28].corrigida and not repeated[28].corrigida and corrected[28].prob == repeated[28].prob
    assert delivery_fault_model(history, delivered(spark, None).limit(0)).count() == 0


def test_given_deliveries(spark, odd_dir):
    found = Q.delivery_fault_model(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    assert found.prob.between(0, 1).all() and not found.duplicated(["indice", "data", "lote_id"]).any()
    assert found[found.corrigida].prob.mean() > found[~found.corrigida].prob.mean() + 0.1
    odd = Q.delivery_fault_model(spark, odd_dir)
    keys = spark.read.parquet(odd_dir + "/landing_rows.parquet").select("indice", "data", "lote_id").distinct()
    assert odd.count() == keys.count() and odd.where(F.col("prob").isNull()).count() == 0
