"""One-date steps: applying the latest-snapshot join date by date equals the bulk silver layer."""

from pyspark.sql import functions as F

from pregao import schemas
from pregao.operators import snapshots as S
from pregao.plans import rebuild
from pregao.plans.layers import read_layer
from pregao.queries import layers as Q
from pregao.queries import layers_sql as SQL
from pregao.sources import read_table
from tests.compare import assert_same_rows, duckdb_views, spark_rows


def test_date_by_date_join_equals_bulk_silver(spark, odd_dir):
    history = read_table(spark, odd_dir, "snapshot_history")
    landing = read_table(spark, odd_dir, "landing_rows")
    m = S.merged_snapshots(history, landing).drop("origem").where(F.col("indice") == "XASGV")
    m = m.cache()
    dates = sorted(r[0] for r in m.select("data").distinct().collect())[:8]
    stored = m.where(F.col("data") == dates[0])
    pieces = []
    for day in dates[1:]:
        current = m.where(F.col("data") == day)
        previous = S.filter_latest_snapshot(stored.unionByName(current), before=day)
        pieces.append(S.join_previous_snapshot(current, previous))
        stored = stored.unionByName(current)
    stepwise = pieces[0]
    for p in pieces[1:]:
        stepwise = stepwise.unionByName(p)
    bulk = S.silver_snapshot_deltas(m.where(F.col("data").isin(dates)))
    got = sorted(spark_rows(stepwise.select(*S.SILVER_COLUMNS))[1], key=str)
    assert got == sorted(spark_rows(bulk.select(*S.SILVER_COLUMNS))[1], key=str)
    m.unpersist()


def test_reprocessing_loads_the_dates_that_were_missing(spark, sf_dir, monkeypatch):
    result = Q.reprocess_report_dates(spark, sf_dir)
    assert_same_rows(result, duckdb_views(sf_dir), SQL.REBUILD_DAILY_SQL)
    monkeypatch.setattr(rebuild, "reprocess_dates", lambda spark, files, dates, landing, history, targets, tables: S.daily_quantity_change(
        read_layer(spark, tables.silver_path, schemas.SILVER)))
    without = Q.reprocess_report_dates(spark, sf_dir)
    assert result.subtract(without).count() > 0
