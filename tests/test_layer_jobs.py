"""Layer jobs: results against SQL, and convergence under reruns, reordering and interruption."""

import pytest
from pyspark.sql import functions as F

from pregao import schemas
from pregao.operators import snapshots as S
from pregao.plans.layers import LayerTables, read_layer, refresh_layers
from pregao.queries import layers as Q
from pregao.queries import layers_sql as SQL
from pregao.sources import read_table
from tests.compare import assert_same_rows, duckdb_views, spark_rows

CASES = [
    (Q.refresh_snapshot_layers, SQL.LAYER_ROW_COUNTS_SQL),
    (Q.scan_history_or_empty, SQL.HISTORY_SQL),
    (Q.dedupe_snapshot_history, SQL.HISTORY_COPIES_SQL),
    (Q.write_landing_batch, SQL.WRITTEN_DELIVERIES_SQL),
    (Q.write_layer_partitions, SQL.HISTORY_PARTITIONS_SQL),
    (Q.rebuild_layers_from_reports, SQL.REBUILD_DAILY_SQL),
    (Q.snapshot_lineage, SQL.SNAPSHOT_LINEAGE_SQL),
    (Q.catalog_snapshot_overview, SQL.SNAPSHOT_OVERVIEW_SQL),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), duckdb_views(source), sql)


def _tables_content(spark, tables):
    out = {}
    for name, _, path, schema in tables.layers():
        out[name] = sorted(spark_rows(read_layer(spark, path, schema))[1], key=str)
    return out


def _expected(spark, history, landing):
    m = S.merged_snapshots(history, landing).drop("origem")
    silver = S.silver_snapshot_deltas(m)
    return {"refined": sorted(spark_rows(m.select(*S.REFINED_COLUMNS))[1], key=str),
            "silver": sorted(spark_rows(silver.select(*S.SILVER_COLUMNS))[1], key=str),
            "gold": sorted(spark_rows(S.gold_class_totals(silver))[1], key=str)}


def test_layers_converge_across_orders_reruns_and_stops(spark, odd_dir, scratch_dir):
    history = read_table(spark, odd_dir, "snapshot_history")
    landing = read_table(spark, odd_dir, "landing_rows")
    expected = _expected(spark, history, landing)

    # Deliveries arrive in two runs, the later dates first; then everything again.
    dates = sorted(r[0] for r in landing.select("data").distinct().collect())
    cut = dates[len(dates) // 2]
    ordered = LayerTables(scratch_dir + "/ordered", "conv_ordered")
    refresh_layers(spark, history, landing.where(F.col("data") > cut), ordered)
    refresh_layers(spark, history, landing, ordered)
    assert _tables_content(spark, ordered) == expected

    # A rerun changes nothing.
    refresh_layers(spark, history, landing, ordered)
    assert _tables_content(spark, ordered) == expected

    # A run stopped after the refined write converges when rerun.
    stopped = LayerTables(scratch_dir + "/stopped", "conv_stopped")
    m = S.merged_snapshots(history, landing).drop("origem")
    m.select(*S.REFINED_COLUMNS).write.partitionBy("data").parquet(stopped.refined_path)
    refresh_layers(spark, history, landing, stopped)
    assert _tables_content(spark, stopped) == expected


def test_late_delivery_recomputes_next_stored_date(spark, odd_dir, scratch_dir):
    history = read_table(spark, odd_dir, "snapshot_history")
    landing = read_table(spark, odd_dir, "landing_rows")
    # Stored history first, then a delivery of an earlier, already stored date.
    first = history.agg(F.min("data")).first()[0]
    second = history.where(F.col("data") > first).agg(F.min("data")).first()[0]
    tables = LayerTables(scratch_dir + "/late", "late_case")
    refresh_layers(spark, history, landing.limit(0), tables)
    late = (history.where(F.col("data") == first)
            .select(F.lit(1).cast("long").alias("lote_id"), "indice",
                    F.lit("2031-12-31 00:00:00").cast("timestamp").alias("recebido_em"),
                    "codigo", "acao", "tipo",
                    (F.col("qtd_teorica") + 1).cast("double").alias("qtde_teorica"),
                    F.col("participacao").cast("double").alias("part_pct"), "data"))
    refresh_layers(spark, history, late, tables)
    expected = _expected(spark, history, late)
    assert _tables_content(spark, tables) == expected
    silver_second = read_layer(spark, tables.silver_path, schemas.SILVER).where(F.col("data") == second)
    assert silver_second.count() > 0
