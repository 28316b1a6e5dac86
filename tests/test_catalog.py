"""Layer tables read by catalog name equal the files read by path; no marker files are written."""

import os

from pregao.plans.layers import LayerTables, read_layer, refresh_layers
from pregao.sources import read_catalog_table, read_table
from tests.compare import spark_rows


def test_tables_by_name_and_by_path_agree(spark, odd_dir, scratch_dir):
    tables = LayerTables(scratch_dir + "/layers", "by_name_case")
    refresh_layers(spark, read_table(spark, odd_dir, "snapshot_history"),
                   read_table(spark, odd_dir, "landing_rows"), tables)
    for _, name, path, schema in tables.layers():
        by_name = read_catalog_table(spark, name, schema)
        by_path = read_layer(spark, path, schema)
        assert by_name.schema == by_path.schema
        assert sorted(spark_rows(by_name)[1], key=str) == sorted(spark_rows(by_path)[1], key=str)
        assert not os.path.exists(os.path.join(path, "_SUCCESS"))


def test_registration_reports_visible_partitions(spark, odd_dir, scratch_dir):
    from pregao.plans.layers import register_layer_tables
    tables = LayerTables(scratch_dir + "/layers", "registration_case")
    empty = {r["tabela"]: r["particoes"] for r in register_layer_tables(spark, tables).collect()}
    assert set(empty.values()) == {0}
    refresh_layers(spark, read_table(spark, odd_dir, "snapshot_history"),
                   read_table(spark, odd_dir, "landing_rows"), tables)
    after = {r["tabela"]: r["particoes"] for r in register_layer_tables(spark, tables).collect()}
    dates = read_table(spark, odd_dir, "snapshot_history").select("data").union(
        read_table(spark, odd_dir, "landing_rows").select("data")).distinct().count()
    assert after["registration_case.carteira_teorica"] == dates
    assert 0 < after["registration_case.carteira_teorica_silver"] <= dates
