"""Tables and folders of many small files: one file each, replaced alone, found under any name."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pregao import schemas
from pregao.operators.rendering import render_snapshot_reports
from pregao.plans import ingest, rebuild
from pregao.plans.layers import LayerTables
from pregao.sinks import read_partitioned, write_partitioned

T0 = dt.datetime(2031, 6, 2, 10)


def landing(spark, lots, tickers):
    rows = [(lot, "I", T0, t, None, "ON", 1.5, None, f"2031-06-0{lot}") for lot in lots for t in tickers]
    return spark.createDataFrame(rows, schemas.LANDING_ROWS)


def files_below(folder):
    return sorted(os.path.join(at, name) for at, _, names in os.walk(folder) for name in names)


def test_a_delivery_is_one_file_and_a_rerun_replaces_it(spark, scratch_dir):
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        ingest.write_landing_batch(landing(spark, [1, 2, 3], "ABCDE"), scratch_dir + "/l")
        written = files_below(scratch_dir + "/l")
        ingest.write_landing_batch(landing(spark, [2], "ABC"), scratch_dir + "/l")
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert len(written) == 3 and files_below(scratch_dir + "/l") == written
    stored = ingest.read_landing(spark, scratch_dir + "/l")
    expected = landing(spark, [1, 3], "ABCDE").union(landing(spark, [2], "ABC"))
    assert stored.schema == schemas.LANDING_ROWS
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


def test_deliveries_of_a_date_share_a_file_and_are_replaced_alone(spark, scratch_dir):
    def one_date(lots, tickers):
        return landing(spark, lots, tickers).withColumn("data", F.lit("2031-06-02"))

    ingest.write_landing_batch(one_date(range(1, 9), "AB"), scratch_dir + "/l")
    ingest.write_landing_batch(one_date([3], "C"), scratch_dir + "/l")
    assert len(files_below(scratch_dir + "/l")) == 1
    stored = sorted((r.lote_id, r.codigo) for r in ingest.read_landing(spark, scratch_dir + "/l").collect())
    assert stored == sorted([(lot, t) for lot in range(1, 9) if lot != 3 for t in "AB"] + [(3, "C")])


def test_partition_values_with_special_characters_are_read_back(spark, scratch_dir):
    names = ["a b (1).csv", "50%=x/y:z.csv", "ação's {1} [2]^#?.csv", 'q"*\\.csv', None]
    df = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "n long, name string")
    write_partitioned(df, scratch_dir + "/t", ["name"], small=True)
    assert len(files_below(scratch_dir + "/t")) == len(names)
    assert [r.name for r in read_partitioned(spark, scratch_dir + "/t", df.schema).orderBy("n").collect()] == names


def test_a_table_begun_by_sparks_writer_keeps_one_copy_of_each_partition(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n long, name string")
    write_partitioned(df, scratch_dir + "/t", ["name"])
    write_partitioned(df.where("n = 1"), scratch_dir + "/t", ["name"], small=True)
    assert sorted(r.n for r in read_partitioned(spark, scratch_dir + "/t", df.schema).collect()) == [1, 2]


def test_rendered_reports_lie_in_a_folder_per_date(spark, scratch_dir):
    rows = [("A", "ON", 1, None, f"2031-02-0{day}", "T3", index) for index in "IJKLM" for day in (3, 4)]
    files = render_snapshot_reports(spark.createDataFrame(rows, schemas.REFINED), scratch_dir).collect()
    [call] = os.listdir(scratch_dir)
    assert len(files) == 10 and len(files_below(scratch_dir)) == 10
    assert len(os.listdir(f"{scratch_dir}/{call}")) == 2


def test_a_rebuild_opens_the_small_delivery_files_once(spark, scratch_dir, monkeypatch):
    # A made-up report of one holding.
    content = bytearray("t\nCódigo;Ação;Tipo;Qtde. Teórica;Part. (%);\nAAA3;A;ON;1;100,0;\nSoma;\nFator;\n".encode("latin-1"))
    files = spark.createDataFrame([(1, "/in/I_Dia_02-06-31.csv", "I_02-06-31.csv", T0, len(content), content)], schemas.TABLES["report_files"])
    refreshed = []
    monkeypatch.setattr(rebuild, "refresh_layers", lambda spark, history, landing, tables, **_: refreshed.append(landing))
    rebuild.rebuild_from_reports(spark, files, landing(spark, [2], "B"), spark.createDataFrame([], schemas.REFINED),
                                 ingest.IngestTargets.under(scratch_dir + "/i"), LayerTables(scratch_dir + "/t", "unused"))
    assert refreshed[0].count() == 2 and refreshed[0].inputFiles() == []
