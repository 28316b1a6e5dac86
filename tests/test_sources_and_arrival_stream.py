"""Sources (missing history, report folders) and the arrival-driven layer stream against batch."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from pregao import schemas
from pregao.operators import reports as R
from pregao.operators import snapshots as S
from pregao.plans.layers import LayerTables, read_layer
from pregao.sources import read_report_directory, read_table, scan_history_or_empty
from pregao.streaming import jobs as J
from tests.compare import spark_rows


def test_missing_history_reads_as_empty_with_the_schema(spark, scratch_dir):
    df = scan_history_or_empty(spark, scratch_dir + "/nothing-here", schemas.REFINED)
    assert df.count() == 0 and df.schema == schemas.REFINED


def test_unreadable_history_is_an_error_not_empty(spark, scratch_dir):
    path = scratch_dir + "/corrupt"
    os.makedirs(path)
    with open(path + "/part-0.parquet", "wb") as fh:
        fh.write(b"not parquet at all")  # made-up corrupt file for the test
    with pytest.raises(Exception) as err:
        scan_history_or_empty(spark, path, schemas.REFINED).collect()
    assert not isinstance(err.value, AnalysisException) or "PATH_NOT_FOUND" not in str(err.value)


def test_report_folder_source_reads_delivered_files(spark, scratch_dir):
    # Made-up report text for the test, written as Latin-1 files in a delivery folder.
    lines = ["XPTO - Composição prévia em 02/01/25", "Código;Ação;Tipo;Qtde. Teórica;Part. (%);",
             "AAAA3;AÇÚCAR;ON      NM;1.000;60,000;", "BBBB4;BETA;PN      N1;2.000.000;40,000;",
             "Soma;;;2.001.000;100,000;", "Fator;;;;;"]
    folder = scratch_dir + "/entrada/xpto"
    os.makedirs(folder)
    for name in ("XPTODia_02-01-25.csv", "XPTODia_03-01-25_processed.csv"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(("\r\n".join(lines) + "\r\n").encode("latin-1"))
    files = read_report_directory(spark, scratch_dir + "/entrada", glob="*Dia_*.csv")
    assert files.count() == 2
    rows = R.landing_rows_from_reports(files).collect()
    assert sorted((r["codigo"], r["acao"], r["qtde_teorica"], r["part_pct"], r["data"]) for r in rows) == [
        ("AAAA3", "AÇÚCAR", 1000.0, 60.0, "2025-01-02"), ("BBBB4", "BETA", 2000000.0, 40.0, "2025-01-02")]
    only_one_date = read_report_directory(spark, scratch_dir + "/entrada", glob="*Dia_02-01-25.csv")
    assert [r["file_name"] for r in only_one_date.collect()] == ["XPTODia_02-01-25.csv"]


def test_arrival_stream_equals_batch_after_restart(spark, odd_dir, scratch_dir):
    history = read_table(spark, odd_dir, "snapshot_history")
    landing = read_table(spark, odd_dir, "landing_rows")
    # Deliver the landing batches as three files in delivery order (each delivery whole in one
    # file, as uploads are), over two stream runs.
    deliveries = (landing.select("lote_id", "recebido_em").distinct()
                  .withColumn("_parte", F.ntile(3).over(Window.orderBy("recebido_em", "lote_id"))))
    ranked = landing.join(deliveries, ["lote_id", "recebido_em"])
    inbox = scratch_dir + "/inbox"
    os.makedirs(inbox)
    parts = []
    for i in (1, 2, 3):
        d = f"{scratch_dir}/parts/{i}"
        ranked.where(F.col("_parte") == i).select(*landing.columns).coalesce(1).write.parquet(d)
        parts.append(d)

    def deliver(d):
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(inbox, os.path.basename(d) + "-" + name))

    tables = LayerTables(scratch_dir + "/layers", "stream_vs_batch")
    run = lambda: J.stream_snapshot_arrivals(
        spark, J.read_table_stream(spark, inbox, schemas.LANDING_ROWS, max_files=1), history,
        scratch_dir + "/deliveries", tables, scratch_dir + "/cp")
    deliver(parts[0])
    run()
    deliver(parts[1])
    deliver(parts[2])
    run()
    m = S.merged_snapshots(history, landing).drop("origem")
    silver = S.silver_snapshot_deltas(m)
    expected = {"refined": m.select(*S.REFINED_COLUMNS), "silver": silver.select(*S.SILVER_COLUMNS),
                "gold": S.gold_class_totals(silver)}
    for name, _, path, schema in tables.layers():
        got = sorted(spark_rows(read_layer(spark, path, schema))[1], key=str)
        assert got == sorted(spark_rows(expected[name])[1], key=str), name
