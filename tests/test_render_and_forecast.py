"""Rendering round trip (render, then ingest, gives the snapshots back) and forecast accuracy."""

import datetime as dt

from pyspark.sql import functions as F

from pregao.operators import reports as R
from pregao.operators import snapshots as S
from pregao.operators.forecast import forecast_daily_change
from pregao.operators.rendering import render_snapshot_reports
from pregao.sources import read_table
from tests.compare import spark_rows


def test_rendered_reports_parse_back_to_the_snapshots(spark, sf_dir, scratch_dir):
    history = (read_table(spark, sf_dir, "snapshot_history").distinct()
               .where(F.col("acao").isNotNull() & F.col("tipo").isNotNull()))
    files = render_snapshot_reports(history, scratch_dir)
    parsed = S.refine(R.landing_rows_from_reports(files)).drop("lote_id")
    assert R.rejected_reports(files).count() == 0
    expected = sorted(spark_rows(history.select(*S.REFINED_COLUMNS))[1], key=str)
    got = sorted(spark_rows(parsed.select(*S.REFINED_COLUMNS))[1], key=str)
    assert got == expected


def test_rendered_reports_are_latin_1_files(spark, scratch_dir):
    # Made-up holdings; the second name has a dash that Latin-1 lacks.
    rows = [("IDX", "2031-02-03", "BBB3", "AÇÃO", "ON_NM", 1234567, "60.5"),
            ("IDX", "2031-02-03", "AAA3", "X – \"Y\"", "PN", 10, "39.5")]
    df = spark.createDataFrame(rows, "indice string, data string, codigo string, acao string, tipo string, "
                                     "qtd_teorica long, participacao string")
    df = df.withColumn("participacao", F.col("participacao").cast("decimal(5,3)"))
    [file] = render_snapshot_reports(df, scratch_dir).collect()
    with open(file["path"].removeprefix("file:"), "rb") as written:
        lines = written.read().decode("latin-1").splitlines()
    assert file["file_name"] == "IDXDia_03-02-31.csv"
    assert lines == ["IDX - Composição prévia em 03/02/31", "Código;Ação;Tipo;Qtde. Teórica;Part. (%);",
                     'AAA3;X ? "Y";PN;10;39,500;', "BBB3;AÇÃO;ON NM;1.234.567;60,500;",
                     "Soma;;;1.234.577;100,000;", "Fator;;;;;"]


def test_forecast_is_exact_on_constant_series_and_beats_zero(spark):
    # Made-up series: index A always changes by 100; index B alternates 50 and 150.
    rows = []
    for i in range(20):
        day = (dt.date(2031, 1, 1) + dt.timedelta(days=i)).isoformat()
        rows.append(("A", day, 100))
        rows.append(("B", day, 50 if i % 2 else 150))
    daily = spark.createDataFrame(rows, "indice string, data string, somatoria_variacao long")
    got = {r["indice"]: r for r in forecast_daily_change(daily, 5).collect()}
    assert got["A"]["previsao"] == 100.0 and got["A"]["mae"] == 0.0
    assert got["A"]["testes"] == 15 and got["A"]["n"] == 5
    assert got["B"]["mae"] < got["B"]["mae_ingenuo"]


def test_forecast_on_real_series_has_one_row_per_index(spark, sf_dir):
    history = read_table(spark, sf_dir, "snapshot_history")
    landing = read_table(spark, sf_dir, "landing_rows")
    daily = S.daily_quantity_change(S.silver_snapshot_deltas(S.merged_snapshots(history, landing).drop("origem")))
    result = forecast_daily_change(daily)
    assert result.count() == daily.select("indice").distinct().count()
