"""Hand-worked three-snapshot scenario through every layer, and edge cases of each parser."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from pregao import functions as PF
from pregao import schemas
from pregao.operators import arrivals as Ar
from pregao.operators import quotes as Qo
from pregao.operators import reports as R
from pregao.operators import snapshots as S

D = decimal.Decimal

# Three invented snapshots: first load, a weekend gap, an entry (DDDD3), an exit and re-entry
# (CCCC3), a class change (BBBB4) and a quantity beyond 32 bits.
GOLDEN = [
    ("2025-01-02", "AAAA3", "ALFA", "ON      NM", 1000000, 50.000),
    ("2025-01-02", "BBBB4", "BETA", "PN      N1", 4000000000, 30.000),
    ("2025-01-02", "CCCC3", "AÇÚCAR", "ON      NM", 3000000, 20.000),
    ("2025-01-03", "AAAA3", "ALFA", "ON      NM", 1000100, 55.500),
    ("2025-01-03", "BBBB4", "BETA", "PN  EJ  N1", 4000000000, 29.500),
    ("2025-01-03", "DDDD3", "DELTA", "ON      NM", 500000, 15.000),
    ("2025-01-06", "AAAA3", "ALFA", "ON      NM", 999900, 40.250),
    ("2025-01-06", "BBBB4", "BETA", "PN      N1", 4000000500, 30.000),
    ("2025-01-06", "CCCC3", "AÇÚCAR", "ON      NM", 3000300, 19.750),
    ("2025-01-06", "DDDD3", "DELTA", "ON      NM", 500000, 10.000),
]


def _golden_landing(spark, order=None):
    dates = sorted({r[0] for r in GOLDEN})
    rows = []
    for i, (data, codigo, acao, tipo, qtd, part) in enumerate(GOLDEN):
        lote = dates.index(data) + 1
        rows.append((lote, "IBOV", dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc), codigo, acao,
                     tipo, float(qtd), float(part), data))
    if order:
        rows = [r for d in order for r in rows if r[8] == d]
    return spark.createDataFrame(rows, schemas.LANDING_ROWS)


def _silver(spark, landing):
    history = spark.createDataFrame([], schemas.REFINED)
    return S.silver_snapshot_deltas(S.merged_snapshots(history, landing).drop("origem"))


def test_golden_silver_gold_and_daily(spark):
    for order in (None, ["2025-01-02", "2025-01-06", "2025-01-03"]):
        silver = _silver(spark, _golden_landing(spark, order))
        got = {(r["data"], r["codigo"]): (r["variacao_participacao"], r["variacao_qtd_teorica"], r["data_d-1"])
               for r in silver.collect()}
        assert got == {
            ("2025-01-03", "AAAA3"): (D("5.500"), 100, "2025-01-02"),
            ("2025-01-03", "BBBB4"): (D("-0.500"), 0, "2025-01-02"),
            ("2025-01-03", "DDDD3"): (D("0.000"), 0, None),
            ("2025-01-06", "AAAA3"): (D("-15.250"), -200, "2025-01-03"),
            ("2025-01-06", "BBBB4"): (D("0.500"), 500, "2025-01-03"),
            ("2025-01-06", "CCCC3"): (D("0.000"), 0, None),
            ("2025-01-06", "DDDD3"): (D("-5.000"), 0, "2025-01-03"),
        }
        gold = {(r["data"], r["tipo"]): (r["soma_qtd_teorica"], r["soma_participacao"],
                                         r["soma_variacao_participacao"], r["soma_variacao_qtd_teorica"])
                for r in S.gold_class_totals(silver).collect()}
        assert gold == {
            ("2025-01-03", "ON_NM"): (1500100, D("70.500"), D("5.500"), 100),
            ("2025-01-03", "PN_EJ_N1"): (4000000000, D("29.500"), D("-0.500"), 0),
            ("2025-01-06", "ON_NM"): (4500200, D("70.000"), D("-20.250"), -200),
            ("2025-01-06", "PN_N1"): (4000000500, D("30.000"), D("0.500"), 500),
        }
        daily = [(r["data"], r["somatoria_variacao"]) for r in S.daily_quantity_change(silver).collect()]
        assert daily == [("2025-01-03", 100), ("2025-01-06", 300)]


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_from_file_names(spark):
    got = _one(spark, PF.snapshot_date_from_filename,
               ["IBOVDia_17-01-25.csv", "a_b_3-2-25.csv", "x_03-02-70.csv", "x_31-02-25.csv",
                "x_03-02-25 (1).csv", "x_03-02-25_processed.csv", "semdata.csv", "x_3-2-85.csv"])
    assert got == ["2025-01-17", "2025-02-03", "1970-02-03", None, None, None, None, "1985-02-03"]


def test_number_parsing(spark):
    assert _one(spark, PF.parse_grouped_number, ["4.000.000.000", "1.234,5", "1.000", "abc", "", None, "-"]) == \
        [4000000000.0, 1234.5, 1000.0, None, None, None, None]
    assert _one(spark, PF.parse_decimal_comma, ["7,125", "1.234,5", "NaN", "", None]) == \
        [7.125, None, None, None, None]


def test_class_labels_and_casts(spark):
    assert _one(spark, PF.normalize_class_label, ["ON      NM", " ON  NM ", "ON\t  N1", None]) == \
        ["ON_NM", "_ON_NM_", "ON_N1", None]
    assert _one(spark, PF.to_qtd_teorica, [-12.9, 1234.5, float("nan"), 1e30], "double") == \
        [-12, 1234, None, None]
    assert _one(spark, PF.to_participacao, [1.2345, 100.0, float("nan"), 99.9994], "double") == \
        [D("1.235"), None, None, D("99.999")]


def test_price_extraction_and_format(spark):
    bodies = ['{"bitcoin":{"usd":97000}}', '{"bitcoin":{"usd":"1.5"}}', '{"bitcoin":{"usd":0}}',
              '{}', '{"bitcoin":null}', '{oops', '{"bitcoin":{"usd":6.4e+04}}', '{"bitcoin":{"usd":"NaN"}}',
              '{"bitcoin":{"usd":true}}', None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(PF.quote_price("body", F.lit("bitcoin"), F.lit("usd"))).collect()]
    assert got == [97000.0, 1.5, 0.0, None, None, None, 64000.0, None, None, None]
    assert _one(spark, PF.format_price, [97000.0, 2.675, 0.125, 1e20, -3.14159], "double") == \
        ["97000.00", "2.67", "0.12", "100000000000000000000.00", "-3.14"]


def test_status_filter_drops_rate_limited_bodies(spark):
    # Made-up captures: a rate-limited response that still carries a price body is not valid.
    rows = [(1, "bitcoin", "usd", dt.datetime(2031, 1, 1), 429, '{"bitcoin":{"usd":5}}'),
            (2, "bitcoin", "usd", dt.datetime(2031, 1, 1), 200, '{"bitcoin":{"usd":5}}'),
            (2, "bitcoin", "usd", dt.datetime(2031, 1, 1), 200, '{"bitcoin":{"usd":5}}')]
    df = spark.createDataFrame(rows, schemas.QUOTE_RESPONSES)
    assert [r["response_id"] for r in Qo.valid_quotes(df).collect()] == [2]


def test_utc_time_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2031, 1, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(PF.utc_date_text("t"), PF.utc_time_text("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(row) == ("2031-01-01", "23:59:59")


def test_arrival_key_filter(spark):
    keys = ["raw/bolsa.parquet", "raw/old_bolsa.parquet", "raw/BOLSA.parquet", "raw/a.csv",
            "raw/bolsa.parquet.tmp"]
    body = '{"Records":[' + ",".join(
        '{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}' % k for k in keys) + "]}"
    df = spark.createDataFrame([(1, dt.datetime(2031, 1, 1), body)], schemas.ARRIVAL_NOTICES)
    kept = [r["chave"] for r in Ar.filter_arrival_keys(Ar.flatten_arrival_notices(df)).collect()]
    assert kept == ["raw/bolsa.parquet", "raw/old_bolsa.parquet"]


def _report(lines, eol="\n", final=True):
    text = eol.join(lines) + (eol if final else "")
    return text.encode("latin-1")


# A made-up daily report for the test: title, header, three holdings and two trailer lines.
REPORT = ["Carteira do Dia 02/01/25", "Código;Ação;Tipo;Qtde. Teórica;Part. (%)",
          "AAAA3;ALFA;ON      NM;1.000.000;50,000;", "BBBB4;BETA;PN      N1;4.000.000.000;30,000;",
          "CCCC3;AÇÚCAR;ON      NM;3.000.000;20,000;", "Total;;;4.004.000.000;100,000;",
          "Rodapé;;;1.234,5;;"]


def _files(spark, entries):
    rows = [(i + 1, f"/in/{name}", name, dt.datetime(2025, 1, 2, 20, i), len(c), c)
            for i, (name, c) in enumerate(entries)]
    return spark.createDataFrame(rows, schemas.REPORT_FILES)


def test_report_round_trip_and_layout_variants(spark):
    reordered_header = "Ação;Código;Part. (%);Tipo;Qtde. Teórica"
    reordered = [REPORT[0], reordered_header] + [
        ";".join([line.split(";")[1], line.split(";")[0], line.split(";")[4], line.split(";")[2],
                  line.split(";")[3]]) + ";" for line in REPORT[2:5]] + REPORT[5:]
    files = _files(spark, [
        ("IBOVDia_02-01-25.csv", _report(REPORT)),
        ("XDia_02-01-25.csv", _report(REPORT, "\r\n", final=False)),
        ("YDia_02-01-25.csv", _report(reordered)),
        ("ZDia_02-01-25.csv", _report(REPORT[:3])),
        ("WDia_02-01-25.csv", _report(REPORT + [""])),
    ])
    rows = R.landing_rows_from_reports(files)
    by_index = {}
    for r in rows.collect():
        by_index.setdefault(r["indice"], []).append((r["codigo"], r["acao"], r["tipo"], r["qtde_teorica"], r["part_pct"]))
    expected = [("AAAA3", "ALFA", "ON      NM", 1000000.0, 50.0),
                ("BBBB4", "BETA", "PN      N1", 4000000000.0, 30.0),
                ("CCCC3", "AÇÚCAR", "ON      NM", 3000000.0, 20.0)]
    for index in ("IBOV", "X", "Y"):
        assert sorted(by_index[index]) == expected
    assert "Z" not in by_index
    # With an extra blank line, the first trailer line survives the positional drop as data.
    assert sorted(by_index["W"]) == sorted(expected + [("Total", "", "", 4004000000.0, 100.0)])
    quality = {r["file_name"]: r["motivo"] for r in R.report_file_quality(files).collect()}
    assert quality["ZDia_02-01-25.csv"] == "sem_linhas"


def test_a_bad_number_rejects_the_whole_file(spark):
    bad = REPORT[:3] + ["BBBB4;BETA;PN      N1;abc;30,000;"] + REPORT[4:]
    files = _files(spark, [("IBOVDia_02-01-25.csv", _report(REPORT)),
                           ("XDia_03-01-25.csv", _report(bad))])
    assert {r["indice"] for r in R.landing_rows_from_reports(files).collect()} == {"IBOV"}
    rejected = [(r["file_name"], r["motivo"]) for r in R.rejected_reports(files).collect()]
    assert rejected == [("XDia_03-01-25.csv", "numero_invalido")]


def test_fields_split_after_trailing_semicolons(spark):
    lines = ["t", "Código;Ação;Tipo;Qtde. Teórica;Part. (%)", "A;B;C;1;2,0;;;", "x", "y"]
    files = _files(spark, [("IBOVDia_02-01-25.csv", _report(lines))])
    row = R.parse_report_rows(files).first()
    assert (row["codigo"], row["acao"], row["tipo"], row["qtde_teorica"], row["part_pct"]) == \
        ("A", "B", "C", "1", "2,0")
