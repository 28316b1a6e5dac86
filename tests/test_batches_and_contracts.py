"""Writes that arrive in several batches, and hand-worked cases of single rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pregao.functions import quote_price, to_qtd_teorica
from pregao.operators import analytics, arrivals, quotes, snapshots
from pregao.plans import ingest

T0 = dt.datetime(2031, 6, 2, 10)
LANDING = ("lote_id long, indice string, recebido_em timestamp, codigo string, acao string, tipo string, "
           "qtde_teorica double, part_pct double, data string")


def landing(spark, lot, tickers):
    return spark.createDataFrame([(lot, "I", T0, t, t, "ON", 1.0, 1.0, "2031-06-02") for t in tickers], LANDING)


def test_a_delivery_split_over_batches_is_kept_whole(spark, scratch_dir):
    for part, tickers in enumerate(["AB", "CD", "CD"]):
        ingest.write_landing_batch(landing(spark, 1, tickers), scratch_dir + "/l", part=min(part, 1))
    ingest.write_landing_batch(landing(spark, 2, "A"), scratch_dir + "/l")
    stored = ingest.read_landing(spark, scratch_dir + "/l").collect()
    assert sorted((r.lote_id, r.codigo) for r in stored) == [(1, "A"), (1, "B"), (1, "C"), (1, "D"), (2, "A")]


def report_file(spark, file_id, hour, text):
    """A made-up delivered file."""
    content = bytearray(text.encode("latin-1"))
    row = (file_id, "/in/IDia_02-06-31.csv", "IDia_02-06-31.csv", T0.replace(hour=hour), len(content), content)
    return spark.createDataFrame([row], "file_id long, path string, file_name string, modified_at timestamp, length long, content binary")


def test_a_late_older_copy_does_not_replace_the_archived_one(spark, scratch_dir):
    for file_id, hour in ((1, 12), (2, 20), (3, 10), (2, 20)):
        ingest.write_archive(report_file(spark, file_id, hour, f"copy {file_id}"), scratch_dir + "/a")
        kept = ingest.read_archive(spark, scratch_dir + "/a").collect()
        assert [bytes(r.content) for r in kept] == [b"copy 1" if file_id == 1 else b"copy 2"]


def test_rejected_files_of_one_name_are_all_kept(spark, scratch_dir):
    for file_id in (1, 2, 2):
        ingest.write_quarantine(report_file(spark, file_id, 10, "x\ny\n"), scratch_dir + "/q")
    assert sorted(r.file_id for r in ingest.read_quarantine(spark, scratch_dir + "/q").collect()) == [1, 2]


def test_notices_request_a_run_per_matching_record(spark):
    """Made-up envelopes, one of them with text after the JSON."""
    record = '{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}'
    two = '{"Records":[%s,%s]}' % (record % "x/bolsa.parquet", record % "y/bolsa.parquet")
    bodies = [two, '{"Records":[%s,{}]}' % (record % "a.csv"), '{"Records":[]}', two + " trailing", "{}", None]
    notices = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], "notice_id long, received_at timestamp, body string")
    found = arrivals.trigger_transform_runs(notices)
    assert dict(found.dtypes)["disparos"] == "int"
    assert [tuple(r)[2:] for r in found.orderBy("notice_id").collect()] == [
        (2, 2, "disparado"), (2, 0, "ignorado"), (0, 0, "ignorado"), (None, None, "erro"), (None, None, "erro"), (None, None, "erro")]
    assert arrivals.run_requests(notices).where("situacao = 'disparado'").count() == 2


def test_numbers_at_the_edge_of_their_range(spark):
    values = spark.createDataFrame([(float(2 ** 63),), (-float(2 ** 63),), (12.9,), (float("nan"),)], "x double")
    assert [r[0] for r in values.select(to_qtd_teorica("x")).collect()] == [None, -2 ** 63, 12, None]
    body = spark.createDataFrame([('{"a":{"u":1.5}}',), ('{"a":{"u":1.5}} x',)], "b string")
    assert [r[0] for r in body.select(quote_price("b", F.lit("a"), F.lit("u"))).collect()] == [1.5, None]


def test_snapshot_checks_count_rows_without_weight(spark):
    merged = spark.createDataFrame([("I", "2031-06-02", "A", "a", "60.000"), ("I", "2031-06-02", "B", "b", None), ("J", "2031-06-02", "A", "a", None)],
                                   "indice string, data string, codigo string, acao string, p string").withColumn(
                                       "participacao", F.col("p").cast("decimal(5,3)"))
    rows = {r.indice: r for r in analytics.snapshot_concentration(merged).collect()}
    assert rows["I"].membros == 2 and rows["I"].hhi == pytest.approx(0.36) and rows["J"].membros == 1 and rows["J"].top5 is None
    total = {r.indice: tuple(r)[2:] for r in analytics.weight_total_check(merged).collect()}
    assert [str(v) for v in total["I"]] == ["2", "1", "60.000", "-40.000"] and total["J"] == (1, 1, None, None)


def test_original_headers_give_the_same_refined_rows(spark):
    rows = landing(spark, 1, "AB")
    named = rows.withColumnsRenamed({"codigo": "Código", "acao": "Ação", "tipo": "Tipo", "qtde_teorica": "Qtde. Teórica",
                                     "part_pct": "Part. (%)", "data": "Data"})
    back = snapshots.landing_from_report_headers(named)
    assert back.columns == rows.columns and back.collect() == rows.collect()
    assert snapshots.refine(back).collect() == snapshots.refine(rows).collect()


def test_a_jump_in_a_constant_price_is_flagged(spark):
    rows = [(i, "a", "usd", T0 + dt.timedelta(minutes=i), 5.0 if i == 99 else 1.0) for i in range(100)]
    valid = spark.createDataFrame(rows, "response_id long, asset string, vs_currency string, captured_at timestamp, preco double")
    assert [r.response_id for r in quotes.price_anomaly_model(valid).where("anomalia").collect()] == [99]


def notice(number, hour, *keys):
    """A made-up envelope that announces ``keys``."""
    records = ",".join('{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}' % k for k in keys)
    return number, T0.replace(hour=hour), '{"Records":[%s]}' % records


def test_each_file_is_loaded_by_the_first_run_after_it(spark):
    """Made-up arrivals: two runs at one time, a run that finds nothing, hours without runs, a file after the last run."""
    notices = spark.createDataFrame([notice(7, 12, "bolsa.parquet", "x"), notice(3, 12, "a", "p/bolsa.parquet"), notice(4, 13, "bolsa.parquet"),
                                     notice(5, 20, "bolsa.parquet", "bolsa.parquet"), notice(6, 21, "x.csv")],
                                    "notice_id long, received_at timestamp, body string")
    arrived = [(1, 1, "I", "d1", 5), (2, 12, "I", "d1", 7), (3, 14, "I", "d1", 1), (4, 14, "J", "d1", 1), (5, 21, "I", "d2", 1)]
    files = spark.createDataFrame([(i, T0.replace(hour=h), x, d, n) for i, h, x, d, n in arrived],
                                  "file_id long, modified_at timestamp, indice string, data string, linhas int")
    found = {(r.notice_id, r.posicao): (r.arquivos, r.snapshots, r.linhas) for r in arrivals.triggered_refresh_runs(notices, files).collect()}
    assert found == {(3, 1): (2, 1, 12), (7, 0): (0, 0, 0), (4, 0): (0, 0, 0), (5, 0): (2, 2, 2), (5, 1): (0, 0, 0)}
    assert arrivals.triggered_refresh_runs(notices, files.limit(0)).agg(F.sum("arquivos")).first()[0] == 0


def test_escaped_names_meet_their_files(spark):
    """Made-up keys: a blank, an accent, a broken escape that stays as sent, and other endings."""
    notices = spark.createDataFrame([notice(1, 1, "in/a+b.csv", "in/a%20b.csv", "%C3%A7.csv", "p%2Fq.csv"), notice(2, 2, "in/a+b.csv", "in/a%20b.csv", "%C3%A7.csv", "p%2Fq.csv"),
                                     notice(3, 3, "50%+c.csv", "x%+1.csv", "a.CSV")], "notice_id long, received_at timestamp, body string")
    files = spark.createDataFrame([(1, "a b.csv", T0), (1, "a b.csv", T0), (2, "ç.csv", T0), (3, "ç.csv", T0), (4, "50%+c.csv", T0), (5, "a.CSV", T0), (6, "n.csv", T0)],
                                  "file_id long, file_name string, modified_at timestamp")
    found = {r.file_name: (r.entregas, r.avisos, r.situacao) for r in arrivals.report_notice_reconciliation(files, notices).collect()}
    assert found == {"a b.csv": (1, 2, "completo"), "ç.csv": (2, 1, "aviso_faltante"), "q.csv": (0, 1, "sem_arquivo"),
                     "50%+c.csv": (1, 1, "completo"), "x%+1.csv": (0, 1, "sem_arquivo"), "n.csv": (1, 0, "sem_aviso")}
