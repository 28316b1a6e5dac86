"""Price-capture queries against DuckDB SQL, brute force, or exact answers within tolerance."""

import math

import pytest

from pregao.queries import quotes as Q
from pregao.queries import quotes_sql as SQL
from tests.compare import assert_same_rows, duck_rows, duckdb_views, spark_rows

CASES = [
    (Q.extract_quote_price, SQL.EXTRACT_PRICE_SQL),
    (Q.filter_valid_quotes, SQL.VALID_QUOTES_SQL),
    (Q.split_capture_time, SQL.SPLIT_TIME_SQL),
    (Q.format_tick_price, SQL.FORMAT_PRICE_SQL),
    (Q.encode_tick_json, SQL.TICK_JSON_SQL),
    (Q.dedupe_quote_captures, SQL.DEDUPE_CAPTURES_SQL),
    (Q.quote_status_windows, SQL.STATUS_WINDOWS_SQL),
    (Q.tick_price_ohlc_hourly, SQL.OHLC_SQL),
    (Q.tick_price_moving_average, SQL.MOVING_AVERAGE_SQL),
    (Q.price_jump_alerts, SQL.JUMP_ALERTS_SQL),
    (Q.quote_outage_sessions, SQL.OUTAGE_SESSIONS_SQL),
    (Q.bitcoin_comovement, SQL.COMOVEMENT_SQL),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), duckdb_views(source), sql)


@pytest.mark.parametrize("batch_rows", [10000, 7])
def test_ema_matches_sequential_recurrence(spark, sf_dir, batch_rows):
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = {r["response_id"]: r["ema"] for r in Q.tick_price_ema(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    con = duckdb_views(sf_dir)
    rows = con.sql("WITH " + SQL.VALID_CTE + " SELECT response_id, asset, vs_currency, preco FROM valid"
                   " ORDER BY asset, vs_currency, captured_at, response_id").fetchall()
    expected, state, key = {}, None, None
    for rid, asset, cur, preco in rows:
        if (asset, cur) != key:
            key, state = (asset, cur), preco
        else:
            state = 0.1 * preco + 0.9 * state
        expected[rid] = state
    assert got.keys() == expected.keys()
    for rid, value in expected.items():
        assert math.isclose(got[rid], value, rel_tol=1e-9, abs_tol=1e-12), rid


def test_daily_percentiles_within_rank_tolerance(spark, sf_dir):
    got = [(r["asset"], r["vs_currency"], r["dia"].isoformat(), r["n"], r["p50"], r["p90"], r["p99"])
           for r in Q.approx_daily_price_percentiles(spark, sf_dir).collect()]
    con = duckdb_views(sf_dir)
    _, exact = duck_rows(con, SQL.DAILY_PERCENTILES_EXACT_SQL)
    by_key = {(r[0], r[1], r[2]): r for r in exact}
    assert len(got) == len(exact)
    values = {}
    for asset, cur, dia, preco in con.sql(
            "WITH " + SQL.VALID_CTE + " SELECT asset, vs_currency,"
            " CAST(timezone('UTC', captured_at) AS DATE)::VARCHAR, preco FROM valid").fetchall():
        values.setdefault((asset, cur, dia), []).append(preco)
    for asset, cur, dia, n, *ps in got:
        assert n == by_key[(asset, cur, dia)][3]
        ordered = sorted(values[(asset, cur, dia)])
        tol = max(1, int(0.01 * n))
        for q, p in zip([0.5, 0.9, 0.99], ps):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == p]
            assert any(abs(r - target) <= tol for r in ranks), (asset, cur, dia, q)


def test_distinct_assets_within_five_percent(spark, sf_dir):
    _, got = spark_rows(Q.approx_distinct_assets_hourly(spark, sf_dir))
    _, exact = duck_rows(duckdb_views(sf_dir), SQL.DISTINCT_ASSETS_EXACT_SQL)
    by_hour = {r[0]: r for r in exact}
    assert len(got) == len(exact)
    for hora, ativos, validos in got:
        _, true_ativos, true_validos = by_hour[hora]
        assert abs(ativos - true_ativos) <= 0.05 * true_ativos
        assert abs(validos - true_validos) <= 0.05 * true_validos
