"""Analytics queries against DuckDB SQL; approximate ones against exact counts within tolerance."""

import math

import pytest

from pregao.queries import analytics as Q
from pregao.queries import analytics_sql as SQL
from tests.compare import assert_same_rows, duck_rows, duckdb_views, spark_rows

CASES = [
    (Q.latest_snapshot_per_index, SQL.LATEST_SNAPSHOT_SQL),
    (Q.snapshot_as_of_date, SQL.SNAPSHOT_AS_OF_SQL),
    (Q.ticker_membership_spells, SQL.MEMBERSHIP_SPELLS_SQL),
    (Q.share_class_changes, SQL.SHARE_CLASS_CHANGES_SQL),
    (Q.implied_price_moves, SQL.IMPLIED_PRICE_MOVES_SQL),
    (Q.rebalance_turnover, SQL.REBALANCE_TURNOVER_SQL),
    (Q.snapshot_concentration, SQL.CONCENTRATION_SQL),
    (Q.snapshot_calendar_gaps, SQL.CALENDAR_GAPS_SQL),
    (Q.ticker_index_memberships, SQL.INDEX_MEMBERSHIPS_SQL),
    (Q.index_pair_overlap, SQL.PAIR_OVERLAP_SQL),
    (Q.ticker_name_changes, SQL.NAME_CHANGES_SQL),
    (Q.company_exposure, SQL.COMPANY_EXPOSURE_SQL),
    (Q.gold_consistency_check, SQL.GOLD_CONSISTENCY_SQL),
    (Q.index_total_quantity, SQL.INDEX_TOTAL_QUANTITY_SQL),
    (Q.weight_total_check, SQL.WEIGHT_TOTAL_CHECK_SQL),
    (Q.top_weighted_holdings, SQL.TOP_WEIGHTED_SQL),
    (Q.ticker_weight_moving_average, SQL.WEIGHT_MOVING_AVERAGE_SQL),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), duckdb_views(source), sql)


def test_distinct_tickers_within_five_percent(spark, sf_dir):
    _, got = spark_rows(Q.approx_distinct_tickers_by_class(spark, sf_dir))
    _, exact = duck_rows(duckdb_views(sf_dir), SQL.DISTINCT_TICKERS_BY_CLASS_SQL)
    exact_by_key = {(r[0], r[1]): r for r in exact}
    assert len(got) == len(exact)
    for data, tipo, papeis, linhas in got:
        _, _, true_papeis, true_linhas = exact_by_key[(data, tipo)]
        assert linhas == true_linhas
        assert abs(papeis - true_papeis) <= 0.05 * true_papeis


def test_weight_quartiles_rank_within_tolerance(spark, sf_dir):
    got = [(r["indice"], r["data"], r["n"], r["p25"], r["p50"], r["p75"])
           for r in Q.approx_weight_quantiles(spark, sf_dir).collect()]
    con = duckdb_views(sf_dir)
    _, exact = duck_rows(con, SQL.WEIGHT_QUANTILES_EXACT_SQL)
    exact_by_key = {(r[0], r[1]): r for r in exact}
    assert len(got) == len(exact)
    for indice, data, n, *ps in got:
        assert n == exact_by_key[(indice, data)][2]
        # Rank of each estimate must lie within 1% of n (at least 1) of ceil(q * n).
        values = sorted(float(v[0]) for v in con.execute(
            "WITH " + SQL.MERGED_CTE + " SELECT participacao FROM m WHERE indice = ? AND data = ?"
            " AND participacao IS NOT NULL", [indice, data]).fetchall())
        tol = max(1, int(0.01 * n))
        for q, p in zip([0.25, 0.5, 0.75], ps):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == float(p)]
            assert any(abs(r - target) <= tol for r in ranks), (indice, data, q, p)
