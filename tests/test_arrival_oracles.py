"""Storage-notice queries against DuckDB SQL over the same tables."""

import pytest

from pregao.queries import arrivals as Q
from pregao.queries import arrivals_sql as SQL
from tests.compare import assert_same_rows, duckdb_views

CASES = [
    (Q.flatten_arrival_notices, SQL.FLATTEN_SQL),
    (Q.filter_arrival_keys, SQL.FILTER_KEYS_SQL),
    (Q.dedupe_arrival_notices, SQL.DEDUPE_NOTICES_SQL),
    (Q.trigger_transform_runs, SQL.TRIGGER_RUNS_SQL),
    (Q.arrival_trigger_counts_daily, SQL.TRIGGER_COUNTS_SQL),
    (Q.triggered_refresh_runs, SQL.REFRESH_RUNS_SQL),
    (Q.report_notice_reconciliation, SQL.REPORT_NOTICES_SQL),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), duckdb_views(source), sql)
