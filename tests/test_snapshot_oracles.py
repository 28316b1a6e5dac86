"""Snapshot queries against DuckDB SQL over the same tables (sf0.01 and the odd-rows copy)."""

import pytest

from pregao.queries import snapshots as Q
from pregao.queries import snapshots_sql as SQL
from tests.compare import assert_same_rows, duckdb_views

CASES = [
    (Q.refine_landing_rows, SQL.REFINED_LANDING_ROWS_SQL, False),
    (Q.merge_landing_into_history, SQL.MERGED_SNAPSHOTS_SQL, False),
    (Q.silver_snapshot_deltas, SQL.SILVER_DELTAS_SQL, False),
    (Q.gold_class_totals, SQL.GOLD_CLASS_TOTALS_SQL, False),
    (Q.daily_quantity_change, SQL.DAILY_QUANTITY_CHANGE_SQL, True),
    (Q.order_daily_series, SQL.DAILY_SERIES_AS_DATES_SQL, True),
    (Q.daily_weight_change, SQL.DAILY_WEIGHT_CHANGE_SQL, False),
    (Q.cumulative_quantity_change, SQL.CUMULATIVE_QUANTITY_CHANGE_SQL, False),
    (Q.select_newest_deliveries, SQL.NEWEST_DELIVERIES_SQL, False),
    (Q.rename_report_columns, SQL.RENAMED_LANDING_SQL, False),
    (Q.cast_snapshot_measures, SQL.CAST_MEASURES_SQL, False),
    (Q.normalize_class_label, SQL.CLASS_LABELS_SQL, False),
    (Q.composition_changes, SQL.COMPOSITION_CHANGES_SQL, False),
    (Q.daily_series_revisions, SQL.DAILY_REVISIONS_SQL, False),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql, ordered):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), duckdb_views(source), sql, ordered=ordered)
