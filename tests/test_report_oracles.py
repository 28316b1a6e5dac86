"""Report-file queries against DuckDB SQL over the same tables."""

import pytest

from pregao.queries import reports as Q
from pregao.queries import reports_sql as SQL
from tests.compare import assert_same_rows, duckdb_views

CASES = [
    (Q.scan_report_lines, SQL.SCAN_REPORT_LINES_SQL),
    (Q.parse_report_rows, SQL.PARSE_REPORT_ROWS_SQL),
    (Q.date_from_filename, SQL.DATE_FROM_FILENAME_SQL),
    (Q.parse_grouped_number, SQL.PARSE_GROUPED_NUMBER_SQL),
    (Q.parse_decimal_comma, SQL.PARSE_DECIMAL_COMMA_SQL),
    (Q.report_file_quality_summary, SQL.QUALITY_SUMMARY_SQL),
    (Q.stamp_snapshot_date, SQL.STAMPED_ROWS_SQL),
    (Q.scan_reports_for_dates, SQL.REPORTS_FOR_DATES_SQL),
    (Q.latest_delivered_report, SQL.LATEST_DELIVERED_SQL),
    (Q.reject_invalid_reports, SQL.REJECTED_REPORTS_SQL),
    (Q.archive_raw_reports, SQL.ARCHIVE_SQL),
    (Q.ingest_report_files, SQL.INGESTED_ROWS_SQL),
    (Q.reports_vs_landing_reconciliation, SQL.RECONCILIATION_SQL),
    (Q.snapshot_redelivery_diff, SQL.REDELIVERY_DIFF_SQL),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), duckdb_views(source), sql)
