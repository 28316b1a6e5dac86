"""Files read from folders: landing batches under either names, run-together ticks, rendered reports."""

import datetime as dt

from pregao.operators import reports as R
from pregao.operators.rendering import render_snapshot_reports
from pregao.plans.ticks import import_tick_files
from pregao.sources import read_landing_files, read_report_directory, read_table, read_tick_files
from pregao.sources.files import REPORT_NAMES
from tests.compare import spark_rows


def test_landing_files_with_either_names_in_one_folder(spark, odd_dir, scratch_dir):
    rows = read_table(spark, odd_dir, "landing_rows")
    headers = rows.withColumnsRenamed({ours: name for name, ours in REPORT_NAMES.items()})
    headers.select(*[f"`{c}`" for c in reversed(headers.columns)]).write.parquet(scratch_dir + "/in/a")
    rows.withColumn("extra", rows["data"]).write.parquet(scratch_dir + "/in/b")
    found = read_landing_files(spark, scratch_dir + "/in")
    assert found.schema == rows.schema
    assert sorted(spark_rows(found)[1], key=str) == sorted(spark_rows(rows.union(rows))[1], key=str)


def test_run_together_ticks_give_one_row_each(spark, scratch_dir):
    """Made-up ticks: equal records, a line break between two files put together, and a damaged record."""
    record = '{"date": "2031-02-03", "time": "%s", "btc_price_usd": "%s"}'
    first, second = record % ("10:00:05", "97000.00"), record % ("23:59:59", "0.00")
    with open(scratch_dir + "/10", "w") as file:
        file.write(first + first + second + "\n" + first)
    with open(scratch_dir + "/11", "w") as file:
        file.write(first * 40_000 + '{"date": "2031-')
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            ticks = read_tick_files(spark, scratch_dir).groupBy("instante", "preco").count().collect()
            assert {(r.instante and r.instante.timestamp(), r.preco, r["count"]) for r in ticks} == {
                (dt.datetime(2031, 2, 3, 10, 0, 5, tzinfo=dt.timezone.utc).timestamp(), 97000.0, 40_003),
                (dt.datetime(2031, 2, 3, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp(), 0.0, 1), (None, None, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_importing_ticks_again_changes_nothing(spark, scratch_dir):
    with open(scratch_dir + "/10", "w") as file:
        file.write('{"date": "2031-02-03", "time": "10:00:05", "btc_price_usd": "1.50"}' * 2)
    for _ in range(2):
        table = import_tick_files(spark, scratch_dir + "/10", scratch_dir + "/ticks")
        assert [r.preco for r in table.collect()] == [1.5, 1.5]


def test_rendered_reports_are_accepted_from_their_folder(spark, sf_dir, scratch_dir):
    history = read_table(spark, sf_dir, "snapshot_history").distinct()
    written = render_snapshot_reports(history, scratch_dir)
    files = read_report_directory(spark, scratch_dir)
    assert {r.file_name for r in files.select("file_name").collect()} == {r.file_name for r in written.select("file_name").collect()}
    assert R.rejected_reports(files).count() == 0
    assert R.landing_rows_from_reports(files).count() == history.count()
