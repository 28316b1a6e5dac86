"""Streaming jobs: drained results against SQL, and restarts that neither lose nor repeat."""

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pregao import schemas
from pregao.plans import ingest as I
from pregao.queries import streams as Q
from pregao.queries import streams_sql as SQL
from pregao.sources import read_table
from pregao.streaming import jobs as J
from tests.compare import assert_same_rows, duckdb_views

CASES = [
    (Q.stream_price_ticks, SQL.PRICE_TICKS_SQL),
    (Q.stream_report_ingest, SQL.STREAMED_INGEST_SQL),
    (Q.latest_price_per_asset, SQL.LATEST_PRICES_SQL),
    (Q.stream_snapshot_arrivals, SQL.STREAMED_LAYER_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source), duckdb_views(source), sql)


def _split_into_files(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, one file per part."""
    ranked = df.withColumn("_parte", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"parte-{i:03d}")
        ranked.where(F.col("_parte") == i).drop("_parte").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, part_dirs, target):
    """Deliver parts into the streamed folder (each as its own file)."""
    os.makedirs(target, exist_ok=True)
    for d in part_dirs:
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(target, os.path.basename(d) + "-" + name))


def test_tick_stream_restart_neither_loses_nor_repeats(spark, sf_dir, scratch_dir):
    responses = read_table(spark, sf_dir, "quote_responses")
    parts = _split_into_files(responses, scratch_dir + "/parts", "captured_at", 4)
    inbox = scratch_dir + "/inbox"
    paths = J.StreamPaths.under(scratch_dir + "/ticks")
    _move_in(spark, parts[:2], inbox)
    stream = lambda: J.read_table_stream(spark, inbox, schemas.QUOTE_RESPONSES, max_files=1)
    J.stream_price_ticks(stream(), paths)
    # Restart with the rest of the files plus one part delivered again under another name.
    _move_in(spark, parts[2:], inbox)
    again = scratch_dir + "/again"
    os.makedirs(again)
    for name in os.listdir(inbox)[:1]:
        os.link(os.path.join(inbox, name), os.path.join(again, "copia-" + name))
    _move_in(spark, [again], inbox)
    J.stream_price_ticks(stream(), paths)
    assert_same_rows(J.read_ticks(spark, paths.output), duckdb_views(sf_dir), SQL.PRICE_TICKS_SQL)


def test_report_stream_restart_and_repeats(spark, odd_dir, scratch_dir):
    files = read_table(spark, odd_dir, "report_files")
    parts = _split_into_files(files, scratch_dir + "/parts", "modified_at", 3)
    inbox = scratch_dir + "/inbox"
    targets = I.IngestTargets.under(scratch_dir + "/out")
    stream = lambda: J.read_table_stream(spark, inbox, schemas.REPORT_FILES, max_files=1)
    _move_in(spark, parts[:1], inbox)
    J.stream_report_ingest(stream(), targets, scratch_dir + "/cp")
    _move_in(spark, parts[1:], inbox)
    J.stream_report_ingest(stream(), targets, scratch_dir + "/cp")
    assert_same_rows(I.read_landing(spark, targets.landing), duckdb_views(odd_dir),
                     SQL.STREAMED_INGEST_SQL)


def test_late_captures_beyond_watermark_are_dropped(spark, scratch_dir):
    # Made-up captures for the test, delivered as three files; the last holds one capture far
    # too late. Spark drops late input using the watermark of the previous batch.
    batches = [
        [(1, "aaa", "usd", "2031-01-01 10:05:00", 200, '{"aaa":{"usd":1}}'),
         (2, "aaa", "usd", "2031-01-01 12:30:00", 200, '{"aaa":{"usd":2}}')],
        [(3, "aaa", "usd", "2031-01-01 12:31:00", 200, '{"aaa":{"usd":3}}')],
        [(4, "aaa", "usd", "2031-01-01 10:10:00", 200, '{"aaa":{"usd":4}}'),
         (5, "aaa", "usd", "2031-01-01 12:25:00", 200, '{"aaa":{"usd":5}}')],
    ]
    inbox = scratch_dir + "/inbox"
    parts = []
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "response_id long, asset string, vs_currency string, "
                                         "captured_at string, status_code int, body string")
        df.withColumn("captured_at", F.to_timestamp("captured_at")).coalesce(1).write.parquet(
            f"{inbox}/b{i}")
        parts.append(f"{inbox}/b{i}")
        time.sleep(1.1)
    flat = scratch_dir + "/flat"
    _move_in(spark, parts, flat)
    out, cp = scratch_dir + "/counts", scratch_dir + "/cp"
    J.stream_hourly_counts(J.read_table_stream(spark, flat, schemas.QUOTE_RESPONSES, max_files=1),
                           out, cp, "10 minutes")
    got = {(r["hora"].strftime("%H"), r["n"]) for r in J.read_hourly_counts(spark, out).collect()}
    # 10:10 arrives once the watermark is past 12:20 and is dropped; 12:25 is still in time.
    assert got == {("10", 1), ("12", 3)}


def test_replayed_captures_count_once_and_late_ones_are_dropped(spark, scratch_dir):
    # Made-up captures, one each 20 minutes; capture 3 is recorded twice, and 50 long after its time.
    rows = [(i, "aaa", "usd", f"2031-01-01 {i // 3:02d}:{i % 3 * 20:02d}:00", 200, '{"aaa":{"usd":1}}') for i in range(60)]
    rows[50] = (50, "aaa", "usd", "2031-01-01 00:05:00", 200, '{"aaa":{"usd":1}}')
    df = spark.createDataFrame([*rows, rows[3]], "response_id long, asset string, vs_currency string, "
                                                 "captured_at string, status_code int, body string")
    df = df.withColumn("captured_at", F.to_timestamp("captured_at"))
    out = scratch_dir + "/counts"
    J.replay_hourly_counts(df, scratch_dir + "/inbox", out, scratch_dir + "/cp")
    got = {r["hora"].hour: r["n"] for r in J.read_hourly_counts(spark, out).collect()}
    assert got == {hour: 2 if hour == 16 else 3 for hour in range(20)}


def test_tick_dedupe_within_watermark_collapses_copies(spark, scratch_dir):
    # Made-up captures for the test: capture 1 is recorded twice, in two different files.
    batches = [
        [(1, "bitcoin", "usd", "2031-01-01 10:00:00", 200, '{"bitcoin":{"usd":97000}}'),
         (2, "bitcoin", "usd", "2031-01-01 10:01:00", 200, '{"bitcoin":{"usd":"1.5"}}')],
        [(1, "bitcoin", "usd", "2031-01-01 10:00:00", 200, '{"bitcoin":{"usd":97000}}'),
         (3, "bitcoin", "usd", "2031-01-01 10:02:30", 429, '{"bitcoin":{"usd":5}}')],
    ]
    inbox = scratch_dir + "/inbox"
    parts = []
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "response_id long, asset string, vs_currency string, "
                                         "captured_at string, status_code int, body string")
        df.withColumn("captured_at", F.to_timestamp("captured_at")).coalesce(1).write.parquet(
            f"{inbox}/b{i}")
        parts.append(f"{inbox}/b{i}")
        time.sleep(1.1)
    flat = scratch_dir + "/flat"
    _move_in(spark, parts, flat)
    paths = J.StreamPaths.under(scratch_dir + "/ticks")
    J.stream_price_ticks(J.read_table_stream(spark, flat, schemas.QUOTE_RESPONSES, max_files=1),
                         paths, dedupe_watermark="1 hour")
    got = sorted((r["response_id"], r["tick_json"]) for r in J.read_ticks(spark, paths.output).collect())
    assert got == [(1, '{"date":"2031-01-01","time":"10:00:00","btc_price_usd":"97000.00"}'),
                   (2, '{"date":"2031-01-01","time":"10:01:00","btc_price_usd":"1.50"}')]
