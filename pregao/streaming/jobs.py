"""Streaming jobs. Each one checkpoints its progress, so a restart neither loses nor repeats work.

Sources are file streams (new files in a folder are new input); sinks are either Spark's
exactly-once file sink or ``foreachBatch`` writers whose writes replace exactly the
partitions a batch touches, so a replayed batch rewrites the same data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao import functions as PF
from pregao import schemas
from pregao.operators import snapshots as S
from pregao.plans import ingest as I
from pregao.plans.layers import LayerTables, refresh_layers
from pregao.sinks.keyed import read_keyed, upsert_by_key

TICK_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("btc_price_usd", T.StringType()),
])

LATEST_PRICE_SCHEMA = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("preco", T.DoubleType()),
])

WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("hora", T.TimestampType()),
    T.StructField("fim", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("lote", T.LongType()),
])


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""
    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(root.rstrip("/") + "/out", root.rstrip("/") + "/checkpoint")


def read_table_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                      max_files: int | None = None) -> DataFrame:
    """New Parquet files in ``folder`` (matching ``glob``) as a stream, in modification order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


# --------------------------------------------------------------------------- price ticks

def price_ticks(responses: DataFrame, asset: str = "bitcoin", currency: str = "usd",
                dedupe_watermark: str | None = None) -> DataFrame:
    """Tick records of captures with status 200 and a price at body[asset][currency].

    The requested asset column of the capture does not matter. Copies of a capture give one
    tick: exact de-duplication by response_id by default (state grows with distinct ids), or
    within ``dedupe_watermark`` of event time when given (bounded state).
    """
    price = PF.quote_price("body", F.lit(asset), F.lit(currency))
    valid = (responses.where(F.col("status_code") == 200)
             .select("response_id", "captured_at", PF.present(price).alias("preco")))
    if dedupe_watermark:
        valid = (valid.withWatermark("captured_at", dedupe_watermark)
                 .dropDuplicatesWithinWatermark(["response_id"]))
    else:
        valid = valid.dropDuplicates(["response_id"])
    return valid.select("response_id",
                        PF.utc_date_text("captured_at").alias("date"),
                        PF.utc_time_text("captured_at").alias("time"),
                        PF.format_price("preco").alias("btc_price_usd"))


def stream_price_ticks(responses: DataFrame, paths: StreamPaths, **kwargs) -> None:
    """Append tick records as JSON lines (exactly-once file sink) until the input is drained."""
    writer = (price_ticks(responses, **kwargs).writeStream.format("json")
              .outputMode("append").option("checkpointLocation", paths.checkpoint)
              .option("path", paths.output))
    _run(writer)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Ticks written by the stream, with the compact three-field record of each."""
    ticks = spark.read.schema(TICK_SCHEMA).json(path)
    return ticks.withColumn("tick_json", PF.tick_record("date", "time", "btc_price_usd"))


# --------------------------------------------------------------------------- report ingest

def stream_report_ingest(files: DataFrame, targets: I.IngestTargets, checkpoint: str) -> None:
    """Ingest report files as they arrive: archive, quarantine and landing rows per micro-batch.

    Every write replaces the partitions of the batch's own files, so a file seen twice, or a
    batch replayed after a restart, adds nothing twice.
    """
    writer = (files.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: I.ingest_reports(batch, targets)))
    _run(writer)


# --------------------------------------------------------------------------- latest prices

def stream_latest_prices(responses: DataFrame, path: str, checkpoint: str) -> None:
    """Keep a keyed table of the last valid price per asset and currency, upserted per batch.

    The newest capture per key (greatest captured_at, then response_id) wins; a late capture
    older than the stored one never replaces it.
    """
    price = PF.quote_price("body", "asset", "vs_currency")
    valid = (responses.where(F.col("status_code") == 200)
             .select("response_id", "asset", "vs_currency", "captured_at", PF.present(price).alias("preco")))
    # Per-batch maximum first, so the upsert touches one row per key.
    def upsert(batch: DataFrame, _):
        best = (batch.groupBy("asset", "vs_currency")
                .agg(F.max(F.struct("captured_at", "response_id", "preco")).alias("w"))
                .select("asset", "vs_currency", "w.response_id", "w.captured_at", "w.preco"))
        upsert_by_key(batch.sparkSession, best, path, LATEST_PRICE_SCHEMA,
                      ["asset", "vs_currency"], ["captured_at", "response_id"])
    writer = (valid.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))
    _run(writer)


def read_latest_prices(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, LATEST_PRICE_SCHEMA)


# --------------------------------------------------------------------------- watermark counts

def stream_hourly_counts(responses: DataFrame, path: str, checkpoint: str,
                         delay: str = "10 minutes") -> None:
    """Count valid quotes per asset and hour as captures arrive, ignoring those later than ``delay``.

    Captures older than the watermark (latest capture time seen minus ``delay``) are dropped
    and their windows' state is released. Copies of a capture count once. Each batch upserts the
    windows it updated into a keyed table, so open windows are visible and refined until they close.
    """
    price = PF.quote_price("body", "asset", "vs_currency")
    counts = (responses.where(F.col("status_code") == 200)
              .select("response_id", "asset", "captured_at", PF.present(price).alias("preco"))
              .withWatermark("captured_at", delay)
              .dropDuplicates(["response_id", "captured_at"])
              .groupBy(F.window("captured_at", "1 hour"), "asset")
              .agg(F.count(F.lit(1)).alias("n")))

    def upsert(batch: DataFrame, batch_id: int):
        rows = batch.select("asset", F.col("window.start").alias("hora"),
                            F.col("window.end").alias("fim"), "n",
                            F.lit(batch_id).cast("long").alias("lote"))
        upsert_by_key(batch.sparkSession, rows, path, WINDOW_COUNT_SCHEMA, ["asset", "hora"], ["lote"])
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    _run(writer)


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, WINDOW_COUNT_SCHEMA).drop("lote")


def replay_hourly_counts(responses: DataFrame, inbox: str, path: str, checkpoint: str,
                         delay: str = "10 minutes", deliveries: int = 6) -> None:
    """Count stored captures as if they arrived in ``deliveries`` parts, in the order of their ids.

    The stream runs once after each part and keeps its watermark, so a capture recorded long after
    its time is dropped as it would have been live. Parts already in ``inbox`` are not counted again.
    After a stop in the middle, replay into new folders.
    """
    spark = responses.sparkSession
    edges = responses.agg(F.min("response_id"), F.max("response_id")).first()
    if edges[0] is None:
        return
    width = (edges[1] - edges[0]) // deliveries + 1
    for part in range(deliveries):
        first = edges[0] + part * width
        rows = responses.where((F.col("response_id") >= first) & (F.col("response_id") < first + width))
        rows.write.mode("ignore").parquet(f"{inbox}/part={part}")
        stream = spark.readStream.schema(responses.schema).parquet(f"{inbox}/part=*")
        stream_hourly_counts(stream, path, checkpoint, delay)


# --------------------------------------------------------------------------- landing arrivals

def stream_snapshot_arrivals(spark: SparkSession, landing: DataFrame, history: DataFrame,
                             deliveries_path: str, tables: LayerTables, checkpoint: str) -> None:
    """Refresh the layers whenever landing deliveries arrive.

    Each batch's rows are kept in a deliveries table (one file per date and batch); the layers
    are then refreshed from the stored history and every delivery kept so far, recomputing
    only the snapshots this batch changed (and the next stored dates after them).
    """
    def refresh(batch: DataFrame, batch_id: int):
        I.write_landing_batch(batch, deliveries_path, part=batch_id)
        every = I.read_landing(spark, deliveries_path)
        refresh_layers(spark, history, every, tables,
                       changed=batch.select(*S.SNAPSHOT).distinct())
    writer = landing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    _run(writer)


def table_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of a source folder as a file stream."""
    return read_table_stream(spark, source_dir, schemas.TABLES[name], glob=f"{name}.parquet")
