"""Full chain from raw report files, landing deliveries and stored history to the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.operators import snapshots as S
from pregao.operators.reports import landing_rows_from_reports, scan_reports_for_dates
from pregao.operators.sizing import written_once
from pregao.plans import ingest as I
from pregao.plans.layers import LayerTables, read_layer, refresh_layers
from pregao import schemas

# Delivery sources; on equal delivery times a landing batch wins over a report file.
FROM_FILE = 0
FROM_LANDING = 1


def rebuild_from_reports(spark: SparkSession, files: DataFrame, landing: DataFrame,
                         history: DataFrame, ingest_targets: I.IngestTargets,
                         tables: LayerTables) -> DataFrame:
    """Ingest report files, upsert them with landing deliveries over history, write all layers.

    Each accepted report file is a delivery (lote_id = file_id, time = modified_at). Per
    snapshot the newest delivery wins, a file only when it is strictly newer than the newest
    landing batch. Returns the daily quantity-change series of the written silver layer.
    """
    I.ingest_reports(files, ingest_targets)
    # Several steps of the refresh read the deliveries, and opening their many small files takes longest.
    from_files = written_once(I.read_landing(spark, ingest_targets.landing)).withColumn("_fonte", F.lit(FROM_FILE))
    deliveries = from_files.unionByName(landing.withColumn("_fonte", F.lit(FROM_LANDING)))
    refresh_layers(spark, history, deliveries, tables, source="_fonte")
    silver = read_layer(spark, tables.silver_path, schemas.SILVER)
    return S.daily_quantity_change(silver)


def snapshot_lineage(files: DataFrame, landing: DataFrame, history: DataFrame) -> DataFrame:
    """Per snapshot of the rebuilt series: the delivery that supplies it and the previous one, and its figure.

    The same rules as in ``rebuild_from_reports`` choose between report files ('relatorio'), landing
    batches ('landing') and the stored history ('history'). ``preteridas`` counts deliveries not used.
    """
    deliveries = (landing_rows_from_reports(files).withColumn("_fonte", F.lit(FROM_FILE))
                  .unionByName(landing.withColumn("_fonte", F.lit(FROM_LANDING))))
    deliveries = written_once(deliveries.select("indice", "data", "lote_id", "recebido_em", "_fonte", "codigo", "acao", "tipo", "qtde_teorica", "part_pct"))
    used = S.newest_delivery_keys(deliveries, "_fonte")
    paths = files.groupBy(F.col("file_id").alias("lote_id"), F.lit(FROM_FILE).alias("_fonte")).agg(F.min("path").alias("arquivo"))
    origin = F.when(F.col("_fonte") == FROM_FILE, "relatorio").when(F.col("_fonte") == FROM_LANDING, "landing").otherwise("history")
    keys = S.snapshot_keys(history, deliveries)
    before = Window.partitionBy("indice").orderBy("data")
    traced = (keys.join(used, S.SNAPSHOT, "left").join(paths, ["lote_id", "_fonte"], "left")
              .select(*S.SNAPSHOT, origin.alias("origem"), F.col("lote_id").alias("entrega_id"), "recebido_em", "arquivo",
                      F.coalesce(F.col("entregas") - 1, F.lit(0)).alias("preteridas"))
              .withColumn("antes", F.lag(F.struct("data", "origem", "entrega_id")).over(before)))
    merged = S.merged_snapshots(history, deliveries, "_fonte").drop("origem")
    daily = S.daily_quantity_change(S.silver_snapshot_deltas(merged, keys))
    return (traced.join(daily, S.SNAPSHOT, "left")
            .select(*S.SNAPSHOT, "origem", "entrega_id", "recebido_em", "arquivo", "preteridas", F.col("antes.data").alias("data_anterior"),
                    F.col("antes.origem").alias("origem_anterior"), F.col("antes.entrega_id").alias("entrega_anterior"), "somatoria_variacao"))


def reprocess_dates(spark: SparkSession, files: DataFrame, dates: list[str], landing: DataFrame,
                    history: DataFrame, ingest_targets: I.IngestTargets,
                    tables: LayerTables) -> DataFrame:
    """Load the report files of chosen past dates again and refresh only what they change.

    Files are picked by name ('...Dia_<dd-MM-yy>.csv'); a date without a file means no work.
    The picked files are ingested (replacing their own earlier deliveries), and the layers are
    refreshed for those snapshots and the next stored date after each. Returns the daily
    quantity-change series of the written silver layer.
    """
    chosen = files.join(scan_reports_for_dates(files, dates).select("file_id"), "file_id", "left_semi")
    I.ingest_reports(chosen, ingest_targets)
    stored = written_once(I.read_landing(spark, ingest_targets.landing))
    picked = stored.join(chosen.select(F.col("file_id").alias("lote_id")), "lote_id", "left_semi")
    deliveries = (stored.withColumn("_fonte", F.lit(FROM_FILE))
                  .unionByName(landing.withColumn("_fonte", F.lit(FROM_LANDING))))
    refresh_layers(spark, history, deliveries, tables, source="_fonte",
                   changed=picked.select(*S.SNAPSHOT).distinct())
    return S.daily_quantity_change(read_layer(spark, tables.silver_path, schemas.SILVER))
