"""Jobs that write the snapshot layers, and the reads and writes they are built from."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao import schemas
from pregao.operators import reports as R
from pregao.operators import snapshots as S
from pregao.plans import ingest as I
from pregao.plans.layers import LayerTables, read_layer, refresh_layers, register_layer_tables, snapshot_overview
from pregao.plans.rebuild import rebuild_from_reports, snapshot_lineage as lineage
from pregao.session import source_lake_dir
from pregao.sinks import write_partitioned
from pregao.sources import read_catalog_table, read_table, scan_history_or_empty as scan_or_empty, table_path
from pregao.queries.reports import ingest_targets


def layer_tables(spark: SparkSession, source_dir: str, name: str = "layers") -> LayerTables:
    """Layer tables of a source folder: own location and own catalog database."""
    root = source_lake_dir(spark, source_dir) + "/" + name
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:10]
    return LayerTables(root=root, database=f"carteiras_{digest}")


def refresh_snapshot_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all landing deliveries over stored history and write refined, silver and gold."""
    return refresh_layers(spark, read_table(spark, source_dir, "snapshot_history"),
                          read_table(spark, source_dir, "landing_rows"),
                          layer_tables(spark, source_dir))


def register_layer_tables_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the layers, make their partitions visible in the catalog, and count what each table shows.

    Rows and dates are read back by table name.
    """
    refresh_snapshot_layers(spark, source_dir)
    tables = layer_tables(spark, source_dir)
    registered = register_layer_tables(spark, tables)
    shown = [read_catalog_table(spark, name, schema)
             .agg(F.count(F.lit(1)).alias("linhas"), F.countDistinct("data").alias("datas"))
             .select(F.lit(name.replace("`", "")).alias("tabela"), "linhas", "datas")
             for _, name, _, schema in tables.layers()]
    return registered.join(reduce(DataFrame.unionByName, shown), "tabela")


def catalog_snapshot_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored snapshot summed up from the refined, silver and gold tables, read by their names."""
    refresh_snapshot_layers(spark, source_dir)
    return snapshot_overview(*[read_catalog_table(spark, name, schema)
                               for _, name, _, schema in layer_tables(spark, source_dir).layers()])


def scan_history_or_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored refined history with its fixed schema; empty when it does not exist yet."""
    return scan_or_empty(spark, table_path(source_dir, "snapshot_history"), schemas.REFINED)


def write_landing_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rows of accepted report files, each delivery apart; returns them read back."""
    target = ingest_targets(spark, source_dir).landing.replace("/ingest/", "/landing_batches/")
    files = R.distinct_files(read_table(spark, source_dir, "report_files"))
    I.write_landing_batch(R.landing_rows_from_reports(files), target)
    return I.read_landing(spark, target)


def write_layer_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the distinct stored history by date, replacing exactly the dates it holds.

    Returns the rows of each snapshot in the written table.
    """
    batch = read_table(spark, source_dir, "snapshot_history").select(*S.REFINED_COLUMNS).distinct()
    target = source_lake_dir(spark, source_dir) + "/history_by_date/refined"
    write_partitioned(batch, target, ["data"])
    return (read_layer(spark, target, schemas.REFINED)
            .groupBy("indice", "data").agg(F.count(F.lit(1)).alias("linhas")))


def dedupe_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stored history rows with how many times each was stored.

    Also keeps a cleaned copy of the history partitioned by date, rewriting only the dates
    that held repeated rows (every date on the first run).
    """
    history = read_table(spark, source_dir, "snapshot_history")
    counted = history.groupBy(*S.REFINED_COLUMNS).agg(F.count(F.lit(1)).alias("copias"))
    target = source_lake_dir(spark, source_dir) + "/history_dedup"
    stored = scan_or_empty(spark, target, schemas.REFINED).select("data").distinct()
    repeated = counted.where(F.col("copias") > 1).select("data").distinct()
    dates = repeated.union(counted.select("data").distinct().join(stored, "data", "left_anti")).distinct()
    clean = counted.join(dates, "data", "left_semi").select(*S.REFINED_COLUMNS).checkpoint(eager=True)
    write_partitioned(clean, target, ["data"])
    return counted


def rebuild_layers_from_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole chain from raw report files, landing deliveries and history to the daily series."""
    base = layer_tables(spark, source_dir, "rebuild")
    return rebuild_from_reports(
        spark, read_table(spark, source_dir, "report_files"),
        read_table(spark, source_dir, "landing_rows"),
        read_table(spark, source_dir, "snapshot_history"),
        I.IngestTargets.under(base.root + "/ingest"), base)


def snapshot_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deliveries behind every figure of the rebuilt daily series."""
    return lineage(*[read_table(spark, source_dir, name) for name in ("report_files", "landing_rows", "snapshot_history")])


def render_snapshot_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored snapshots written back as daily report files (delivered layout, Latin-1)."""
    from pregao.operators.rendering import render_snapshot_reports as render
    history = read_table(spark, source_dir, "snapshot_history").distinct()
    return render(history, source_lake_dir(spark, source_dir) + "/rendered_reports")


def reprocess_report_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the report files of chosen dates into layers that were built without them.

    The result is the series of a full rebuild, and it isn't if the chosen files are not loaded.
    """
    from pregao.plans.rebuild import reprocess_dates
    from pregao.queries.reports import DEFAULT_REPORT_DATES
    base = layer_tables(spark, source_dir, f"reprocess-{uuid.uuid4().hex}")
    targets = I.IngestTargets.under(base.root + "/ingest")
    files = read_table(spark, source_dir, "report_files")
    landing = read_table(spark, source_dir, "landing_rows")
    history = read_table(spark, source_dir, "snapshot_history")
    chosen = R.scan_reports_for_dates(files, DEFAULT_REPORT_DATES).select("file_id")
    rebuild_from_reports(spark, files.join(chosen, "file_id", "left_anti"), landing, history, targets, base)
    return reprocess_dates(spark, files, DEFAULT_REPORT_DATES, landing, history, targets, base)
