"""Refresh of the refined, silver and gold layers from landing deliveries and stored history.

The job is idempotent: every layer is partitioned by ``data`` and each run replaces whole
date partitions (dynamic overwrite), computed from the inputs alone. Reruns, runs fed the
deliveries in another order, and reruns after a stop between two writes all converge to the
same tables. A delivery of a date earlier than stored dates also recomputes the next stored
date of that index, whose previous snapshot changed.

Only the dates that must change are computed: delivered dates, the next stored date of each
delivered snapshot, and any date a layer is missing (a first run, or a run stopped before
that layer was written). The merged rows for those dates and their previous snapshots are
checkpointed once (cutting the lineage to the tables being rewritten) and feed all three
writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao import schemas
from pregao.operators import snapshots as S
from pregao.operators.sizing import broadcast_if_small, released_after
from pregao.sinks import read_partitioned, recover_partitions, register_table, write_partitioned

LAYER_KEYS = ["data"]


@dataclass(frozen=True)
class LayerTables:
    """Locations and catalog names of the three layers."""
    root: str
    database: str

    @property
    def refined_path(self) -> str:
        return f"{self.root}/refined"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold_path(self) -> str:
        return f"{self.root}/gold"

    @property
    def refined_table(self) -> str:
        return f"`{self.database}`.carteira_teorica"

    @property
    def silver_table(self) -> str:
        return f"`{self.database}`.carteira_teorica_silver"

    @property
    def gold_table(self) -> str:
        return f"`{self.database}`.carteira_teorica_gold"

    def layers(self):
        """(name, table, path, schema) of refined, silver and gold."""
        return [("refined", self.refined_table, self.refined_path, schemas.REFINED),
                ("silver", self.silver_table, self.silver_path, schemas.SILVER),
                ("gold", self.gold_table, self.gold_path, schemas.GOLD)]


def register_layer_tables(spark: SparkSession, tables: LayerTables) -> DataFrame:
    """Create the three layer tables if absent and make written partitions visible.

    Returns one row per table: its name, location and number of visible date partitions.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{tables.database}`")
    rows = []
    for _, name, path, schema in tables.layers():
        register_table(spark, name, schema, LAYER_KEYS, path)
        recover_partitions(spark, name)
        rows.append((name.replace("`", ""), path, spark.sql(f"SHOW PARTITIONS {name}").count()))
    return spark.createDataFrame(rows, "tabela string, localizacao string, particoes bigint")


def stored_dates(spark: SparkSession, table: str) -> DataFrame:
    """Date partitions visible in the catalog for ``table`` (metadata only, no data read)."""
    parts = spark.sql(f"SHOW PARTITIONS {table}")
    return parts.select(F.regexp_extract("partition", r"^data=(.*)$", 1).alias("data"))


def read_layer(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_partitioned(spark, path, schema)


def refresh_layers(spark: SparkSession, history: DataFrame, landing: DataFrame,
                   tables: LayerTables, source: str | None = None,
                   changed: DataFrame | None = None) -> DataFrame:
    """Upsert landing deliveries over ``history`` and rewrite the affected layer dates.

    ``landing`` holds every delivery known so far; ``changed`` (indice, data) says which
    snapshots received new deliveries in this run (default: every snapshot in ``landing``).
    Returns, for every (camada, indice, data) present in a written table, its row count.
    """
    with released_after():
        register_layer_tables(spark, tables)

        # Calendar from keys only: a narrow scan of (indice, data).
        keys = (history.select(*S.SNAPSHOT).unionByName(landing.select(*S.SNAPSHOT)).distinct())
        order = F.lag("data").over(Window.partitionBy("indice").orderBy("data"))
        following = F.lead("data").over(Window.partitionBy("indice").orderBy("data"))
        calendar = keys.select("indice", "data", order.alias("data_anterior"),
                               following.alias("data_seguinte"))
        calendar = broadcast_if_small(calendar)
        delivered = (changed if changed is not None else landing).select(*S.SNAPSHOT).distinct()
        touched = calendar.join(delivered, S.SNAPSHOT, "left_semi")

        all_dates = calendar.select("data").distinct()
        with_prev = calendar.where(F.col("data_anterior").isNotNull()).select("data").distinct()
        refined_dates = (touched.select("data")
                         .union(all_dates.join(stored_dates(spark, tables.refined_table), "data", "left_anti"))
                         .distinct())
        silver_dates = (touched.select("data")
                        .union(touched.where(F.col("data_seguinte").isNotNull())
                               .select(F.col("data_seguinte").alias("data")))
                        .union(with_prev.join(stored_dates(spark, tables.silver_table), "data", "left_anti"))
                        .union(with_prev.join(stored_dates(spark, tables.gold_table), "data", "left_anti"))
                        .distinct())
        previous = (calendar.join(silver_dates, "data", "left_semi")
                    .where(F.col("data_anterior").isNotNull())
                    .select(F.col("data_anterior").alias("data")))
        refined_dates = broadcast_if_small(refined_dates)
        silver_dates = broadcast_if_small(silver_dates)
        # The dates to read are bounded by the calendar; as a literal list they prune the date
        # partitions of both inputs at the scan, so a one-day refresh never merges all history.
        needed = sorted(r["data"] for r in refined_dates.union(silver_dates).union(previous)
                        .distinct().collect())
        every_date = len(needed) == all_dates.count()
        if not every_date:
            history = history.where(F.col("data").isin(needed))
            landing = landing.where(F.col("data").isin(needed))
        merged = S.merged_snapshots(history, landing, source).drop("origem")

        # One materialised input for all three writes, cut from the tables being rewritten.
        part = merged.checkpoint(eager=True)

        refined = part.join(refined_dates, "data", "left_semi").select(*S.REFINED_COLUMNS)
        write_partitioned(refined, tables.refined_path, LAYER_KEYS)
        recover_partitions(spark, tables.refined_table)

        silver = (S.silver_snapshot_deltas(part).join(silver_dates, "data", "left_semi")
                  .checkpoint(eager=True))
        write_partitioned(silver.select(*S.SILVER_COLUMNS), tables.silver_path, LAYER_KEYS)
        recover_partitions(spark, tables.silver_table)

        write_partitioned(S.gold_class_totals(silver), tables.gold_path, LAYER_KEYS)
        recover_partitions(spark, tables.gold_table)

    return layer_row_counts(spark, tables)


def layer_row_counts(spark: SparkSession, tables: LayerTables) -> DataFrame:
    """Rows per (camada, indice, data) of the three stored layers."""
    counts = None
    for name, _, path, schema in tables.layers():
        c = (read_layer(spark, path, schema).groupBy("indice", "data")
             .agg(F.count(F.lit(1)).alias("linhas"))
             .select(F.lit(name).alias("camada"), "indice", "data", "linhas"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def snapshot_overview(refined: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per snapshot: members, new ones, the daily change, its share classes and the heaviest of them.

    An index's first date is in the refined layer alone, so all but its members are NULL. The heaviest
    class has the greatest weight; ties go to the smallest label, and missing weights and labels come last.
    """
    members = refined.groupBy(*S.SNAPSHOT).agg(F.count(F.lit(1)).alias("membros"))
    changes = silver.groupBy(*S.SNAPSHOT).agg(F.count(F.when(F.col("data_d-1").isNull(), 1)).alias("novos"),
                                              F.sum("variacao_qtd_teorica").alias("somatoria_variacao"))
    weight = F.col("soma_participacao")
    heaviest = F.min(F.struct(weight.isNull().alias("a"), (-weight).alias("b"), F.col("tipo").isNull().alias("c"), "tipo", weight))
    classes = gold.groupBy(*S.SNAPSHOT).agg(F.count(F.lit(1)).alias("classes"), heaviest.alias("maior"))
    return (members.join(changes, S.SNAPSHOT, "left").join(classes, S.SNAPSHOT, "left")
            .select(*S.SNAPSHOT, "membros", "novos", "somatoria_variacao", "classes",
                    F.col("maior.tipo").alias("classe_principal"), F.col("maior.soma_participacao").alias("peso_principal")))
