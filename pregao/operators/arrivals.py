"""Storage notices: envelopes -> announced objects -> refresh triggers.

A notice is one row (notice_id, received_at, body) whose body is a JSON envelope
``{"Records": [{"eventTime": .., "s3": {"bucket": {"name": ..}, "object": {"key": ..}}}]}``.
Keys are kept exactly as sent (URL-encoded). A landing batch upload is announced by a key
ending in ``bolsa.parquet``; that is what starts a refresh run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao import functions as PF
from pregao.functions.quotes import strict_json
from pregao.functions.timeparts import hour_bucket
from pregao.operators.sizing import broadcast_if_small
from pregao.schemas import NOTICE_ENVELOPE

TRIGGER_SUFFIX = "bolsa.parquet"
RAN = "disparado"
IGNORED = "ignorado"
FAILED = "erro"


def _records(body: Column) -> Column:
    """The Records array of a valid JSON envelope, else NULL."""
    return F.when(strict_json(body).isNotNull(), F.from_json(body, NOTICE_ENVELOPE)["Records"])


def flatten_arrival_notices(notices: DataFrame) -> DataFrame:
    """One row per element of each notice's Records array (position, bucket, key, time, URI)."""
    exploded = notices.select("notice_id", "received_at",
                              F.posexplode(_records(F.col("body"))).alias("posicao", "r"))
    bucket = F.col("r.s3.bucket.name")
    key = F.col("r.s3.object.key")
    return exploded.select(
        "notice_id", F.col("posicao").cast("int").alias("posicao"), "received_at",
        bucket.alias("bucket"), key.alias("chave"), F.col("r.eventTime").alias("evento"),
        F.concat(F.lit("s3://"), bucket, F.lit("/"), key).alias("uri"))


def filter_arrival_keys(flat: DataFrame, suffix: str = TRIGGER_SUFFIX) -> DataFrame:
    """Announced objects whose key ends with ``suffix`` (case-sensitive; no de-duplication)."""
    return (flat.where(F.col("chave").endswith(suffix))
            .select("notice_id", "posicao", "received_at", "bucket", "chave"))


def dedupe_arrival_notices(notices: DataFrame) -> DataFrame:
    """One notice per distinct body: the earliest received (ties: smallest id), with copies and last time."""
    first = F.min(F.struct("received_at", "notice_id")).alias("w")
    return (notices.groupBy("body").agg(first, F.count(F.lit(1)).alias("copias"),
                                        F.max("received_at").alias("ultimo"))
            .select("w.notice_id", "w.received_at", "body", "copias", "ultimo"))


def _counted(notices: DataFrame, suffix: str) -> DataFrame:
    """Add registros and disparos; both are NULL where the body is no JSON with a Records array."""
    records = _records(F.col("body"))
    fires = F.filter(records, lambda r: F.coalesce(r["s3"]["object"]["key"].endswith(suffix), F.lit(False)))
    return notices.withColumns({
        "registros": F.when(records.isNotNull(), F.size(records)).cast("int"),
        "disparos": F.when(records.isNotNull(), F.size(fires)).cast("int")})


def trigger_transform_runs(notices: DataFrame, suffix: str = TRIGGER_SUFFIX) -> DataFrame:
    """Per notice: how many records it holds, how many refresh runs it requests, and the outcome.

    A body that is no valid JSON or has no Records array is an error ('erro'), without counts.
    Otherwise the outcome is 'disparado' when at least one key ends in ``suffix``, else 'ignorado'.
    """
    situacao = (F.when(F.col("registros").isNull(), FAILED)
                .when(F.col("disparos") > 0, RAN).otherwise(IGNORED))
    return _counted(notices, suffix).select("notice_id", "received_at", "registros", "disparos", situacao.alias("situacao"))


def run_requests(notices: DataFrame, suffix: str = TRIGGER_SUFFIX) -> DataFrame:
    """One row per announced object: whether a refresh run is requested for it or its key is skipped."""
    decision = F.when(F.coalesce(F.col("chave").endswith(suffix), F.lit(False)), RAN).otherwise(IGNORED)
    return (flatten_arrival_notices(notices)
            .select("notice_id", "posicao", "bucket", "chave", decision.alias("situacao"),
                    PF.utc_date("received_at").cast("string").alias("dia")))


def arrival_trigger_counts_daily(notices: DataFrame, suffix: str = TRIGGER_SUFFIX) -> DataFrame:
    """Per UTC day: notices, records, triggering records and errors, before and after de-duplication.

    Redelivered notices share their body, so the per-body aggregation gives the kept notice
    of each body (earliest received, smallest id) with the counts of that body; its day is the
    kept notice's own day.
    """
    per_notice = _counted(notices, suffix).select(
        "notice_id", "received_at", "body", F.coalesce("registros", F.lit(0)).alias("_registros"),
        F.coalesce("disparos", F.lit(0)).alias("_disparos"), F.col("registros").isNull().alias("_erro"))
    all_days = (per_notice.withColumn("dia", PF.utc_date("received_at"))
                .groupBy("dia").agg(
                    F.count(F.lit(1)).alias("avisos"),
                    F.sum("_registros").cast("long").alias("registros"),
                    F.sum("_disparos").cast("long").alias("disparos"),
                    F.count(F.when(F.col("_erro"), 1)).alias("erros")))
    kept = (per_notice.groupBy("body").agg(
                F.min(F.struct("received_at", "notice_id")).alias("w"),
                F.max("_disparos").alias("_disparos"))
            .withColumn("dia", PF.utc_date("w.received_at"))
            .groupBy("dia").agg(F.count(F.lit(1)).alias("avisos_unicos"),
                                F.sum("_disparos").cast("long").alias("disparos_unicos")))
    return (all_days.join(kept, "dia", "left")
            .select("dia", "avisos", "registros", "disparos",
                    F.coalesce("avisos_unicos", F.lit(0)).alias("avisos_unicos"),
                    F.coalesce("disparos_unicos", F.lit(0)).cast("long").alias("disparos_unicos"),
                    "erros"))


# --------------------------------------------------------------------------- runs and their files

RUN = ["iniciado_em", "notice_id", "posicao"]


def triggered_refresh_runs(notices: DataFrame, files: DataFrame, suffix: str = TRIGGER_SUFFIX) -> DataFrame:
    """Per requested refresh run: how many delivered files, snapshots and rows it loads.

    ``files`` has one row per accepted file (file_id, modified_at, indice, data, linhas). A run loads all
    that waits: each file goes to the first run that starts at or after its arrival, in the order of
    ``RUN``. Runs without files count zeros, and files after the last run stay unloaded.

    Files and runs share one timeline cut into hours. A file without a run later in its hour takes the
    first run of the next hour that has any, so neither side is compared with all of the other.
    """
    runs = filter_arrival_keys(flatten_arrival_notices(notices), suffix).select(
        F.col("received_at").alias("iniciado_em"), "notice_id", "posicao")
    timeline = (files.select("file_id", F.col("modified_at").alias("em"), "indice", "data", "linhas")
                .unionByName(runs.select(F.col("iniciado_em").alias("em"), F.struct(*RUN).alias("inicio")), allowMissingColumns=True)
                .withColumn("hora", hour_bucket("em")))
    later = Window.partitionBy("hora").orderBy(F.col("em").desc())
    hours = runs.groupBy(hour_bucket("iniciado_em").alias("hora")).agg(F.min(F.struct(*RUN)).alias("primeira"))
    hours = hours.unionByName(files.select(hour_bucket("modified_at").alias("hora")).distinct(), allowMissingColumns=True)
    hours = hours.groupBy("hora").agg(F.min("primeira").alias("primeira"))
    after = Window.orderBy(F.col("hora").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = broadcast_if_small(hours.select("hora", F.min("primeira").over(after).alias("seguinte")))
    loaded = (timeline.withColumn("nesta", F.min("inicio").over(later)).where("file_id is not null")
              .join(following, "hora").select(F.coalesce("nesta", "seguinte").alias("por"), "indice", "data", "linhas")
              .where("por is not null").groupBy("por", "indice", "data")
              .agg(F.count(F.lit(1)).alias("arquivos"), F.sum("linhas").alias("linhas"))
              .groupBy("por.notice_id", "por.posicao")
              .agg(F.sum("arquivos").alias("arquivos"), F.count(F.lit(1)).alias("snapshots"), F.sum("linhas").alias("linhas")))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return (runs.join(loaded, ["notice_id", "posicao"], "left")
            .select("notice_id", "posicao", "iniciado_em", count("arquivos"), count("snapshots"), count("linhas")))


def decoded_key(key: Column) -> Column:
    """An object key with its URL escapes read: '+' is a blank and %XX a UTF-8 byte.

    A key with a '%' that two hex digits don't follow was never escaped and stays as sent.
    """
    return F.when(key.rlike("%(?![0-9A-Fa-f]{2})"), key).otherwise(F.try_url_decode(key))


def report_notice_reconciliation(files: DataFrame, notices: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Per name of a delivered or announced report file: deliveries, notices, first times, and what is missing.

    Redelivered notices and copies of a delivery count once. 'sem_aviso': nothing announced it;
    'sem_arquivo': announced but never delivered; 'aviso_faltante': fewer notices than deliveries.
    """
    delivered = (files.where(F.col("file_name").endswith(suffix)).select("file_id", "file_name", "modified_at")
                 .groupBy("file_id", "file_name").agg(F.min("modified_at").alias("em"))
                 .groupBy("file_name").agg(F.count(F.lit(1)).alias("entregas"), F.min("em").alias("primeira_entrega")))
    announced = (flatten_arrival_notices(dedupe_arrival_notices(notices))
                 .select(F.substring_index(decoded_key(F.col("chave")), "/", -1).alias("file_name"), "received_at")
                 .where(F.col("file_name").endswith(suffix))
                 .groupBy("file_name").agg(F.count(F.lit(1)).alias("avisos"), F.min("received_at").alias("primeiro_aviso")))
    entregas, avisos = (F.coalesce(c, F.lit(0)).cast("long") for c in ("entregas", "avisos"))
    situacao = (F.when(avisos == 0, "sem_aviso").when(entregas == 0, "sem_arquivo")
                .when(avisos < entregas, "aviso_faltante").otherwise("completo"))
    return (delivered.join(announced, "file_name", "full")
            .select("file_name", entregas.alias("entregas"), avisos.alias("avisos"), "primeira_entrega", "primeiro_aviso",
                    situacao.alias("situacao")))
