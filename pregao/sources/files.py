"""Files read straight from a folder: raw reports, landing batches under either set of names, stored ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao import schemas

# Column names of the delivered report, which some landing files keep, and the landing column each one fills.
REPORT_NAMES = {"Código": "codigo", "Ação": "acao", "Tipo": "tipo", "Qtde. Teórica": "qtde_teorica", "Part. (%)": "part_pct", "Data": "data"}


def _report_name(path: Column) -> Column:
    """Base name of a report, or the name of the folder ``file_name=<name>`` that its parts lie in."""
    folder = F.regexp_extract(path, "/file_name=([^/]+)/[^/]*$", 1)
    return F.when(folder != "", F.try_url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))).otherwise(F.element_at(F.split(path, "/"), -1))


def read_report_directory(spark: SparkSession, path: str, glob: str = "*.csv",
                          recursive: bool = True) -> DataFrame:
    """List delivered report files as rows of (file_id, path, file_name, modified_at, length, content).

    Uses the ``binaryFile`` source, so listing and reading run in parallel across files;
    ``glob`` restricts the names read (for example one date's report). ``file_id`` is a
    stable hash of path and modification time, so a re-delivered file is a new id and a
    re-listed unchanged file keeps its id.
    """
    raw = (spark.read.format("binaryFile")
           .option("pathGlobFilter", glob)
           .option("recursiveFileLookup", str(recursive).lower())
           .load(path))
    return raw.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path"),
        _report_name(F.col("path")).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Landing Parquet files whose columns carry the report's headers or the landing names, in any order.

    Both kinds may lie in one folder. Columns are found by name, whatever their case; the schema is
    given, so no file is opened to learn it, and a file fills only the names it has.
    """
    fields = {f.name.lower(): f for f in schemas.LANDING_ROWS.fields}
    for name, column in REPORT_NAMES.items():
        fields.setdefault(name.lower(), T.StructField(name, schemas.LANDING_ROWS[column].dataType))
    rows = spark.read.schema(T.StructType(list(fields.values()))).option("recursiveFileLookup", "true").parquet(path)
    names: dict[str, list[str]] = {f.name: [f.name] for f in schemas.LANDING_ROWS.fields}
    for name, column in REPORT_NAMES.items():
        if name.lower() != column:
            names[column].append(name)
    return rows.select(*[F.coalesce(*[F.col(f"`{n}`") for n in same]).alias(column) for column, same in names.items()])


def read_tick_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored tick records (date, time, btc_price_usd) as rows of ``instante`` and ``preco``.

    The price stream writes flat JSON records with nothing between them. A record ends at its brace, so
    the reader cuts there: large files are split over tasks and no file becomes one value. Line breaks
    between records are skipped. A damaged record gives a row of NULLs.
    """
    pieces = spark.read.option("lineSep", "}").option("recursiveFileLookup", "true").text(path)
    tick = F.from_json(F.concat("value", F.lit("}")), "date string, time string, btc_price_usd string")
    return (pieces.where(F.col("value").rlike(r"\S")).select(tick.alias("t"))
            .select(F.concat("t.date", F.lit("T"), "t.time", F.lit("Z")).try_cast("timestamp").alias("instante"),
                    F.col("t.btc_price_usd").try_cast("double").alias("preco")))
