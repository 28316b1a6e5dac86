"""Stored snapshots written back in the delivered report layout (Latin-1, ';'-separated)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.sinks.small_files import mounted_folder, write_line_files

HEADER_LINE = "Código;Ação;Tipo;Qtde. Teórica;Part. (%);"


def _grouped_integer(c):
    """Whole number with '.' thousands separators ('4.530.877.465')."""
    return F.replace(F.format_number(c, 0), F.lit(","), F.lit("."))


def _decimal_comma(c, digits: int = 3):
    """Number with a decimal comma ('2,778'); never grouped (weights stay under 100)."""
    return F.replace(F.replace(F.format_number(c, digits), F.lit(","), F.lit("")), F.lit("."), F.lit(","))


def render_snapshot_reports(snapshots: DataFrame, folder: str) -> DataFrame:
    """Write one report file per (indice, data) below ``folder`` and return the files written.

    Layout: a title line, the header, one line per holding (ordered by ticker), a total line
    and a factor line; every line ends with ';'. Quantities use '.' thousands separators,
    weights a decimal comma; class labels are written with spaces ('ON_NM' -> 'ON NM'), which
    parsing turns back into the same label. Characters that Latin-1 lacks become '?'.

    Tasks write the files from sorted lines, so no report is gathered into one value. Each lies in
    a folder of its report's name, within a folder of its date, within a new folder per call, so that
    Spark lists a date per task and not a report. Returns (file_id, path, file_name,
    modified_at, length, content).
    """
    spark = snapshots.sparkSession
    day = F.to_date("data")
    name = F.concat(F.col("indice"), F.lit("Dia_"), F.date_format(day, "dd-MM-yy"), F.lit(".csv"))
    holding = F.concat_ws(";", F.coalesce("codigo", F.lit("")), F.coalesce("acao", F.lit("")),
                          F.coalesce(F.replace(F.col("tipo"), F.lit("_"), F.lit(" ")), F.lit("")),
                          F.coalesce(_grouped_integer("qtd_teorica"), F.lit("")),
                          F.coalesce(_decimal_comma("participacao"), F.lit("")), F.lit(""))
    holdings = snapshots.select("data", name.alias("file_name"), F.lit(2).alias("place"), "codigo", holding.alias("line"))
    title = F.concat(F.col("indice"), F.lit(" - Composição prévia em "), F.date_format(day, "dd/MM/yy"))
    total = F.concat(F.lit("Soma;;;"), F.coalesce(_grouped_integer("quantity"), F.lit("")), F.lit(";"),
                     F.coalesce(_decimal_comma("weight"), F.lit("")), F.lit(";"))
    around = F.array(*[F.struct(F.lit(place).alias("place"), line.alias("line")) for place, line in (
        (0, title), (1, F.lit(HEADER_LINE)), (3, total), (4, F.lit("Fator;;;;;")))])
    frame = (snapshots.groupBy("indice", "data")
             .agg(F.sum("qtd_teorica").alias("quantity"), F.sum("participacao").alias("weight"))
             .select("data", name.alias("file_name"), F.explode(around).alias("l"))
             .select("data", "file_name", "l.place", F.lit(None).cast("string").alias("codigo"), "l.line"))
    target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    lines = holdings.unionByName(frame)
    mounted = mounted_folder(spark, target)
    if mounted:
        write_line_files(lines, mounted, ["data", "file_name"], "line", ["place", "codigo"])
    else:
        # One text column: a separator that no line holds keeps the writer from quoting.
        (lines.repartition("data", "file_name")
         .sortWithinPartitions("data", "file_name", "place", "codigo", "line").select("data", "file_name", "line")
         .write.partitionBy("data", "file_name").option("encoding", "ISO-8859-1").option("sep", "\u0001").option("quote", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(target)
    return files.select(F.xxhash64("path").alias("file_id"), "path", F.col("file_name").cast("string").alias("file_name"),
                        F.col("modificationTime").alias("modified_at"), "length", "content")
