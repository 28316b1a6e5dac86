"""Raw daily report files -> lines -> header-bound fields -> validated landing rows.

A report file is one row (file_id, path, file_name, modified_at, length, content). Each file
is decoded and split inside its own row, so parsing is narrow: after de-duplicating copies
of a file (one shuffle keyed by file_id) the rows stay partitioned by file_id, and the
per-file validation (an aggregation of the exploded rows) and the join of its outcome back to
the rows reuse that partitioning instead of shuffling again. Arrays are materialised once
per file (exploded, never re-derived inside per-line lambdas), so work stays linear in the
file size.

Layout of a report: a title line, a header line, one line per holding, then two trailer
lines; lines end with ';'. Lines are dropped by position (first one, last two) whatever
they hold, and fields are bound by the names in each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao import functions as PF

# Header names of the five report columns, by the landing column they feed.
HEADER_NAMES = {
    "codigo": "Código",
    "acao": "Ação",
    "tipo": "Tipo",
    "qtde_teorica": "Qtde. Teórica",
    "part_pct": "Part. (%)",
}

ACCEPTED = "aceito"
REJECTED = "rejeitado"
LANDING_COLUMNS = ["lote_id", "indice", "recebido_em", "codigo", "acao", "tipo",
                   "qtde_teorica", "part_pct", "data"]


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per file_id (rows sharing a file_id are copies of one delivered file)."""
    return files.dropDuplicates(["file_id"])


def _lines(content: Column) -> Column:
    """Latin-1 text split on CRLF, CR or LF, after removing one line break at the very end."""
    text = F.decode(content, "ISO-8859-1")
    text = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.split(text, r"\r\n|\r|\n", -1)


def _fields(line: Column) -> Column:
    """A line without its trailing ';' run, split on ';' (the data has no quoting)."""
    return F.split(F.regexp_replace(line, ";+$", ""), ";", -1)


def _field(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name``; NULL if the header lacks it or the line is short."""
    position = F.nullif(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")
    return F.try_element_at(fields, position)


def _is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def _invalid_number(fields: Column, header: Column) -> Column:
    """A non-empty quantity or weight field that does not parse."""
    qtd = _field(fields, header, HEADER_NAMES["qtde_teorica"])
    part = _field(fields, header, HEADER_NAMES["part_pct"])
    bad_qtd = qtd.isNotNull() & (qtd != "") & PF.parse_grouped_number(qtd).isNull()
    bad_part = part.isNotNull() & (part != "") & PF.parse_decimal_comma(part).isNull()
    return bad_qtd | bad_part


def laid_out(files: DataFrame) -> DataFrame:
    """Add per-file arrays: ``_lines`` (all lines), ``_header`` (fields of the first kept line),
    ``_data`` (kept lines after the header, blanks included), plus ``data``, ``indice`` and
    ``linhas`` (number of lines before dropping)."""
    df = files.withColumn("_lines", _lines(F.col("content")))
    n = F.size("_lines")
    return df.withColumns({
        "_header": F.when(n >= 4, _fields(F.try_element_at("_lines", F.lit(2)))),
        "_data": F.slice("_lines", 3, F.greatest(n - 4, F.lit(0))),
        "data": PF.snapshot_date_from_filename("file_name"),
        "indice": PF.index_from_filename("file_name"),
        "linhas": n,
    })


def _data_rows(laid: DataFrame, *file_columns: str) -> DataFrame:
    """Explode the data lines of laid-out files into header-bound text fields.

    Adds ``_invalido``: the row has a non-empty quantity or weight that does not parse.
    """
    exploded = laid.select(*file_columns, "_header", F.posexplode("_data").alias("pos", "line"))
    fields = _fields(F.col("line"))
    return (exploded.where(~_is_blank(F.col("line")))
            .select(*file_columns, (F.col("pos") + 3).cast("int").alias("line_no"),
                    *[_field(fields, F.col("_header"), name).alias(col)
                      for col, name in HEADER_NAMES.items()],
                    _invalid_number(fields, F.col("_header")).alias("_invalido")))


def file_status(laid: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file: line counts, date, index, status ('aceito'/'rejeitado') and first failing reason.

    Reasons, in order: 'data_invalida' (no date in the name), 'sem_linhas' (no data rows),
    'coluna_ausente' (a header name missing), 'numero_invalido' (a non-empty number that does
    not parse). ``rows`` are the file's data rows from the same layout; both sides keep the
    file_id partitioning of the de-duplication, so the join moves nothing.
    """
    names = F.array(*[F.lit(v) for v in HEADER_NAMES.values()])
    stats = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("linhas_dados"),
                                        F.max("_invalido").alias("_invalido"))
    files = laid.select("file_id", "file_name", "path", "modified_at", "data", "indice", "linhas",
                        (F.size(F.array_except(names, F.coalesce("_header", F.array().cast("array<string>"))))
                         > 0).alias("_faltando"))
    joined = files.join(stats, "file_id", "left").withColumn(
        "linhas_dados", F.coalesce("linhas_dados", F.lit(0)).cast("int"))
    motivo = (F.when(F.col("data").isNull(), "data_invalida")
              .when(F.col("linhas_dados") == 0, "sem_linhas")
              .when(F.col("_faltando"), "coluna_ausente")
              .when(F.coalesce("_invalido", F.lit(False)), "numero_invalido"))
    return (joined.withColumn("motivo", motivo)
            .withColumn("status", F.when(F.col("motivo").isNull(), ACCEPTED).otherwise(REJECTED))
            .drop("_faltando", "_invalido"))


def scan_report_lines(files: DataFrame) -> DataFrame:
    """Every kept line of every file: the first line and the last two are dropped by position.

    ``line_no`` is the 1-based position before dropping (the header is line 2). Blank lines
    are kept; trailing ';' is not removed.
    """
    df = distinct_files(files).withColumn("_lines", _lines(F.col("content")))
    kept = F.slice("_lines", 2, F.greatest(F.size("_lines") - 3, F.lit(0)))
    return (df.select("file_id", F.posexplode(kept).alias("pos", "line"))
            .select("file_id", (F.col("pos") + 2).cast("int").alias("line_no"), "line"))


def parse_report_rows(files: DataFrame) -> DataFrame:
    """One row per data line: the five report fields as text, bound by each file's header."""
    return _data_rows(laid_out(distinct_files(files)), "file_id").drop("_invalido")


def report_file_quality(files: DataFrame) -> DataFrame:
    """Per distinct file: line counts, date, and whether it is accepted or why it is rejected."""
    laid = laid_out(distinct_files(files))
    return (file_status(laid, _data_rows(laid, "file_id"))
            .select("file_id", "file_name", "data", "linhas", "linhas_dados", "status", "motivo"))


def validated_reports(files: DataFrame) -> DataFrame:
    """``file_status`` of distinct files."""
    laid = laid_out(files)
    return file_status(laid, _data_rows(laid, "file_id"))


def accepted_reports(files: DataFrame) -> DataFrame:
    """Per distinct accepted file: its arrival, index, date and number of data rows."""
    return (validated_reports(distinct_files(files)).where(F.col("status") == ACCEPTED)
            .select("file_id", "modified_at", "indice", "data", F.col("linhas_dados").alias("linhas")))


def rejected_reports(files: DataFrame, keep_content: bool = False, status: DataFrame | None = None) -> DataFrame:
    """Files rejected as a whole, with their reason (and their bytes and date when ``keep_content``).

    ``status`` may pass their validation, if at hand.
    """
    distinct = distinct_files(files)
    rejected = (validated_reports(distinct) if status is None else status).where(F.col("status") == REJECTED)
    if keep_content:
        return (rejected.join(distinct.select("file_id", "content"), "file_id")
                .select("file_id", "file_name", "path", "modified_at", "motivo", "content", "data"))
    return rejected.select("file_id", "file_name", "path", "modified_at", "motivo")


def stamp_snapshot_date(files: DataFrame) -> DataFrame:
    """Every data row of every file (valid or not) with its file's snapshot date and index code."""
    return (_data_rows(laid_out(distinct_files(files)), "file_id", "indice", "data")
            .select("file_id", "line_no", "indice", "data"))


def landing_rows_from_reports(files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Landing rows (one per data line) of every accepted file; rejected files add nothing.

    ``status`` may pass the files' validation, if at hand.

    lote_id is the file_id and recebido_em the file's modification time, so each file is one
    delivery.
    """
    laid = laid_out(distinct_files(files))
    rows = _data_rows(laid, "file_id", "indice", "modified_at", "data")
    accepted = (file_status(laid, rows) if status is None else status).where(F.col("status") == ACCEPTED).select("file_id")
    return (rows.join(accepted, "file_id", "left_semi").select(
        F.col("file_id").alias("lote_id"), "indice", F.col("modified_at").alias("recebido_em"),
        "codigo", "acao", "tipo",
        PF.parse_grouped_number("qtde_teorica").alias("qtde_teorica"),
        PF.parse_decimal_comma("part_pct").alias("part_pct"),
        "data"))


def parsed_measure(files: DataFrame, field: str) -> DataFrame:
    """(file_id, line_no, texto, valor) for the quantity or weight field of every data row."""
    parse = PF.parse_grouped_number if field == "qtde_teorica" else PF.parse_decimal_comma
    return (parse_report_rows(files)
            .select("file_id", "line_no", F.col(field).alias("texto"),
                    parse(field).alias("valor")))


def date_from_filename(files: DataFrame) -> DataFrame:
    """Per distinct file: its snapshot date read from the file name (metadata only, no content)."""
    return (files.select("file_id", "file_name").distinct()
            .select("file_id", "file_name",
                    PF.snapshot_date_from_filename("file_name").alias("data")))


def latest_delivered_report(files: DataFrame) -> DataFrame:
    """Per index: the file with the greatest modified_at (ties: greatest path, then file_id)."""
    newest = F.max(F.struct("modified_at", "path", "file_id", "file_name")).alias("w")
    return (files.select("file_id", "file_name", "path", "modified_at")
            .withColumn("indice", PF.index_from_filename("file_name"))
            .groupBy("indice").agg(newest)
            .select("indice", "w.file_id", "w.file_name", "w.path", "w.modified_at"))


def scan_reports_for_dates(files: DataFrame, dates: list[str]) -> DataFrame:
    """Files whose name ends with 'Dia_<dd-MM-yy>.csv' for one of ``dates`` ('yyyy-MM-dd').

    Copies named ' (1)' or '_processed' do not match. No match gives no rows.
    """
    suffixes = {}
    for iso in dates:
        year, month, day = iso.split("-")
        suffixes[f"Dia_{day}-{month}-{year[2:]}.csv"] = iso
    if not suffixes:
        return files.select("file_id", "file_name", F.lit(None).cast("string").alias("data"),
                            "modified_at").limit(0)
    lookup = F.create_map(*[F.lit(x) for kv in suffixes.items() for x in kv])
    width = len(next(iter(suffixes)))
    matched = F.element_at(lookup, F.substring("file_name", -width, width))
    return (files.select("file_id", "file_name", "modified_at")
            .withColumn("data", F.when(F.length("file_name") >= width, matched))
            .where(F.col("data").isNotNull())
            .select("file_id", "file_name", "data", "modified_at")
            .distinct())


def archive_selection(files: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One file per (data_carteira, file_name): the latest delivered copy, with its SHA-256.

    data_carteira is the file's snapshot date, or 'sem-data' when the name has none. Of copies
    with equal times the greatest file_id wins. ``stored`` lists the copies archived before
    (both keys, modified_at, file_id); newer ones among them keep their place. Winners are
    chosen by name and time alone, and only their bytes are fetched.
    """
    keys = ["data_carteira", "file_name"]
    keyed = files.withColumn("data_carteira", F.coalesce(
        PF.snapshot_date_from_filename("file_name"), F.lit("sem-data")))
    newest = keyed.groupBy(*keys).agg(F.max(F.struct("modified_at", "file_id")).alias("w"))
    if stored is not None:
        known = stored.groupBy(*keys).agg(F.max(F.struct("modified_at", "file_id")).alias("s"))
        newest = newest.join(known, keys, "left").where(F.col("s").isNull() | (F.col("w") >= F.col("s")))
    chosen = newest.select(*keys, "w.modified_at", "w.file_id").checkpoint(eager=True)
    return (keyed.join(chosen, [*keys, "modified_at", "file_id"], "left_semi").dropDuplicates(keys)
            .select(*keys, "file_id", "content", F.sha2("content", 256).alias("sha256"), "modified_at"))
