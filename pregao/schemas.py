"""One explicit schema per table, used for reads, DDL and empty frames."""

from pyspark.sql import types as T

LANDING_ROWS = T.StructType([
    T.StructField("lote_id", T.LongType()),
    T.StructField("indice", T.StringType()),
    T.StructField("recebido_em", T.TimestampType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("acao", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("qtde_teorica", T.DoubleType()),
    T.StructField("part_pct", T.DoubleType()),
    T.StructField("data", T.StringType()),
])

# Refined snapshot rows: the stored history and the refined layer.
REFINED = T.StructType([
    T.StructField("acao", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("qtd_teorica", T.LongType()),
    T.StructField("participacao", T.DecimalType(5, 3)),
    T.StructField("data", T.StringType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("indice", T.StringType()),
])

SILVER = T.StructType([
    T.StructField("acao", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("qtd_teorica", T.LongType()),
    T.StructField("participacao", T.DecimalType(5, 3)),
    T.StructField("variacao_participacao", T.DecimalType(15, 3)),
    T.StructField("variacao_qtd_teorica", T.LongType()),
    T.StructField("data_d-1", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("indice", T.StringType()),
])

GOLD = T.StructType([
    T.StructField("soma_qtd_teorica", T.LongType()),
    T.StructField("soma_participacao", T.DecimalType(15, 3)),
    T.StructField("soma_variacao_participacao", T.DecimalType(15, 3)),
    T.StructField("soma_variacao_qtd_teorica", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("indice", T.StringType()),
])

REPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ARRIVAL_NOTICES = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUOTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("asset", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "landing_rows": LANDING_ROWS,
    "snapshot_history": REFINED,
    "report_files": REPORT_FILES,
    "arrival_notices": ARRIVAL_NOTICES,
    "quote_responses": QUOTE_RESPONSES,
}

# Storage-notice envelope: only the fields the trigger logic reads.
NOTICE_ENVELOPE = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventTime", T.StringType()),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([T.StructField("key", T.StringType())])),
        ])),
    ]))),
])
