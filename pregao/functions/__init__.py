"""Column expressions built only from Spark's built-in functions (JVM-side, codegen-friendly)."""

from pregao.functions.parsing import (
    DECIMAL_TEXT, index_from_filename, normalize_class_label, parse_decimal_comma,
    parse_grouped_number, snapshot_date_from_filename, to_participacao, to_qtd_teorica,
)
from pregao.functions.timeparts import (
    utc_date, utc_date_text, utc_hour_start, utc_time_text,
)
from pregao.functions.quotes import format_price, present, quote_price, tick_record

__all__ = [
    "DECIMAL_TEXT", "index_from_filename", "normalize_class_label", "parse_decimal_comma",
    "parse_grouped_number", "snapshot_date_from_filename", "to_participacao", "to_qtd_teorica",
    "utc_date", "utc_date_text", "utc_hour_start", "utc_time_text",
    "format_price", "present", "quote_price", "tick_record",
]
