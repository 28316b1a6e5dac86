"""Parsing of the delivered report's text fields and the landing measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent: '12', '-1.5', '.5', '6.4e+04'.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal_text_to_double(text: Column) -> Column:
    """Read text as a double only when it is a plain decimal number; anything else is NULL.

    Guarding with a pattern keeps 'NaN', 'Infinity', '1d' or hex floats from being read as
    numbers, which a bare cast would accept.
    """
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def normalize_class_label(c: Column | str) -> Column:
    """Replace every maximal run of ASCII whitespace with one '_', without trimming.

    'ON      NM' -> 'ON_NM', ' ON  NM ' -> '_ON_NM_', a tab counts like a space.
    """
    return F.regexp_replace(_col(c), r"\s+", "_")


def parse_grouped_number(c: Column | str) -> Column:
    """Quantity text with '.' thousands separators and a decimal comma -> double.

    '4.000.000.000' -> 4e9, '1.234,5' -> 1234.5, '1.000' -> 1000.0; NULL, empty or
    non-numeric text -> NULL. The text is cleaned before it is read as a number.
    """
    cleaned = F.replace(F.replace(_col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return _decimal_text_to_double(cleaned)


def parse_decimal_comma(c: Column | str) -> Column:
    """Weight text with a decimal comma -> double, in percent; existing dots are kept.

    '7,125' -> 7.125, '1.234,5' -> '1.234.5' -> NULL.
    """
    return _decimal_text_to_double(F.replace(_col(c), F.lit(","), F.lit(".")))


def to_qtd_teorica(c: Column | str) -> Column:
    """Double quantity -> bigint, truncated toward zero; NULL for NULL, NaN, infinite or out of range.

    The range is tested first: a cast alone would take 2^63 for the largest bigint.
    """
    value = _col(c)
    return F.when((value >= -float(1 << 63)) & (value < float(1 << 63)), value.try_cast("bigint"))


def to_participacao(c: Column | str) -> Column:
    """Double weight -> decimal(5,3), rounded half up; NULL for NULL, NaN or |value| >= 100 after rounding."""
    return _col(c).try_cast("decimal(5,3)")


def snapshot_date_from_filename(c: Column | str) -> Column:
    """Snapshot date of a report file name as 'yyyy-MM-dd', or NULL.

    Takes the text after the last '_', drops every '.csv', and reads the rest as
    day-month-two-digit-year ('17-01-31', '3-2-85'). Years 69-99 are 1969-1999, 00-68 are
    2000-2068. Impossible dates, extra text (' (1)', '_processed') or a name without '_'
    give NULL.
    """
    name = _col(c)
    rest = F.replace(F.substring_index(name, "_", -1), F.lit(".csv"), F.lit(""))
    pattern = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})$"
    day = F.regexp_extract(rest, pattern, 1).try_cast("int")
    month = F.regexp_extract(rest, pattern, 2).try_cast("int")
    yy = F.regexp_extract(rest, pattern, 3).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    valid = F.instr(name, "_") > 0
    valid = valid & rest.rlike(pattern) & F.try_to_date(iso, "yyyy-MM-dd").isNotNull()
    return F.when(valid, iso)


def index_from_filename(c: Column | str) -> Column:
    """Index code of a report file: the name's text before its first 'Dia_' (whole name if absent)."""
    return F.substring_index(_col(c), "Dia_", 1)
