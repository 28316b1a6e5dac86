"""Price-response parsing and tick formatting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pregao.functions.parsing import DECIMAL_TEXT

# Variant type names that hold a JSON number.
_NUMERIC_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it.

    Spark copies a column into every place that names it. As the variable of a function over an array
    of one it stays in one place.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def present(value: Column) -> Column:
    """Generator of one row with ``value``, or of none where it is NULL.

    A filter would be moved below the projection and compute the value a second time.
    """
    return F.explode(F.filter(F.array(value), lambda v: v.isNotNull()))


def strict_json(text: Column | str) -> Column:
    """Text that is one JSON value and nothing else, as a VARIANT; otherwise NULL.

    The parser ignores what follows a value, so the text is parsed as the first of two elements.
    """
    both = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(",0]"))).try_cast("array<variant>")
    return let(both, lambda b: F.when(F.size(b) == 2, F.get(b, F.lit(0))))


def quote_price(body: Column | str, asset: Column | str, currency: Column | str) -> Column:
    """Price at ``body[asset][currency]`` as a double, or NULL.

    ``asset`` and ``currency`` are columns (or literals), matched exactly. A JSON number in
    any notation counts, and so does a string holding a decimal number ('1.5'); NULL or
    invalid JSON, a missing key, a null, an object, or non-numeric text give NULL. Other keys
    of the body are ignored. Parsing uses Spark's binary VARIANT, so no Python runs per row.
    """
    outer = strict_json(body).try_cast("map<string,variant>")
    inner = F.element_at(outer, _col(asset)).try_cast("map<string,variant>")

    def price(value: Column) -> Column:
        kind, text = F.schema_of_variant(value), value.try_cast("string")
        numeric = kind.isin(*_NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
        return (F.when(numeric, value.try_cast("double"))
                .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double")))

    return let(F.element_at(inner, _col(currency)), price)


def format_price(c: Column | str) -> Column:
    """Two-decimal plain text: no grouping, '.' decimal point, never exponent form.

    Rounds the exact binary value of the double to nearest (ties to even), so 2.675 gives
    '2.67' and 0.125 gives '0.12'.
    """
    return F.replace(F.format_number(_col(c), 2), F.lit(","), F.lit(""))


def tick_record(date: Column | str, time: Column | str, price: Column | str) -> Column:
    """Compact JSON tick ``{"date":..,"time":..,"btc_price_usd":..}`` with string values."""
    return F.to_json(F.struct(_col(date).alias("date"), _col(time).alias("time"),
                              _col(price).alias("btc_price_usd")))
