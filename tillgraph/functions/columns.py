"""Column expressions shared by the operators, all built from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillgraph.schema import FALSE_FLAGS, MISSING_TOKENS, TRUE_FLAGS

# Money is added at six decimal places so that sums do not depend on row order.
MONEY_TYPE = "decimal(18,6)"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_WHOLE_NUMBER = r"^[0-9]+(\.0)?\z"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITE = r"^[+-]?(inf|Inf|INF|infinity|Infinity|INFINITY)\z"


def exact_sum(c: str | Column) -> Column:
    """Sum of a money column, added as decimal(18,6) and returned as double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(MONEY_TYPE)).cast("double")


def iso_date(c: str | Column) -> Column:
    """The date of a text that is exactly a valid calendar date YYYY-MM-DD, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def month_of(c: str | Column, prefix: bool = False) -> Column:
    """YYYY-MM of a valid date text, else null.

    With ``prefix`` the text only has to start with a valid date, so
    ``2017-01-05 00:00:00`` counts too.
    """
    col = F.col(c) if isinstance(c, str) else c
    head = F.substring(col, 1, 10) if prefix else col
    return F.when(iso_date(head).isNotNull(), F.substring(col, 1, 7))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def cost_or_zero(c: str | Column = "standard_cost") -> Column:
    """A cost with null and NaN replaced by 0.0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | F.isnan(col), F.lit(0.0)).otherwise(col)


def null_missing_tokens(c: str | Column) -> Column:
    """Text with the empty string and every missing-value token turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when((col == "") | col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def is_whole_number(c: str | Column) -> Column:
    """True when a text is digits with an optional ``.0`` suffix and fits a bigint."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(_WHOLE_NUMBER) & F.regexp_replace(col, r"\.0$", "").try_cast("bigint").isNotNull()


def whole_number(c: str | Column) -> Column:
    """A whole-number text as bigint, read exactly (never through a double)."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, r"\.0$", "")
    return F.when(is_whole_number(col), digits.try_cast("bigint"))


def is_flag(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isin(*TRUE_FLAGS, *FALSE_FLAGS)


def flag(c: str | Column) -> Column:
    """The online_order flag of a text, null when it is not a known form."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*TRUE_FLAGS), F.lit(True)).when(col.isin(*FALSE_FLAGS), F.lit(False))


def is_decimal_number(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(_DECIMAL_NUMBER)


def is_infinite_text(c: str | Column) -> Column:
    """True when a text says infinity or is a number too large for a double."""
    col = F.col(c) if isinstance(c, str) else c
    too_large = is_decimal_number(col) & (F.abs(col.try_cast("double")) == F.lit(float("inf")))
    return col.rlike(_INFINITE) | F.coalesce(too_large, F.lit(False))


def finite_number(c: str | Column) -> Column:
    """A decimal-number text as double, null when it is not a finite decimal number."""
    col = F.col(c) if isinstance(c, str) else c
    value = col.try_cast("double")
    return F.when(is_decimal_number(col) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
