"""Finding the types of text columns that come without a schema.

A column gets the first type that fits every value it holds: a 64-bit whole
number, a decimal number, a flag, else text. Each test is a logical "and" over the
values, so Spark computes it partition by partition and merges the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgraph.functions.columns import flag, is_decimal_number

_WHOLE = r"^-?[0-9]+(\.0)?\z"


def _whole(value: Column) -> Column:
    return F.when(value.rlike(_WHOLE), F.regexp_replace(value, r"\.0$", "").try_cast("bigint"))


def _decimal(value: Column) -> Column:
    return F.when(is_decimal_number(value) | value.isin("inf", "-inf"), value.try_cast("double"))


# In order of preference; each gives null for a text that does not fit.
READERS = {"bigint": _whole, "double": _decimal, "boolean": flag, "string": lambda value: value}


def infer_types(texts: DataFrame, columns: list[str]) -> dict[str, tuple[int, str]]:
    """(number of values, type) of each text column; nulls are no values, and a column of nulls is text."""
    sums = []
    for c in columns:
        # A missing value leaves the test as it is.
        present = F.col(c).isNotNull()
        fits = [F.bool_and(F.when(present, read(F.col(c)).isNotNull())).alias(name) for name, read in READERS.items()]
        sums.append(F.struct(F.count(c).alias("n"), *fits).alias(c))
    found = texts.agg(*sums).first() if columns else {}
    return {c: (found[c]["n"], next((name for name in READERS if found[c][name]), "string")) for c in columns}


def typed(column: str, data_type: str) -> Column:
    """A text column read as one of the inferred types."""
    return READERS[data_type](F.col(column))
