"""The loader's fills and the checks that stop a load.

A missing cost becomes 0, a missing online-order flag becomes false, and
missing brand, product line, date and status texts become the text ``nan``,
which is how the graph stores them. Texts are never trimmed or re-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.functions.columns import cost_or_zero
from tillgraph.schema import FILLED_TEXT_COLUMNS, LOADER_COLUMNS, MISSING_TEXT


class LoadValidationError(ValueError):
    """Raised before any write when input rows cannot be loaded."""

    def __init__(self, column: str, reason: str, count: int | None = None):
        self.column = column
        self.reason = reason
        detail = f" ({count} rows)" if count is not None else ""
        super().__init__(f"column {column}: {reason}{detail}")


def _replace(df: DataFrame, name: str, expr) -> DataFrame:
    return df.withColumn(name, expr)


def fill_cost(df: DataFrame) -> DataFrame:
    """Null or NaN ``standard_cost`` becomes 0.0; every other value stays."""
    return _replace(df, "standard_cost", cost_or_zero("standard_cost"))


def fill_online_order(df: DataFrame) -> DataFrame:
    """A null ``online_order`` flag becomes false."""
    return _replace(df, "online_order", F.coalesce(F.col("online_order"), F.lit(False)))


def fill_text(df: DataFrame, missing: str = MISSING_TEXT) -> DataFrame:
    """Null brand, product line, date and status become ``missing`` (default ``nan``)."""
    return df.fillna(missing, subset=FILLED_TEXT_COLUMNS)


def fill_all(df: DataFrame) -> DataFrame:
    """All loader fills, keeping every column of ``df``."""
    return fill_text(fill_online_order(fill_cost(df)))


def clean_rows(df: DataFrame) -> DataFrame:
    """The ten loader columns of raw rows after the fills; one row per input row."""
    return fill_all(df.select(*LOADER_COLUMNS)).select(*LOADER_COLUMNS)


def current_sales(df: DataFrame) -> DataFrame:
    """The latest-loaded version of every sale after the fills, and when it arrived.

    Of different versions loaded at the same time the greatest is kept,
    compared column by column.
    """
    others = [name for name in LOADER_COLUMNS if name != "transaction_id"]
    latest = F.max(F.struct("loaded_at", *others)).alias("latest")
    return (
        fill_all(df)
        .groupBy("transaction_id")
        .agg(latest)
        .select("transaction_id", *[F.col(f"latest.{name}") for name in others], F.col("latest.loaded_at").alias("last_loaded_at"))
    )


def validation_problems(rows: DataFrame) -> DataFrame:
    """One row per (column, reason) that makes typed raw rows unloadable, with counts.

    A load needs every id and a finite list price; the cost may be missing
    (it becomes 0) but must not be infinite.
    """
    checks = {
        "transaction_id": F.col("transaction_id").isNull(),
        "product_id": F.col("product_id").isNull(),
        "customer_id": F.col("customer_id").isNull(),
        "list_price": F.col("list_price").isNull()
        | F.isnan("list_price")
        | (F.abs("list_price") == F.lit(float("inf"))),
        "standard_cost": F.abs("standard_cost") == F.lit(float("inf")),
    }
    counts = rows.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stacked}) as (column, bad_rows)").where("bad_rows > 0")


def check_loadable(rows: DataFrame) -> None:
    """Fail, naming the first bad column, when typed raw rows cannot be loaded.

    Runs one aggregate job over the rows and nothing else, so it is cheap to
    run before any write.
    """
    bad = validation_problems(rows).take(1)
    if bad:
        column, count = bad[0]["column"], bad[0]["bad_rows"]
        reason = "value missing or not a finite number" if column != "standard_cost" else "not a finite number"
        raise LoadValidationError(column, reason, count)
