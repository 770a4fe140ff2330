"""Approximate aggregates over the raw row stream: distinct counts, quantiles, heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summaries (``percentile_approx``); both are
partial aggregates merged across partitions, so memory per group is fixed
whatever the data size. Heavy hitters use mergeable Misra-Gries summaries
(Agarwal et al., "Mergeable Summaries", PODS 2012): each partition keeps at
most ``capacity`` counters, the summaries are added up by a Spark
aggregation, and every count is low by at most N / (capacity + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillgraph.functions.columns import month_of
from tillgraph.session import ship_package

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters per partition of the heavy-hitter summary: count error at most N / 5001.
HEAVY_HITTER_CAPACITY = 5_000


def approx_customers_per_product(rows: DataFrame) -> DataFrame:
    """Estimated distinct customers per product id (the set of ids is exact)."""
    return rows.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).alias("approx_customers")
    )


def approx_customers_per_month(rows: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact rows per YYYY-MM of a valid transaction date."""
    return rows.groupBy(month_of("transaction_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).alias("approx_customers"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_cost_quantiles(rows: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of known costs per product line, with exact counts."""
    known = rows.where(F.col("standard_cost").isNotNull() & ~F.isnan("standard_cost"))
    quantiles = F.percentile_approx("standard_cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    summary = known.groupBy("product_line").agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
    return summary.select(
        "product_line", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, capacity: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    for batch in batches:
        counts = batch[column].value_counts()
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({column: counters.index.astype("int64"), "approx_rows": counters.values.astype("int64")})


def approx_top_values(rows: DataFrame, column: str, k: int = 20, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with approximate counts.

    Each partition summarises its rows in at most ``capacity`` counters; the
    summaries are summed per value by a Spark aggregation and the top ``k``
    kept. Counts are never high and are low by at most N / (capacity + 1).
    """
    ship_package(rows.sparkSession)
    schema = T.StructType([T.StructField(column, T.LongType()), T.StructField("approx_rows", T.LongType())])
    summaries = rows.select(column).where(F.col(column).isNotNull()).mapInPandas(
        lambda it: _misra_gries(it, column, capacity), schema
    )
    merged = summaries.groupBy(column).agg(F.sum("approx_rows").alias("approx_rows"))
    return merged.orderBy(F.desc("approx_rows"), F.asc(column)).limit(k)
