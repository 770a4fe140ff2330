"""Forecast of each product's demand in the next period, for restocking.

Demand is counted per period of a fixed number of days. The forecast is a
weighted average of all earlier periods in which every period counts ``memory``
times as much as the one after it: 1 averages the whole past, which suits rare and
irregular sales, small values follow the latest period. Which memory to use is
learned: each one forecasts the last periods before the forecast from those before
them, and the one with the smallest error over all products wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.functions.columns import iso_date
from tillgraph.session import new_work_folder

DAYS = 90
MEMORIES = (1.0, 0.95, 0.85, 0.7, 0.5, 0.2)
BACKTESTS = 4


def latest_date(rows: DataFrame) -> dt.date | None:
    """The latest valid transaction date."""
    return rows.agg(F.max(iso_date("transaction_date"))).first()[0]


def demand_forecast(rows: DataFrame, start: dt.date, days: int = DAYS) -> DataFrame:
    """(product_id, expected_sales) of the ``days`` days from ``start`` on, from the rows dated before it.

    A product's demand is its number of distinct transaction ids; rows without a
    valid date are left out. Every product with an earlier sale has a row.
    """
    spark = rows.sparkSession
    past = rows.select("product_id", "transaction_id", iso_date("transaction_date").alias("day")).where(F.col("day") < F.lit(start))
    # Period 1 ends the day before the start; the oldest, incomplete one is not averaged.
    age = F.floor((F.datediff(F.lit(start), "day") - 1) / days).cast("int") + 1
    sold = past.groupBy("product_id", age.alias("age")).agg(F.count_distinct("transaction_id").alias("sold"))
    first = past.agg(F.min("day")).first()[0]
    periods = max(1, (start - first).days // days) if first else 1
    tries = [
        F.struct(F.lit(memory).alias("memory"), F.lit(target).alias("target"), F.lit(sum(memory**i for i in range(periods - target))).alias("weights"))
        for memory in MEMORIES
        for target in range(min(BACKTESTS, periods - 1) + 1)
    ]
    weight = F.when(F.col("age") <= periods, F.pow("memory", F.col("age") - F.col("target") - 1)).otherwise(0)
    tried = (
        sold.select("*", F.inline(F.array(*tries)))
        .where("age >= target")
        .groupBy("product_id", "memory", "target")
        .agg(
            (F.sum(F.when(F.col("age") > F.col("target"), F.col("sold") * weight).otherwise(0)) / F.first("weights")).alias("expected"),
            F.sum(F.when(F.col("age") == F.col("target"), F.col("sold")).otherwise(0)).alias("sold"),
        )
    )
    folder = new_work_folder(spark, "forecast")
    tried.write.parquet(folder)
    tried = spark.read.schema(tried.schema).parquet(folder)
    errors = tried.where("target > 0").groupBy("memory").agg(F.sum(F.abs(F.col("expected") - F.col("sold"))).alias("error"))
    best = errors.orderBy("error", F.desc("memory")).first()
    memory = best["memory"] if best else MEMORIES[0]
    return tried.where((F.col("target") == 0) & (F.col("memory") == memory)).select("product_id", F.col("expected").alias("expected_sales"))
