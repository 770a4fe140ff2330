"""Each customer's chance to buy again in the next period, for retention offers.

A logistic regression learns from the past: at several earlier dates, what a
customer had done until then is set against whether it bought in the period that
followed. The same description at the date of the forecast gives its chance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.functions.columns import iso_date
from tillgraph.session import new_work_folder

DAYS = 90
# Earlier periods to learn from.
LESSONS = 4
FEATURES = ["usual", "recently", "frequency", "recency", "recent", "age"]


def _customers_at(visits: DataFrame, start: dt.date, days: int, lessons: int) -> DataFrame:
    """Every customer's past, and whether it bought, at ``start`` (lesson 0) and at earlier period starts."""
    starts = F.array(*[F.struct(F.lit(i).alias("lesson"), F.lit(start - dt.timedelta(days * i)).alias("start")) for i in range(lessons + 1)])
    ago = F.datediff("start", "day")
    past = F.when(ago > 0, ago)
    customers = (
        visits.select("*", F.inline(starts))
        .where(ago > -days)
        .groupBy("customer_id", "lesson")
        .agg(
            F.count(past).alias("visits"),
            F.min(past).alias("last"),
            F.max(past).alias("first"),
            F.count_if(past <= days).alias("recent"),
            F.count_if(past <= 4 * days).alias("year"),
            F.max(F.when(ago <= 0, 1.0).otherwise(0.0)).alias("label"),
        )
        .where("visits > 0")
    )
    # The chance of at least one visit if the customer goes on at its usual or its latest rate.
    usual = 1 - F.exp(-F.col("visits") * days / (F.col("first") + days))
    recently = 1 - F.exp(-(F.col("year") + F.lit(0.1)) * days / (F.least("first", F.lit(4 * days)) + days))
    return customers.select(
        "customer_id",
        "lesson",
        "label",
        usual.alias("usual"),
        recently.alias("recently"),
        F.log1p("visits").alias("frequency"),
        F.log1p("last").alias("recency"),
        F.log1p("recent").alias("recent"),
        F.log1p("first").alias("age"),
    )


def repurchase_chances(rows: DataFrame, start: dt.date, days: int = DAYS, lessons: int = LESSONS) -> DataFrame:
    """(customer_id, buy_probability) of a purchase in the ``days`` days from ``start`` on.

    Only rows dated before ``start`` are used, and every customer with such a row has
    a result. Where the past is too short to learn from, a customer's usual rate decides.
    """
    spark = rows.sparkSession
    day = iso_date("transaction_date").alias("day")
    # Shuffled first: a distinct on the scan's side would hold most customers' days in every task.
    visits = rows.select("customer_id", day).where(F.col("day") < F.lit(start)).repartition("customer_id", "day").distinct()
    customers = _customers_at(visits, start, days, lessons)
    folder = new_work_folder(spark, "repurchase")
    customers.write.parquet(folder)
    customers = spark.read.schema(customers.schema).parquet(folder)
    now, before = customers.where("lesson = 0"), customers.where("lesson > 0")
    if before.select("label").distinct().count() < 2:
        return now.select("customer_id", F.col("usual").alias("buy_probability"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001),
        ]
    ).fit(before)
    chance = vector_to_array("probability")[1]
    return model.transform(now).select("customer_id", chance.alias("buy_probability"))
