"""What a sale's customer and product had done before it, as features for models.

A customer or product may hold a large share of all sales, so none of them is
looked at sale by sale: sales are first counted per day, and windows run over
these days only, of which even the busiest customer has no more than the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillgraph.functions.columns import MONEY_TYPE, iso_date
from tillgraph.session import new_work_folder

RECENT_DAYS = 90


def sale_history(sales: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Features of every sale from the sales dated before its own day.

    ``sales`` has one filled row per transaction_id. customer_sales counts the
    customer's earlier sales, days_since_last tells how long ago the latest of them
    was (null: none), customer_spend_90 and product_sales_90 look back ``days`` days,
    and bought_before says whether the customer had bought the product id. Sales
    without a valid date get nulls and count for no other sale.
    """
    spark = sales.sparkSession
    dated = sales.select(
        "transaction_id", "customer_id", "product_id", "standard_cost", F.unix_date(iso_date("transaction_date")).alias("day")
    )
    folder = new_work_folder(spark, "sale-history")
    dated.write.parquet(folder)
    dated = spark.read.schema(dated.schema).parquet(folder)
    known = dated.where("day is not null")

    by_customer = Window.partitionBy("customer_id").orderBy("day")
    by_product = Window.partitionBy("product_id").orderBy("day")
    customers = (
        known.groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(F.col("standard_cost").cast(MONEY_TYPE)).alias("spend"))
        .select(
            "customer_id",
            "day",
            F.coalesce(F.sum("sales").over(by_customer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("customer_sales"),
            (F.col("day") - F.lag("day").over(by_customer)).alias("days_since_last"),
            F.coalesce(F.sum("spend").over(by_customer.rangeBetween(-days, -1)).cast("double"), F.lit(0.0)).alias("customer_spend_90"),
        )
    )
    products = (
        known.groupBy("product_id", "day")
        .agg(F.count(F.lit(1)).alias("sales"))
        .select("product_id", "day", F.coalesce(F.sum("sales").over(by_product.rangeBetween(-days, -1)), F.lit(0)).alias("product_sales_90"))
    )
    first = known.groupBy("customer_id", "product_id").agg(F.min("day").alias("first_day"))
    return (
        dated.join(customers, ["customer_id", "day"], "left")
        .join(products, ["product_id", "day"], "left")
        .join(first, ["customer_id", "product_id"], "left")
        .select(
            "transaction_id",
            "customer_sales",
            "days_since_last",
            "customer_spend_90",
            "product_sales_90",
            (F.col("first_day") < F.col("day")).alias("bought_before"),
        )
    )
