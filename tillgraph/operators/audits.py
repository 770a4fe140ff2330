"""Data-quality audits of raw transaction rows against the graph they feed."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillgraph.functions.columns import cost_or_zero, exact_sum, iso_date, utc_date
from tillgraph.operators.clean import clean_rows, fill_all
from tillgraph.operators.graph import product_nodes
from tillgraph.schema import LOADER_COLUMNS, PRODUCT_KEY, PURCHASE_ROW_COLUMNS, SALE_COLUMNS
from tillgraph.session import ship_package

LATE_AFTER_DAYS = 7


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Rows identical in every column (nulls equal, NaN equal), with their number of copies.

    Most rows have no copy, so counting before the shuffle would only fill memory.
    """
    return rows.repartition("transaction_id").groupBy(*PURCHASE_ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def transaction_id_conflicts(rows: DataFrame) -> DataFrame:
    """Transaction ids with several distinct filled rows, their statuses and differing columns.

    After the fills every compared column is non-null, so a column takes more
    than one value exactly when its minimum differs from its maximum; that
    avoids one distinct aggregate per column.
    """
    compared = [c for c in LOADER_COLUMNS if c != "transaction_id"]
    versions = clean_rows(rows).distinct()
    per_id = versions.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_set("order_status")).alias("statuses"),
        *[(F.min(c) != F.max(c)).alias(f"_differs_{c}") for c in compared],
    )
    names = F.array(*[F.when(F.col(f"_differs_{c}"), F.lit(c)) for c in sorted(compared)])
    return per_id.where("versions > 1").select(
        "transaction_id",
        "versions",
        "statuses",
        F.filter(names, lambda x: x.isNotNull()).alias("differs_in"),
    )


def redelivered_sales(rows: DataFrame) -> DataFrame:
    """Distinct filled sales seen in at least two landing files, with first and last arrival."""
    filled = fill_all(rows.select(*LOADER_COLUMNS, "source_file", "loaded_at"))
    return (
        filled.groupBy(*LOADER_COLUMNS)
        .agg(
            F.countDistinct("source_file").alias("file_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where("file_count > 1")
    )


def with_delay_days(rows: DataFrame) -> DataFrame:
    """Adds ``delay_days``: days from the transaction date to the UTC arrival date."""
    return rows.withColumn(
        "delay_days", F.datediff(utc_date("loaded_at"), iso_date("transaction_date")).cast("int")
    )


def late_rows(rows: DataFrame, group: str | None = "source_file") -> DataFrame:
    """Rows, rows more than a week late and the largest delay, per landing file."""
    delayed = with_delay_days(rows)
    return delayed.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_days") > LATE_AFTER_DAYS).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"),
    )


@F.pandas_udf(T.StringType())
def fold_brand(brand: pd.Series) -> pd.Series:
    """Brand texts without outer white space and differences of case."""
    return brand.str.strip().str.casefold()


def brand_text_conflicts(rows: DataFrame) -> DataFrame:
    """Variants whose brand texts differ only in case or outer white space.

    Rows are first reduced to one row per distinct raw text with its count, so
    the Unicode case folding (which Spark has no built-in for) runs on the
    distinct texts only.
    """
    ship_package(rows.sparkSession)
    texts = (
        rows.where(F.col("brand").isNotNull())
        .groupBy("product_id", "product_line", "brand")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("norm_brand", fold_brand("brand"))
    )
    return (
        texts.groupBy("product_id", "product_line", "norm_brand")
        .agg(F.sort_array(F.collect_list("brand")).alias("brands"), F.sum("rows").alias("rows"))
        .where(F.size("brands") > 1)
        .select("product_id", "product_line", "norm_brand", "brands", "rows")
    )


def variant_fanout(rows: DataFrame) -> DataFrame:
    """Per product id: variants, raw rows, default fan-out edges and one-variant edges.

    Default edges are the product's distinct sales times its variant count,
    computed without materialising the fan-out.
    """
    clean = clean_rows(rows)
    variants = product_nodes(clean).groupBy("product_id").agg(F.count(F.lit(1)).alias("variant_count"))
    raw = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    sales = clean.select(*SALE_COLUMNS).distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"))
    variant_edges = clean.distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("variant_edges"))
    joined = variants.join(raw, "product_id").join(sales, "product_id").join(variant_edges, "product_id")
    return joined.select(
        "product_id",
        "variant_count",
        "raw_rows",
        (F.col("sales") * F.col("variant_count")).alias("default_edges"),
        "variant_edges",
    )


def new_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Variants of the rows not yet stored, whether their id is known, rows and first arrival."""
    incoming = (
        rows.select(*PRODUCT_KEY, "loaded_at")
        .fillna("nan", subset=["brand", "product_line"])
        .groupBy(*PRODUCT_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at"))
    )
    absent = incoming.join(products.select(*PRODUCT_KEY), PRODUCT_KEY, "left_anti")
    known_ids = products.select("product_id").distinct().withColumn("known_id", F.lit(True))
    return absent.join(known_ids, "product_id", "left").select(
        *PRODUCT_KEY, F.coalesce("known_id", F.lit(False)).alias("known_id"), "rows", "first_loaded_at"
    )


def new_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers of the rows not yet stored, with rows, first arrival and total cost.

    Rows are aggregated per customer before the anti-join, so the join sees
    one row per customer.
    """
    per_customer = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        exact_sum(cost_or_zero("standard_cost")).alias("total_cost"),
    )
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")
