"""Reports over the purchase graph.

"Spent" means ``standard_cost``: every order status counts (cancelled too) and
zero costs count as purchases. Counts are of edges, so a sale stored as one
edge per variant counts once per edge. Money is added exactly at six decimal
places and returned as double.

Every report here is one grouping over edges. Per-customer reports aggregate
first and only then check that the customer node exists, which moves the
check from every edge to one row per customer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillgraph.functions.columns import exact_sum, iso_date, month_of
from tillgraph.operators.graph import edges_with_stored_product, match_purchases, with_stored_customer
from tillgraph.schema import PRODUCT_KEY
from tillgraph.sources.tables import PurchaseGraph


# ---------------------------------------------------------------- over any edge table


def customer_spend(edges: DataFrame) -> DataFrame:
    """``Customer_ID, Total_Spent, Transaction_Count, Average_Spend`` over an edge table."""
    totals = edges.groupBy("customer_id").agg(
        exact_sum("standard_cost").alias("Total_Spent"),
        F.count(F.lit(1)).alias("Transaction_Count"),
    )
    return totals.select(
        F.col("customer_id").alias("Customer_ID"),
        "Total_Spent",
        "Transaction_Count",
        (F.col("Total_Spent") / F.col("Transaction_Count")).alias("Average_Spend"),
    )


def product_purchase_counts(edges: DataFrame) -> DataFrame:
    """``Product_ID, Purchase_Count``: edges per product id, all variants together."""
    return edges.groupBy(F.col("product_id").alias("Product_ID")).agg(F.count(F.lit(1)).alias("Purchase_Count"))


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k and one small merge."""
    return df.orderBy(*order).limit(k)


def top_product_counts(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product ids with most edges, ties broken by smaller id."""
    return top_k(product_purchase_counts(edges), [F.desc("Purchase_Count"), F.asc("Product_ID")], k)


# ---------------------------------------------------------------- over the stored graph


def _customer_spend(graph: PurchaseGraph) -> DataFrame:
    per_customer = customer_spend(edges_with_stored_product(graph))
    return with_stored_customer(per_customer, graph, "Customer_ID")


def total_spent(graph: PurchaseGraph) -> DataFrame:
    """Total standard cost per customer with at least one purchase."""
    return _customer_spend(graph).select("Customer_ID", "Total_Spent")


def purchase_frequency(graph: PurchaseGraph) -> DataFrame:
    """Number of purchase edges per customer (not distinct sales, not a rate)."""
    return _customer_spend(graph).select("Customer_ID", "Transaction_Count")


def average_spend(graph: PurchaseGraph) -> DataFrame:
    """Total, count and average spend per purchase for each customer."""
    return _customer_spend(graph)


def purchase_counts(graph: PurchaseGraph) -> DataFrame:
    """Purchase edges per product id, all variants counted together; unordered."""
    return product_purchase_counts(match_purchases(graph))


def top_products(graph: PurchaseGraph, k: int = 20) -> DataFrame:
    """The ``k`` most bought product ids, count descending then id ascending."""
    return top_k(purchase_counts(graph), [F.desc("Purchase_Count"), F.asc("Product_ID")], k)


def top_customers(graph: PurchaseGraph, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest total spend, ties broken by smaller id."""
    ranked = _customer_spend(graph).select("Customer_ID", "Total_Spent", "Transaction_Count")
    return top_k(ranked, [F.desc("Total_Spent"), F.asc("Customer_ID")], k)


def spend_by_variant(graph: PurchaseGraph) -> DataFrame:
    """Purchases, buyers, cost and list-price revenue per stored product variant."""
    return match_purchases(graph).groupBy(*PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        exact_sum("standard_cost").alias("total_cost"),
        exact_sum("list_price").alias("total_list_price"),
    )


def spend_by_status_channel(graph: PurchaseGraph) -> DataFrame:
    """Purchases and spend per (order status, online flag)."""
    return match_purchases(graph).groupBy("order_status", "online_order").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.countDistinct("transaction_id").alias("transaction_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        exact_sum("standard_cost").alias("total_spent"),
    )


def monthly_spend(graph: PurchaseGraph) -> DataFrame:
    """Purchases, active customers and spend per YYYY-MM; unknown dates form one null group."""
    return (
        match_purchases(graph)
        .groupBy(month_of("transaction_date", prefix=True).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.countDistinct("customer_id").alias("customer_count"),
            exact_sum("standard_cost").alias("total_spent"),
        )
    )


def spend_by_store_month(graph: PurchaseGraph, sale_stores: DataFrame) -> DataFrame:
    """Purchases, buyers and spend per selling store and month.

    ``sale_stores`` gives each sale's store. Sales it does not list, or lists
    without a store, form the null store, so the stores add up to all purchases.
    """
    # One row per sale, so that a repeated listing doubles no purchase.
    stores = sale_stores.groupBy("transaction_id").agg(F.max("store_id").alias("store_id"))
    return (
        match_purchases(graph)
        .join(stores, "transaction_id", "left")
        .groupBy("store_id", month_of("transaction_date", prefix=True).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.countDistinct("customer_id").alias("customer_count"),
            exact_sum("standard_cost").alias("total_spent"),
        )
    )


def customer_product_matrix(graph: PurchaseGraph) -> DataFrame:
    """Purchases, distinct sales and spend per (customer, product id)."""
    per_pair = edges_with_stored_product(graph).groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.countDistinct("transaction_id").alias("transaction_count"),
        exact_sum("standard_cost").alias("total_spent"),
    )
    return with_stored_customer(per_pair, graph)


def customer_rfm(graph: PurchaseGraph) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    ``as_of`` is the latest known purchase date of all purchases, evaluated as
    a scalar subquery so the plan stays lazy and no row goes to the driver.
    """
    edges = edges_with_stored_product(graph).withColumn("purchase_date", iso_date("transaction_date"))
    per_customer = edges.groupBy("customer_id").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.countDistinct("transaction_id").alias("frequency"),
        F.count(F.lit(1)).alias("purchase_count"),
        exact_sum("standard_cost").alias("monetary"),
    )
    per_customer = with_stored_customer(per_customer, graph)
    as_of = per_customer.agg(F.max("last_purchase")).scalar()
    return per_customer.select(
        "customer_id",
        "last_purchase",
        F.datediff(as_of, F.col("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "purchase_count",
        "monetary",
    )


def cohort_retention(graph: PurchaseGraph) -> DataFrame:
    """Active customers per first-purchase month cohort and months since that month.

    Purchases are reduced to distinct (customer, month) first, so the later
    join and groupings work on at most one row per customer and month.
    """
    months = (
        with_stored_customer(
            edges_with_stored_product(graph)
            .select("customer_id", month_of("transaction_date").alias("month"))
            .where(F.col("month").isNotNull())
            .distinct(),
            graph,
        )
        .withColumn(
            "month_index",
            F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int"),
        )
    )
    cohorts = months.groupBy("customer_id").agg(
        F.min("month_index").alias("cohort_index"), F.min("month").alias("cohort")
    )
    active = (
        months.join(cohorts, "customer_id")
        .groupBy("cohort", (F.col("month_index") - F.col("cohort_index")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = active.where("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort").select("cohort", "months_since", "cohort_size", "active_customers")


# ---------------------------------------------------------------- console output


def show_report(title: str, df: DataFrame, n: int = 20, out: Callable[[str], None] = print) -> None:
    """Print ``title`` and the first ``n`` rows of ``df`` as a text table."""
    out(f"\n{title}:")
    out(df._jdf.showString(n, 20, False))


REPORT_TITLES = {
    "total_spent": "Total spent per customer",
    "top_products": "Most bought products",
    "average_spend": "Average spend per customer",
    "purchase_frequency": "Purchase frequency per customer",
}


def purchase_reports(graph: PurchaseGraph, show: bool = True, out: Callable[[str], None] = print) -> dict[str, DataFrame]:
    """The four reports of one run: spend, purchases per product, average and frequency.

    The per-customer aggregate is defined once and shared by the three
    customer reports; it is persisted only while the reports are printed.
    """
    per_customer = _customer_spend(graph)
    reports = {
        "total_spent": per_customer.select("Customer_ID", "Total_Spent"),
        "top_products": purchase_counts(graph),
        "average_spend": per_customer,
        "purchase_frequency": per_customer.select("Customer_ID", "Transaction_Count"),
    }
    if show:
        per_customer.persist()
        try:
            for name, df in reports.items():
                show_report(REPORT_TITLES[name], df, out=out)
        finally:
            per_customer.unpersist()
    return reports


# ---------------------------------------------------------------- further reports


def spend_by_brand(graph: PurchaseGraph) -> DataFrame:
    """Purchases, buyers and spend per brand, spellings that differ only in outer spaces or case together.

    ``brand_key`` is the brand with outer spaces removed and lower-cased;
    ``brand_texts`` counts the stored spellings grouped under it.
    """
    keyed = match_purchases(graph).withColumn("brand_key", F.lower(F.trim("brand")))
    return keyed.groupBy("brand_key").agg(
        F.countDistinct("brand").alias("brand_texts"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        exact_sum("standard_cost").alias("total_spent"),
    )


def lapsed_customers(graph: PurchaseGraph, days: int = 180) -> DataFrame:
    """Customers whose latest known purchase is more than ``days`` before the latest date of all purchases."""
    rfm = customer_rfm(graph)
    return rfm.where(F.col("recency_days") > days).select(
        "customer_id", "last_purchase", "recency_days", "purchase_count", "monetary"
    )


def repeat_buyers_by_product(graph: PurchaseGraph) -> DataFrame:
    """Per product id: buyers, buyers with at least two distinct sales of it, and their share."""
    per_pair = edges_with_stored_product(graph).groupBy("customer_id", "product_id").agg(
        F.countDistinct("transaction_id").alias("sales")
    )
    per_pair = with_stored_customer(per_pair, graph)
    return per_pair.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("sales") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def basket_size_by_channel(graph: PurchaseGraph) -> DataFrame:
    """How many sales have baskets of 1, 2, ... product ids, online versus in store.

    A basket is the distinct product ids of the purchases sharing a
    transaction id and channel; ``purchase_count`` adds up their edges.
    """
    baskets = match_purchases(graph).groupBy("transaction_id", "online_order").agg(
        F.countDistinct("product_id").alias("basket_size"), F.count(F.lit(1)).alias("edges")
    )
    return baskets.groupBy("online_order", "basket_size").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("edges").alias("purchase_count")
    )


def customer_lifetime_value(graph: PurchaseGraph, horizon_days: int = 365) -> DataFrame:
    """Spend to date and a run-rate projection of the next ``horizon_days`` of spend per customer.

    The run rate is the customer's spend divided by the days from its first
    known purchase to the latest purchase date of all customers (both
    included); customers without a known purchase date get no projection.
    """
    dated = edges_with_stored_product(graph).withColumn("purchase_date", iso_date("transaction_date"))
    per_customer = dated.groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.countDistinct("transaction_id").alias("frequency"),
        exact_sum("standard_cost").alias("spend_to_date"),
    )
    per_customer = with_stored_customer(per_customer, graph)
    as_of = per_customer.agg(F.max("last_purchase")).scalar()
    observed = (F.datediff(as_of, F.col("first_purchase")) + 1).cast("int")
    return per_customer.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "frequency",
        "spend_to_date",
        observed.alias("observed_days"),
        (F.col("spend_to_date") * F.lit(horizon_days) / observed).alias("projected_spend"),
    )
