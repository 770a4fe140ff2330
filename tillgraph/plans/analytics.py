"""Analytics jobs: sketches over the raw rows, network figures and learned models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgraph.operators import forecast, history, learning, network, paths, retention, sketches
from tillgraph.operators.clean import current_sales
from tillgraph.plans.graph_reports import PURCHASES_SQL
from tillgraph.plans.raw_rows import CURRENT_SALES_SQL
from tillgraph.sources.tables import read_purchase_rows, read_stored_graph

_BUYERS = f"WITH buyers AS (SELECT DISTINCT customer_id, product_id FROM ({PURCHASES_SQL}) p)\n"

CO_PURCHASE_PAIRS_SQL = _BUYERS + """
, counts AS (SELECT product_id, COUNT(*) AS n FROM buyers GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS customers,
       MIN(ca.n) AS customers_a, MIN(cb.n) AS customers_b
FROM buyers x JOIN buyers y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
JOIN counts ca ON ca.product_id = x.product_id JOIN counts cb ON cb.product_id = y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

PRODUCT_JACCARD_NEIGHBOURS_SQL = _BUYERS + """
, counts AS (SELECT product_id, COUNT(*) AS n FROM buyers GROUP BY product_id),
common AS (
  SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS both_
  FROM buyers x JOIN buyers y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
  GROUP BY 1, 2),
scored AS (
  SELECT a, b, CAST(both_ AS DOUBLE) / (ca.n + cb.n - both_) AS jaccard
  FROM common JOIN counts ca ON ca.product_id = a JOIN counts cb ON cb.product_id = b),
ranked AS (SELECT a, b, jaccard, ROW_NUMBER() OVER (PARTITION BY a ORDER BY jaccard DESC, b ASC) AS rank FROM scored)
SELECT a AS product_id, b AS neighbour_id, CAST(rank AS INTEGER) AS rank, jaccard FROM ranked WHERE rank <= 10
"""


SALE_HISTORY_FEATURES_SQL = f"""
WITH sales AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN TRY_CAST(transaction_date AS DATE) END AS day
  FROM ({CURRENT_SALES_SQL}) c)
SELECT s.transaction_id,
       CASE WHEN s.day IS NOT NULL THEN (SELECT COUNT(*) FROM sales e
         WHERE e.customer_id = s.customer_id AND e.day < s.day) END AS customer_sales,
       CAST(s.day - (SELECT MAX(e.day) FROM sales e
         WHERE e.customer_id = s.customer_id AND e.day < s.day) AS INTEGER) AS days_since_last,
       CASE WHEN s.day IS NOT NULL THEN COALESCE((SELECT CAST(SUM(CAST(e.standard_cost AS DECIMAL(18,6))) AS DOUBLE) FROM sales e
         WHERE e.customer_id = s.customer_id AND e.day < s.day AND e.day >= s.day - 90), 0) END AS customer_spend_90,
       CASE WHEN s.day IS NOT NULL THEN (SELECT COUNT(*) FROM sales e
         WHERE e.product_id = s.product_id AND e.day < s.day AND e.day >= s.day - 90) END AS product_sales_90,
       CASE WHEN s.day IS NOT NULL THEN EXISTS (SELECT 1 FROM sales e
         WHERE e.customer_id = s.customer_id AND e.product_id = s.product_id AND e.day < s.day) END AS bought_before
FROM sales s
"""


def approx_distinct_customers_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per product id over all raw rows."""
    return sketches.approx_customers_per_product(read_purchase_rows(spark, base_dir))


def approx_distinct_customers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active customers per month of the transaction date."""
    return sketches.approx_customers_per_month(read_purchase_rows(spark, base_dir))


def approx_cost_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate cost median, 90th and 99th percentile per product line."""
    return sketches.approx_cost_quantiles(read_purchase_rows(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent product ids of the raw rows with approximate counts."""
    top = sketches.approx_top_values(read_purchase_rows(spark, base_dir), "product_id", k=20)
    return top.select("product_id", "approx_rows")


def co_purchase_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product id pairs bought by at least two common customers."""
    return network.co_purchase_pairs(read_stored_graph(spark, base_dir), min_customers=2)


def product_jaccard_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most similar product ids of every product id by buyer-set overlap."""
    return network.jaccard_neighbours(read_stored_graph(spark, base_dir), k=10)


def customer_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected customer communities through shared product ids."""
    return network.customer_components(read_stored_graph(spark, base_dir))


def product_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of customers and product ids in the purchase graph."""
    return network.pagerank(read_stored_graph(spark, base_dir))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer segments from recency, frequency and spend."""
    return learning.customer_segments(read_stored_graph(spark, base_dir))


def cancellation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancel probability of every held-out sale."""
    return learning.cancellation_scores(read_purchase_rows(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten not-yet-bought product ids per customer, learned from the purchase graph."""
    return learning.recommend_products(read_stored_graph(spark, base_dir), read_purchase_rows(spark, base_dir))


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected sales of every product id in the last 90 days of the raw rows, from the rows before them."""
    rows = read_purchase_rows(spark, base_dir)
    last = forecast.latest_date(rows) or dt.date.min + dt.timedelta(forecast.DAYS)
    return forecast.demand_forecast(rows, last - dt.timedelta(forecast.DAYS - 1))


def purchase_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest paths of up to six purchases from the first customer, without the counter-sale account."""
    links = paths.purchase_links(read_stored_graph(spark, base_dir), leave_out=[1])
    return paths.purchase_paths(links, links.agg(F.min("customer_id")).first()[0], max_steps=6)


def sale_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each sale's customer and product had done on earlier days, as features for models."""
    return history.sale_history(current_sales(read_purchase_rows(spark, base_dir)))


def repurchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's chance to buy in the last 90 days of the raw rows, learned from the rows before them."""
    rows = read_purchase_rows(spark, base_dir)
    last = forecast.latest_date(rows) or dt.date.min + dt.timedelta((retention.LESSONS + 1) * retention.DAYS)
    return retention.repurchase_chances(rows, last - dt.timedelta(retention.DAYS - 1))
