"""Report jobs over the stored purchase graph of a data folder.

Each job takes a session and the folder holding ``customer_nodes``,
``product_nodes`` and ``bought_edges`` and returns a lazy DataFrame. The SQL
constants state the same results in plain SQL over those three tables; the
tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgraph.operators import graph as graph_ops
from tillgraph.operators import reports
from tillgraph.sources.tables import PurchaseGraph, read_stored_graph, read_table

# Purchases: stored edges whose customer and full product key are stored nodes.
PURCHASES_SQL = """
SELECT e.* FROM bought_edges e
WHERE EXISTS (SELECT 1 FROM customer_nodes c WHERE c.customer_id = e.customer_id)
  AND EXISTS (SELECT 1 FROM product_nodes p
              WHERE p.product_id = e.product_id AND p.brand = e.brand AND p.product_line = e.product_line)
"""

_WITH_PURCHASES = f"WITH purchases AS ({PURCHASES_SQL})\n"

MATCH_PURCHASES_SQL = _WITH_PURCHASES + "SELECT * FROM purchases"

PURCHASES_PROJECTION_SQL = _WITH_PURCHASES + """
SELECT customer_id AS Customer_ID, product_id AS Product_ID, standard_cost AS Standard_Cost FROM purchases
"""

TOTAL_SPENT_SQL = _WITH_PURCHASES + """
SELECT customer_id AS Customer_ID,
       CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS Total_Spent
FROM purchases GROUP BY customer_id
"""

PURCHASE_FREQUENCY_SQL = _WITH_PURCHASES + """
SELECT customer_id AS Customer_ID, COUNT(*) AS Transaction_Count FROM purchases GROUP BY customer_id
"""

AVERAGE_SPEND_SQL = _WITH_PURCHASES + """
SELECT Customer_ID, Total_Spent, Transaction_Count, Total_Spent / Transaction_Count AS Average_Spend
FROM (SELECT customer_id AS Customer_ID,
             CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS Total_Spent,
             COUNT(*) AS Transaction_Count
      FROM purchases GROUP BY customer_id) t
"""

PURCHASE_COUNTS_SQL = _WITH_PURCHASES + """
SELECT product_id AS Product_ID, COUNT(*) AS Purchase_Count FROM purchases GROUP BY product_id
"""

TOP_PRODUCTS_SQL = PURCHASE_COUNTS_SQL + " ORDER BY Purchase_Count DESC, Product_ID ASC LIMIT 20"

TOP_CUSTOMERS_SQL = _WITH_PURCHASES + """
SELECT customer_id AS Customer_ID,
       CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS Total_Spent,
       COUNT(*) AS Transaction_Count
FROM purchases GROUP BY customer_id
ORDER BY Total_Spent DESC, Customer_ID ASC LIMIT 20
"""

SPEND_BY_VARIANT_SQL = _WITH_PURCHASES + """
SELECT product_id, brand, product_line, COUNT(*) AS purchase_count,
       COUNT(DISTINCT customer_id) AS customer_count,
       CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS total_cost,
       CAST(SUM(CAST(list_price AS DECIMAL(18,6))) AS DOUBLE) AS total_list_price
FROM purchases GROUP BY product_id, brand, product_line
"""

SPEND_BY_STATUS_CHANNEL_SQL = _WITH_PURCHASES + """
SELECT order_status, online_order, COUNT(*) AS purchase_count,
       COUNT(DISTINCT transaction_id) AS transaction_count,
       COUNT(DISTINCT customer_id) AS customer_count,
       CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS total_spent
FROM purchases GROUP BY order_status, online_order
"""

SPEND_BY_STORE_MONTH_SQL = _WITH_PURCHASES + """
SELECT store_id,
       CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN substr(transaction_date, 1, 7) END AS month,
       COUNT(*) AS purchase_count,
       COUNT(DISTINCT customer_id) AS customer_count,
       CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS total_spent
FROM purchases LEFT JOIN (SELECT transaction_id, MAX(store_id) AS store_id FROM sale_stores GROUP BY 1) s
     USING (transaction_id)
GROUP BY 1, 2
"""

MONTHLY_SPEND_SQL = _WITH_PURCHASES + """
SELECT CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN substr(transaction_date, 1, 7) END AS month,
       COUNT(*) AS purchase_count,
       COUNT(DISTINCT customer_id) AS customer_count,
       CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS total_spent
FROM purchases GROUP BY 1
"""

CUSTOMER_PRODUCT_MATRIX_SQL = _WITH_PURCHASES + """
SELECT customer_id, product_id, COUNT(*) AS purchase_count,
       COUNT(DISTINCT transaction_id) AS transaction_count,
       CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS total_spent
FROM purchases GROUP BY customer_id, product_id
"""

_VALID_DATE = """CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END"""

CUSTOMER_RFM_SQL = _WITH_PURCHASES + f"""
, per_customer AS (
  SELECT customer_id, MAX({_VALID_DATE}) AS last_purchase,
         COUNT(DISTINCT transaction_id) AS frequency, COUNT(*) AS purchase_count,
         CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS monetary
  FROM purchases GROUP BY customer_id)
SELECT customer_id, last_purchase,
       CAST(date_diff('day', last_purchase, (SELECT MAX(last_purchase) FROM per_customer)) AS INTEGER) AS recency_days,
       frequency, purchase_count, monetary
FROM per_customer
"""

COHORT_RETENTION_SQL = _WITH_PURCHASES + f"""
, months AS (
  SELECT DISTINCT customer_id, strftime({_VALID_DATE}, '%Y-%m') AS month
  FROM purchases WHERE {_VALID_DATE} IS NOT NULL),
cohorts AS (SELECT customer_id, MIN(month) AS cohort FROM months GROUP BY customer_id),
active AS (
  SELECT c.cohort,
         CAST((CAST(substr(m.month, 1, 4) AS INTEGER) * 12 + CAST(substr(m.month, 6, 2) AS INTEGER))
            - (CAST(substr(c.cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort, 6, 2) AS INTEGER)) AS INTEGER)
           AS months_since,
         COUNT(*) AS active_customers
  FROM months m JOIN cohorts c USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort, a.months_since, s.cohort_size, a.active_customers
FROM active a JOIN (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort) s USING (cohort)
"""

DANGLING_EDGES_SQL = """
SELECT e.*, CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'both'
                 WHEN c.customer_id IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM bought_edges e
LEFT JOIN (SELECT DISTINCT customer_id FROM customer_nodes) c ON c.customer_id = e.customer_id
LEFT JOIN (SELECT DISTINCT product_id, brand, product_line FROM product_nodes) p
  ON p.product_id = e.product_id AND p.brand = e.brand AND p.product_line = e.product_line
WHERE c.customer_id IS NULL OR p.product_id IS NULL
"""

SPEND_BY_BRAND_SQL = _WITH_PURCHASES + """
SELECT lower(trim(brand)) AS brand_key, COUNT(DISTINCT brand) AS brand_texts, COUNT(*) AS purchase_count,
       COUNT(DISTINCT customer_id) AS customer_count,
       CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS total_spent
FROM purchases GROUP BY 1
"""

LAPSED_CUSTOMERS_SQL = f"""
SELECT customer_id, last_purchase, recency_days, purchase_count, monetary
FROM ({CUSTOMER_RFM_SQL}) r WHERE recency_days > 180
"""

REPEAT_BUYERS_BY_PRODUCT_SQL = _WITH_PURCHASES + """
, per_pair AS (SELECT customer_id, product_id, COUNT(DISTINCT transaction_id) AS sales
               FROM purchases GROUP BY 1, 2)
SELECT product_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE sales >= 2) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE sales >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM per_pair GROUP BY product_id
"""
BASKET_SIZE_BY_CHANNEL_SQL = _WITH_PURCHASES + """
, baskets AS (SELECT transaction_id, online_order, COUNT(DISTINCT product_id) AS basket_size, COUNT(*) AS edges
              FROM purchases GROUP BY 1, 2)
SELECT online_order, basket_size, COUNT(*) AS sales, SUM(edges) AS purchase_count FROM baskets GROUP BY 1, 2
"""
CUSTOMER_LIFETIME_VALUE_SQL = _WITH_PURCHASES + f"""
, per_customer AS (
  SELECT customer_id, MIN({_VALID_DATE}) AS first_purchase, MAX({_VALID_DATE}) AS last_purchase,
         COUNT(DISTINCT transaction_id) AS frequency,
         CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS spend_to_date
  FROM purchases GROUP BY customer_id),
spans AS (
  SELECT *, CAST(date_diff('day', first_purchase, (SELECT MAX(last_purchase) FROM per_customer)) + 1 AS INTEGER)
              AS observed_days
  FROM per_customer)
SELECT customer_id, first_purchase, last_purchase, frequency, spend_to_date, observed_days,
       spend_to_date * 365 / observed_days AS projected_spend
FROM spans
"""

# An ad hoc question over the graph tables: purchases, buyers and spend per
# product line for one order status, given as a named parameter.
LINE_SPEND_BY_STATUS_QUERY = """
SELECT e.product_line, COUNT(*) AS purchases, COUNT(DISTINCT e.customer_id) AS customers,
       CAST(SUM(CAST(e.standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS spent
FROM bought_edges e
WHERE e.order_status = :status
  AND EXISTS (SELECT 1 FROM customer_nodes c WHERE c.customer_id = e.customer_id)
  AND EXISTS (SELECT 1 FROM product_nodes p
              WHERE p.product_id = e.product_id AND p.brand = e.brand AND p.product_line = e.product_line)
GROUP BY e.product_line
"""

GRAPH_SQL_QUERY_SQL = LINE_SPEND_BY_STATUS_QUERY.replace(":status", "'Approved'")


def query_graph(graph: PurchaseGraph, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text over the graph, whose tables are visible as ``customer_nodes``,
    ``product_nodes`` and ``bought_edges``; ``args`` binds ``:name`` parameters.

    The names are session-scoped temporary views, replaced on every call.
    """
    spark = graph.bought.sparkSession
    graph.customers.createOrReplaceTempView("customer_nodes")
    graph.products.createOrReplaceTempView("product_nodes")
    graph.bought.createOrReplaceTempView("bought_edges")
    return spark.sql(sql, args or None)


def graph_sql_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, buyers and spend per product line of approved sales, as caller SQL with a parameter."""
    return query_graph(read_stored_graph(spark, base_dir), LINE_SPEND_BY_STATUS_QUERY, {"status": "Approved"})


def match_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored Customer-BOUGHT-Product path, all edge columns."""
    return graph_ops.match_purchases(read_stored_graph(spark, base_dir))


def purchases_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase path as customer id, product id and standard cost."""
    return graph_ops.purchases(read_stored_graph(spark, base_dir))


def dangling_edges_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored edges whose customer or product node is missing; empty when consistent."""
    return graph_ops.dangling_edges(read_stored_graph(spark, base_dir))


def total_spent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total standard cost per customer over the stored graph's purchases."""
    return reports.total_spent(read_stored_graph(spark, base_dir))


def purchase_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase edges per customer."""
    return reports.purchase_frequency(read_stored_graph(spark, base_dir))


def average_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, count and average spend per customer."""
    return reports.average_spend(read_stored_graph(spark, base_dir))


def purchase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase edges per product id."""
    return reports.purchase_counts(read_stored_graph(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most bought product ids."""
    return reports.top_products(read_stored_graph(spark, base_dir), k=20)


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty customers with the highest total spend."""
    return reports.top_customers(read_stored_graph(spark, base_dir), k=20)


def spend_by_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, buyers, cost and list-price revenue per stored variant."""
    return reports.spend_by_variant(read_stored_graph(spark, base_dir))


def spend_by_status_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and spend per order status and channel."""
    return reports.spend_by_status_channel(read_stored_graph(spark, base_dir))


def monthly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, active customers and spend per calendar month."""
    return reports.monthly_spend(read_stored_graph(spark, base_dir))


def spend_by_store_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, buyers and spend per selling store and month; reads ``sale_stores`` too."""
    return reports.spend_by_store_month(read_stored_graph(spark, base_dir), read_table(spark, base_dir, "sale_stores"))


def customer_product_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and spend per customer and product id."""
    return reports.customer_product_matrix(read_stored_graph(spark, base_dir))


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return reports.customer_rfm(read_stored_graph(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention by first-purchase cohort."""
    return reports.cohort_retention(read_stored_graph(spark, base_dir))


def purchase_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Print the four purchase reports and return the per-customer average report."""
    return reports.purchase_reports(read_stored_graph(spark, base_dir))["average_spend"]


def spend_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, buyers and spend per brand, spelling variants together."""
    return reports.spend_by_brand(read_stored_graph(spark, base_dir))


def lapsed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with no known purchase in the 180 days before the latest purchase date."""
    return reports.lapsed_customers(read_stored_graph(spark, base_dir), days=180)


def repeat_buyers_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers and repeat buyers per product id."""
    return reports.repeat_buyers_by_product(read_stored_graph(spark, base_dir))


def basket_size_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per basket size (distinct product ids per sale), online versus in store."""
    return reports.basket_size_by_channel(read_stored_graph(spark, base_dir))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend to date and a one-year run-rate projection per customer."""
    return reports.customer_lifetime_value(read_stored_graph(spark, base_dir), horizon_days=365)


def report_console_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Print the total-spend report under its title and return the printed table."""
    table = reports.total_spent(read_stored_graph(spark, base_dir))
    reports.show_report(reports.REPORT_TITLES["total_spent"], table, n=20)
    return table
