"""Jobs over the raw transaction rows of a data folder.

They clean rows, build graph tables from them, report through a graph built
from them, and audit them against the stored graph. The SQL constants state
each result in plain SQL over ``purchase_rows`` and the stored graph tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgraph.operators import audits, reports
from tillgraph.operators import clean as clean_ops
from tillgraph.operators import graph as graph_ops
from tillgraph.sources.tables import read_purchase_rows, read_stored_graph

# The loader's fills over purchase_rows, all fourteen columns kept.
FILLED_ROWS_SQL = """
SELECT * REPLACE (
  COALESCE(transaction_date, 'nan') AS transaction_date,
  COALESCE(online_order, FALSE) AS online_order,
  COALESCE(order_status, 'nan') AS order_status,
  COALESCE(brand, 'nan') AS brand,
  COALESCE(product_line, 'nan') AS product_line,
  CASE WHEN standard_cost IS NULL OR isnan(standard_cost) THEN 0.0 ELSE standard_cost END AS standard_cost)
FROM purchase_rows
"""

CLEAN_ROWS_SQL = f"""
SELECT transaction_id, product_id, customer_id, transaction_date, online_order, order_status,
       brand, product_line, list_price, standard_cost
FROM ({FILLED_ROWS_SQL}) f
"""

CURRENT_SALES_SQL = f"""
SELECT transaction_id, product_id, customer_id, transaction_date, online_order, order_status,
       brand, product_line, list_price, standard_cost, loaded_at AS last_loaded_at
FROM ({FILLED_ROWS_SQL}) f
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC NULLS LAST,
  product_id DESC NULLS LAST, customer_id DESC NULLS LAST, transaction_date DESC, online_order DESC,
  order_status DESC, brand DESC, product_line DESC, list_price DESC NULLS LAST, standard_cost DESC) = 1
"""

FILL_COST_SQL = """
SELECT * REPLACE (CASE WHEN standard_cost IS NULL OR isnan(standard_cost) THEN 0.0 ELSE standard_cost END
                  AS standard_cost)
FROM purchase_rows
"""

FILL_ONLINE_ORDER_SQL = "SELECT * REPLACE (COALESCE(online_order, FALSE) AS online_order) FROM purchase_rows"

FILL_TEXT_SQL = """
SELECT * REPLACE (
  COALESCE(transaction_date, 'nan') AS transaction_date,
  COALESCE(order_status, 'nan') AS order_status,
  COALESCE(brand, 'nan') AS brand,
  COALESCE(product_line, 'nan') AS product_line)
FROM purchase_rows
"""

BUILD_CUSTOMER_NODES_SQL = "SELECT DISTINCT customer_id FROM purchase_rows"

BUILD_PRODUCT_NODES_SQL = """
SELECT DISTINCT product_id, COALESCE(brand, 'nan') AS brand, COALESCE(product_line, 'nan') AS product_line
FROM purchase_rows
"""

_CLEAN_CTE = f"WITH clean AS ({CLEAN_ROWS_SQL}),\nvariants AS (SELECT DISTINCT product_id, brand, product_line FROM clean)\n"

BUILD_BOUGHT_EDGES_SQL = _CLEAN_CTE + """
SELECT DISTINCT t.customer_id, v.product_id, v.brand, v.product_line, t.transaction_id, t.transaction_date,
       t.online_order, t.order_status, t.list_price, t.standard_cost
FROM clean t JOIN variants v ON t.product_id = v.product_id
"""

BUILD_BOUGHT_EDGES_VARIANT_SQL = _CLEAN_CTE + """
SELECT DISTINCT customer_id, product_id, brand, product_line, transaction_id, transaction_date,
       online_order, order_status, list_price, standard_cost
FROM clean
"""

MATCH_CUSTOMERS_SQL = f"""
SELECT * FROM ({CLEAN_ROWS_SQL}) t
WHERE EXISTS (SELECT 1 FROM customer_nodes c WHERE c.customer_id = t.customer_id)
"""

MATCH_PRODUCTS_SQL = f"""
SELECT t.transaction_id, t.product_id, t.customer_id, t.transaction_date, t.online_order, t.order_status,
       p.brand, p.product_line, t.list_price, t.standard_cost
FROM ({CLEAN_ROWS_SQL}) t JOIN product_nodes p ON p.product_id = t.product_id
"""

RAW_TOTAL_SPENT_SQL = f"""
SELECT customer_id AS Customer_ID, CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS Total_Spent
FROM ({BUILD_BOUGHT_EDGES_SQL}) e GROUP BY customer_id
"""

RAW_AVERAGE_SPEND_VARIANT_SQL = f"""
SELECT Customer_ID, Total_Spent, Transaction_Count, Total_Spent / Transaction_Count AS Average_Spend
FROM (SELECT customer_id AS Customer_ID,
             CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS Total_Spent,
             COUNT(*) AS Transaction_Count
      FROM ({BUILD_BOUGHT_EDGES_VARIANT_SQL}) e GROUP BY customer_id) t
"""

RAW_TOP_PRODUCTS_SQL = f"""
SELECT product_id AS Product_ID, COUNT(*) AS Purchase_Count
FROM ({BUILD_BOUGHT_EDGES_SQL}) e GROUP BY product_id
ORDER BY Purchase_Count DESC, Product_ID ASC LIMIT 20
"""

VARIANT_FANOUT_AUDIT_SQL = _CLEAN_CTE + f"""
SELECT r.product_id, v.variant_count, r.raw_rows, d.default_edges, e.variant_edges
FROM (SELECT product_id, COUNT(*) AS raw_rows FROM purchase_rows GROUP BY product_id) r
JOIN (SELECT product_id, COUNT(*) AS variant_count FROM variants GROUP BY product_id) v USING (product_id)
JOIN (SELECT product_id, COUNT(*) AS default_edges FROM ({BUILD_BOUGHT_EDGES_SQL}) x GROUP BY product_id) d
  USING (product_id)
JOIN (SELECT product_id, COUNT(*) AS variant_edges FROM (SELECT DISTINCT * FROM clean) y GROUP BY product_id) e
  USING (product_id)
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT transaction_id, product_id, customer_id, transaction_date, online_order, order_status, brand,
       product_line, product_class, product_size, list_price, standard_cost, source_file, loaded_at,
       COUNT(*) AS copies
FROM purchase_rows GROUP BY ALL HAVING COUNT(*) > 1
"""

TRANSACTION_ID_CONFLICTS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({CLEAN_ROWS_SQL}) c)
SELECT transaction_id, COUNT(*) AS versions,
       list_sort(list_distinct(list(order_status))) AS statuses,
       list_filter([
         CASE WHEN COUNT(DISTINCT brand) > 1 THEN 'brand' END,
         CASE WHEN COUNT(DISTINCT customer_id) > 1 THEN 'customer_id' END,
         CASE WHEN COUNT(DISTINCT list_price) > 1 THEN 'list_price' END,
         CASE WHEN COUNT(DISTINCT online_order) > 1 THEN 'online_order' END,
         CASE WHEN COUNT(DISTINCT order_status) > 1 THEN 'order_status' END,
         CASE WHEN COUNT(DISTINCT product_id) > 1 THEN 'product_id' END,
         CASE WHEN COUNT(DISTINCT product_line) > 1 THEN 'product_line' END,
         CASE WHEN COUNT(DISTINCT standard_cost) > 1 THEN 'standard_cost' END,
         CASE WHEN COUNT(DISTINCT transaction_date) > 1 THEN 'transaction_date' END], lambda x: x IS NOT NULL)
         AS differs_in
FROM v GROUP BY transaction_id HAVING COUNT(*) > 1
"""

REDELIVERED_SALES_SQL = f"""
SELECT transaction_id, product_id, customer_id, transaction_date, online_order, order_status, brand,
       product_line, list_price, standard_cost, COUNT(DISTINCT source_file) AS file_count,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM ({FILLED_ROWS_SQL}) f
GROUP BY transaction_id, product_id, customer_id, transaction_date, online_order, order_status, brand,
         product_line, list_price, standard_cost
HAVING COUNT(DISTINCT source_file) > 1
"""

LATE_ROWS_REPORT_SQL = """
WITH d AS (
  SELECT source_file,
         CAST(date_diff('day',
              CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END,
              CAST(loaded_at AS DATE)) AS INTEGER) AS delay_days
  FROM purchase_rows)
SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay_days > 7) AS late_rows,
       MAX(delay_days) AS max_delay_days
FROM d GROUP BY source_file
"""

BRAND_TEXT_CONFLICTS_SQL = """
WITH t AS (SELECT product_id, product_line, brand, lower(trim(brand)) AS norm_brand
           FROM purchase_rows WHERE brand IS NOT NULL)
SELECT product_id, product_line, norm_brand, list_sort(list_distinct(list(brand))) AS brands, COUNT(*) AS rows
FROM t GROUP BY product_id, product_line, norm_brand
HAVING COUNT(DISTINCT brand) > 1
"""

NEW_PRODUCTS_REPORT_SQL = """
WITH incoming AS (
  SELECT product_id, COALESCE(brand, 'nan') AS brand, COALESCE(product_line, 'nan') AS product_line,
         COUNT(*) AS rows, MIN(loaded_at) AS first_loaded_at
  FROM purchase_rows GROUP BY 1, 2, 3)
SELECT i.product_id, i.brand, i.product_line,
       EXISTS (SELECT 1 FROM product_nodes k WHERE k.product_id = i.product_id) AS known_id,
       i.rows, i.first_loaded_at
FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM product_nodes p
                  WHERE p.product_id = i.product_id AND p.brand = i.brand AND p.product_line = i.product_line)
"""

NEW_CUSTOMERS_REPORT_SQL = """
SELECT customer_id, COUNT(*) AS rows, MIN(loaded_at) AS first_loaded_at,
       CAST(SUM(CAST(CASE WHEN standard_cost IS NULL OR isnan(standard_cost) THEN 0.0 ELSE standard_cost END
                     AS DECIMAL(18,6))) AS DOUBLE) AS total_cost
FROM purchase_rows r
WHERE NOT EXISTS (SELECT 1 FROM customer_nodes c WHERE c.customer_id = r.customer_id)
GROUP BY customer_id
"""


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten loader columns of every raw row after the fills."""
    return clean_ops.clean_rows(read_purchase_rows(spark, base_dir))


def current_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-loaded version of every sale, so that corrections replace what came before."""
    return clean_ops.current_sales(read_purchase_rows(spark, base_dir))


def fill_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with a missing or NaN cost set to 0.0."""
    return clean_ops.fill_cost(read_purchase_rows(spark, base_dir))


def fill_online_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with a missing online flag set to false."""
    return clean_ops.fill_online_order(read_purchase_rows(spark, base_dir))


def fill_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with missing brand, line, date and status set to the text nan."""
    return clean_ops.fill_text(read_purchase_rows(spark, base_dir))


def build_customer_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One customer node per distinct customer id of the raw rows."""
    return graph_ops.customer_nodes(read_purchase_rows(spark, base_dir))


def build_product_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One product node per distinct variant of the raw rows."""
    return graph_ops.product_nodes(read_purchase_rows(spark, base_dir))


def build_bought_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges of the raw rows, each sale fanned out over every variant of its product id."""
    return graph_ops.build_graph(read_purchase_rows(spark, base_dir)).bought


def build_bought_edges_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges of the raw rows, each sale linked to its own variant."""
    return graph_ops.build_graph(read_purchase_rows(spark, base_dir), match="variant").bought


def match_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled raw rows whose customer is a stored customer node."""
    rows = clean_ops.clean_rows(read_purchase_rows(spark, base_dir))
    return graph_ops.match_customers(rows, read_stored_graph(spark, base_dir).customers)


def match_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled raw rows paired with every stored variant of their product id."""
    rows = clean_ops.clean_rows(read_purchase_rows(spark, base_dir))
    return graph_ops.match_products(rows, read_stored_graph(spark, base_dir).products)


def raw_total_spent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spend per customer through the default-fan-out graph of the raw rows."""
    edges = graph_ops.build_graph(read_purchase_rows(spark, base_dir)).bought
    return reports.customer_spend(edges).select("Customer_ID", "Total_Spent")


def raw_average_spend_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, count and average per customer through the one-variant graph of the raw rows."""
    edges = graph_ops.build_graph(read_purchase_rows(spark, base_dir), match="variant").bought
    return reports.customer_spend(edges)


def raw_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most bought product ids through the default-fan-out graph of the raw rows."""
    edges = graph_ops.build_graph(read_purchase_rows(spark, base_dir)).bought
    return reports.top_product_counts(edges, k=20)


def variant_fanout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product id: variants, raw rows and edges with and without fan-out."""
    return audits.variant_fanout(read_purchase_rows(spark, base_dir))


def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return audits.duplicate_rows(read_purchase_rows(spark, base_dir))


def transaction_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids stored in several versions after the fills."""
    return audits.transaction_id_conflicts(read_purchase_rows(spark, base_dir))


def redelivered_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that arrived in more than one landing file."""
    return audits.redelivered_sales(read_purchase_rows(spark, base_dir))


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows more than a week late, per landing file."""
    return audits.late_rows(read_purchase_rows(spark, base_dir))


def brand_text_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variants whose brand texts differ only in case or outer spaces."""
    return audits.brand_text_conflicts(read_purchase_rows(spark, base_dir))


def new_products_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variants of the raw rows that the stored graph does not hold yet."""
    return audits.new_products(read_purchase_rows(spark, base_dir), read_stored_graph(spark, base_dir).products)


def new_customers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of the raw rows that the stored graph does not hold yet."""
    return audits.new_customers(read_purchase_rows(spark, base_dir), read_stored_graph(spark, base_dir).customers)
