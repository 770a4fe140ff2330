"""Loading batches of transaction rows into a stored purchase graph.

``load_batch`` is the loader: validate, then append absent customers, then
absent product variants, then absent edges, re-reading each table after
appending to it. Because every step appends only what is missing, rerunning
a load that stopped part way completes it without duplicates, and loading
the same batch twice changes nothing.

In the default match mode a batch's sales link to every variant stored so
far, including variants stored by earlier batches; a variant that arrives
later is linked to older sales only if they are loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgraph.operators import graph as graph_ops
from tillgraph.operators import reports
from tillgraph.operators.clean import check_loadable, clean_rows, current_sales
from tillgraph.operators.spelling import brand_repairs, repair_brands
from tillgraph.plans.raw_rows import CURRENT_SALES_SQL
from tillgraph.schema import LOADER_COLUMNS
from tillgraph.session import new_work_folder
from tillgraph.sources.graph_store import GraphStore
from tillgraph.sources.tables import PurchaseGraph, read_purchase_rows, read_stored_graph


_CLEAN_SQL = """
SELECT transaction_id, product_id, customer_id, COALESCE(transaction_date, 'nan') AS transaction_date,
       COALESCE(online_order, FALSE) AS online_order, COALESCE(order_status, 'nan') AS order_status,
       COALESCE(brand, 'nan') AS brand, COALESCE(product_line, 'nan') AS product_line, list_price,
       CASE WHEN standard_cost IS NULL OR isnan(standard_cost) THEN 0.0 ELSE standard_cost END AS standard_cost
FROM purchase_rows
"""

# Edges of the raw rows against the stored variants merged with the rows' own.
_NEW_EDGES_SQL = f"""
WITH clean AS ({_CLEAN_SQL}),
variants AS (SELECT product_id, brand, product_line FROM product_nodes
             UNION SELECT product_id, brand, product_line FROM clean)
SELECT DISTINCT t.customer_id, v.product_id, v.brand, v.product_line, t.transaction_id, t.transaction_date,
       t.online_order, t.order_status, t.list_price, t.standard_cost
FROM clean t JOIN variants v ON t.product_id = v.product_id
"""

GRAPH_FULL_LOAD_SQL = f"""
WITH clean AS ({_CLEAN_SQL}),
variants AS (SELECT DISTINCT product_id, brand, product_line FROM clean)
SELECT DISTINCT t.customer_id, v.product_id, v.brand, v.product_line, t.transaction_id, t.transaction_date,
       t.online_order, t.order_status, t.list_price, t.standard_cost
FROM clean t JOIN variants v ON t.product_id = v.product_id
"""

GRAPH_VARIANT_LOAD_SQL = f"""
SELECT DISTINCT customer_id, product_id, brand, product_line, transaction_id, transaction_date,
       online_order, order_status, list_price, standard_cost
FROM ({_CLEAN_SQL}) c
"""

GRAPH_INCREMENTAL_LOAD_SQL = f"SELECT * FROM bought_edges UNION SELECT * FROM ({_NEW_EDGES_SQL}) n"

INCREMENTAL_LOAD_DELTA_SQL = f"SELECT * FROM ({_NEW_EDGES_SQL}) n EXCEPT SELECT * FROM bought_edges"

INCREMENTAL_AVERAGE_SPEND_SQL = f"""
WITH edges AS ({GRAPH_INCREMENTAL_LOAD_SQL}),
customers AS (SELECT customer_id FROM customer_nodes UNION SELECT customer_id FROM purchase_rows),
products AS (SELECT product_id, brand, product_line FROM product_nodes
             UNION SELECT product_id, COALESCE(brand, 'nan'), COALESCE(product_line, 'nan') FROM purchase_rows),
purchases AS (
  SELECT e.* FROM edges e
  WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = e.customer_id)
    AND EXISTS (SELECT 1 FROM products p
                WHERE p.product_id = e.product_id AND p.brand = e.brand AND p.product_line = e.product_line))
SELECT Customer_ID, Total_Spent, Transaction_Count, Total_Spent / Transaction_Count AS Average_Spend
FROM (SELECT customer_id AS Customer_ID,
             CAST(SUM(CAST(standard_cost AS DECIMAL(18,6))) AS DOUBLE) AS Total_Spent,
             COUNT(*) AS Transaction_Count
      FROM purchases GROUP BY customer_id) t
"""

MERGE_CUSTOMER_NODES_SQL = "SELECT customer_id FROM customer_nodes UNION SELECT customer_id FROM purchase_rows"

MERGE_PRODUCT_NODES_SQL = """
SELECT product_id, brand, product_line FROM product_nodes
UNION SELECT product_id, COALESCE(brand, 'nan'), COALESCE(product_line, 'nan') FROM purchase_rows
"""

MERGE_BOUGHT_EDGES_SQL = f"""
SELECT * FROM bought_edges
UNION
SELECT customer_id, product_id, brand, product_line, transaction_id, transaction_date, online_order,
       order_status, list_price, standard_cost FROM ({_CLEAN_SQL}) c
"""

GRAPH_STORE_ROUND_TRIP_SQL = "SELECT * FROM bought_edges"

CORRECTED_GRAPH_LOAD_SQL = f"""
WITH sales AS ({CURRENT_SALES_SQL}),
variants AS (SELECT product_id, brand, product_line FROM product_nodes
             UNION SELECT product_id, brand, product_line FROM sales)
SELECT * FROM bought_edges WHERE transaction_id NOT IN (SELECT transaction_id FROM sales)
UNION
SELECT s.customer_id, v.product_id, v.brand, v.product_line, s.transaction_id, s.transaction_date,
       s.online_order, s.order_status, s.list_price, s.standard_cost
FROM sales s JOIN variants v ON s.product_id = v.product_id
"""


def load_batch(store: GraphStore, rows: DataFrame, match: str = "product_id", validate: bool = True) -> PurchaseGraph:
    """Merge typed raw rows into the stored graph and return the stored graph.

    Validation (a missing id or list price, a non-finite price or cost) runs
    before anything is written and names the offending column.
    """
    if validate:
        check_loadable(rows)
    clean = clean_rows(rows)
    _append_absent(store, "customers", graph_ops.customer_nodes(clean))
    _append_absent(store, "products", graph_ops.product_nodes(clean))
    incoming = graph_ops.sale_edges(clean, store.read_table("products"), match)
    _append_absent(store, "bought", incoming, narrow_on="transaction_id")
    return store.read()


def load_corrections(store: GraphStore, rows: DataFrame) -> PurchaseGraph:
    """Merge raw rows newer than the store, so that each sale counts in its latest version only.

    The latest version of every sale in ``rows`` replaces all stored edges of that
    sale; absent customers and product variants are added and none is removed. Edges
    change in one step at the end, so a run repeated after a stop, or the same batch
    loaded again, ends with the same graph.
    """
    check_loadable(rows)
    sales = current_sales(rows).select(*LOADER_COLUMNS)
    folder = new_work_folder(store.spark, "corrections")
    sales.write.parquet(folder)
    sales = store.spark.read.schema(sales.schema).parquet(folder)
    _append_absent(store, "customers", graph_ops.customer_nodes(sales))
    _append_absent(store, "products", graph_ops.product_nodes(sales))
    edges = graph_ops.bought_edges(sales, store.read_table("products"))
    store.replace_table("bought", graph_ops.replace_sales(store.read_table("bought"), sales, edges))
    return store.read()


def load_with_repaired_brands(store: GraphStore, rows: DataFrame, repairs_path: str) -> PurchaseGraph:
    """Merge raw rows after mending misspelt brands; the repairs made are written to a table of their own."""
    check_loadable(rows)
    clean = clean_rows(rows)
    repairs = brand_repairs(clean)
    repairs.write.mode("overwrite").parquet(repairs_path)
    repairs = store.spark.read.schema(repairs.schema).parquet(repairs_path)
    return load_batch(store, repair_brands(clean, repairs), validate=False)


def _append_absent(store: GraphStore, table: str, incoming: DataFrame, narrow_on: str | None = None) -> None:
    """Append the distinct rows of ``incoming`` that the stored table does not hold.

    A table never written yet holds nothing to compare them with.
    """
    stored = store.read_table(table) if store.has_table(table) else None
    store.append(table, graph_ops.insert_absent(stored, incoming, narrow_on=narrow_on))


def copy_graph(spark: SparkSession, graph: PurchaseGraph, purpose: str, as_sets: bool = True) -> GraphStore:
    """Store ``graph`` in a fresh work folder and return that store.

    By default each table is stored as a set, the starting state of a merge.
    """
    store = GraphStore(spark, new_work_folder(spark, purpose))
    store.write(graph, as_sets=as_sets)
    return store


def _copy_table(spark: SparkSession, base_dir: str, table: str, purpose: str) -> GraphStore:
    """A fresh store that holds one table of the stored graph as a set; the others are never read."""
    store = GraphStore(spark, new_work_folder(spark, purpose))
    store.write_table(table, getattr(read_stored_graph(spark, base_dir), table), as_sets=True)
    return store


# ---------------------------------------------------------------- jobs over a data folder


def graph_full_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all raw rows into an empty graph with the default fan-out; the edge table."""
    store = GraphStore(spark, new_work_folder(spark, "full-load"))
    return load_batch(store, read_purchase_rows(spark, base_dir)).bought


def graph_variant_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all raw rows into an empty graph, each row linked to its own variant."""
    store = GraphStore(spark, new_work_folder(spark, "variant-load"))
    return load_batch(store, read_purchase_rows(spark, base_dir), match="variant").bought


def graph_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the raw rows into a copy of the stored graph; the whole merged edge table."""
    store = copy_graph(spark, read_stored_graph(spark, base_dir), "incremental-load")
    return load_batch(store, read_purchase_rows(spark, base_dir)).bought


def corrected_graph_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the raw rows into a copy of the stored graph, corrected sales replacing their earlier version; the edges."""
    store = copy_graph(spark, read_stored_graph(spark, base_dir), "corrected-load")
    return load_corrections(store, read_purchase_rows(spark, base_dir)).bought


def incremental_average_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer spend report of the stored graph after merging the raw rows into it."""
    store = copy_graph(spark, read_stored_graph(spark, base_dir), "incremental-report")
    return reports.average_spend(load_batch(store, read_purchase_rows(spark, base_dir)))


def incremental_load_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """The edges an incremental load of the raw rows would add, without writing anything."""
    stored = read_stored_graph(spark, base_dir)
    clean = clean_rows(read_purchase_rows(spark, base_dir))
    products = graph_ops.merge_rows(stored.products, graph_ops.product_nodes(clean))
    return graph_ops.insert_absent(stored.bought, graph_ops.sale_edges(clean, products), narrow_on="transaction_id")


def merge_customer_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the absent customers of the raw rows to a copy of the stored customer table."""
    store = _copy_table(spark, base_dir, "customers", "merge-customers")
    rows = clean_rows(read_purchase_rows(spark, base_dir))
    store.append("customers", graph_ops.insert_absent(store.read_table("customers"), graph_ops.customer_nodes(rows)))
    return store.read_table("customers")


def merge_product_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the absent variants of the raw rows to a copy of the stored product table."""
    store = _copy_table(spark, base_dir, "products", "merge-products")
    rows = clean_rows(read_purchase_rows(spark, base_dir))
    store.append("products", graph_ops.insert_absent(store.read_table("products"), graph_ops.product_nodes(rows)))
    return store.read_table("products")


def merge_bought_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the absent one-variant edges of the raw rows to a copy of the stored edges."""
    store = _copy_table(spark, base_dir, "bought", "merge-edges")
    incoming = graph_ops.sale_edges(clean_rows(read_purchase_rows(spark, base_dir)), None, match="variant")
    store.append("bought", graph_ops.insert_absent(store.read_table("bought"), incoming, narrow_on="transaction_id"))
    return store.read_table("bought")


def graph_store_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stored graph to a graph store and read its edge table back."""
    store = copy_graph(spark, read_stored_graph(spark, base_dir), "round-trip", as_sets=False)
    return store.read().bought
