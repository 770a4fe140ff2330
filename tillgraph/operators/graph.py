"""Building, matching and merging the purchase graph.

The graph is three tables: customer nodes keyed by ``customer_id``, product
nodes keyed by the whole variant ``(product_id, brand, product_line)`` and
BOUGHT edges keyed by all ten of their columns. The graph only grows: rows
are inserted when absent and never updated, except where corrected sales replace
their earlier version (``replace_sales``).

Matching modes for edges:

* ``"product_id"`` (default): a sale links to *every* stored variant of its
  product id, so a product with k variants gives each of its sales up to k
  edges and inflates edge-based totals. This is the loader's behaviour.
* ``"variant"``: a sale links only to its own variant; totals are not inflated
  and load order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.operators.clean import clean_rows
from tillgraph.schema import CUSTOMER_KEY, EDGE_COLUMNS, LOADER_COLUMNS, MISSING_TEXT, PRODUCT_KEY, SALE_COLUMNS
from tillgraph.sources.tables import PurchaseGraph

MATCH_MODES = ("product_id", "variant")
# About 100 MB in each executor.
MOST_FILTER_WORDS = 1 << 22
ROWS_PER_TASK = 100_000
# Up to this number, Spark writes a shuffle without holding or sorting its rows.
MOST_TASKS = 200


def customer_nodes(rows: DataFrame) -> DataFrame:
    """One customer node per distinct ``customer_id``."""
    return rows.select("customer_id").distinct()


def product_nodes(rows: DataFrame) -> DataFrame:
    """One product node per distinct variant; a null brand or line reads as ``nan``."""
    return rows.select(*PRODUCT_KEY).fillna(MISSING_TEXT, subset=["brand", "product_line"]).distinct()


def match_customers(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows whose customer node exists; the others are dropped, none is multiplied."""
    return clean.join(customers.select(*CUSTOMER_KEY), CUSTOMER_KEY, "left_semi").select(*clean.columns)


def match_products(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Each row paired with every product node of its ``product_id``.

    Brand and product line come from the node, not from the row. Rows whose
    product id has no node give nothing; nothing is deduplicated.
    """
    paired = clean.drop("brand", "product_line").join(products.select(*PRODUCT_KEY), "product_id", "inner")
    return paired.select(*LOADER_COLUMNS)


def sale_edges(clean: DataFrame, products: DataFrame | None, match: str = "product_id") -> DataFrame:
    """The BOUGHT edges of each filled row; repeated rows repeat their edges.

    ``products`` must already hold every variant of the rows (the loaders merge
    nodes before edges).
    """
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}, got {match!r}")
    if match == "variant":
        return clean.select(*EDGE_COLUMNS)
    return clean.select(*SALE_COLUMNS).join(products.select(*PRODUCT_KEY), "product_id", "inner").select(*EDGE_COLUMNS)


def bought_edges(clean: DataFrame, products: DataFrame | None, match: str = "product_id") -> DataFrame:
    """Distinct BOUGHT edges of filled rows; see :func:`sale_edges`.

    In the default mode the sales are made distinct on their eight non-variant
    columns *before* the fan-out join: the join of distinct sales with distinct
    variants is itself distinct, so no second de-duplication of the larger joined
    table is needed.
    """
    # Few sales repeat: a distinct before the shuffle would hold nearly all rows in memory.
    clean = clean.repartition("transaction_id")
    if match == "product_id":
        return sale_edges(clean.select(*SALE_COLUMNS).distinct(), products, match)
    return sale_edges(clean, products, match).distinct()


def build_graph(rows: DataFrame, match: str = "product_id") -> PurchaseGraph:
    """Load typed raw rows into an empty graph (no validation, no writes)."""
    clean = clean_rows(rows)
    products = product_nodes(clean)
    return PurchaseGraph(customer_nodes(clean), products, bought_edges(clean, products, match))


def insert_absent(
    existing: DataFrame | None, incoming: DataFrame, keys: list[str] | None = None, narrow_on: str | None = None
) -> DataFrame:
    """The distinct rows of ``incoming`` that ``existing`` (if there is any) does not hold yet.

    This is the set to append for an insert-if-absent merge; existing rows are
    never changed. Keys are the whole row unless given.

    ``narrow_on`` names a column (such as ``transaction_id``) for large tables that are
    compared by whole rows. The stored table is then read only within the batch's range
    of it, and of that only rows whose value the batch may hold are compared. Stored edge
    files are sorted by transaction id, so the scan skips the others' row groups. The
    column of ``incoming`` is read on its own first, which is cheap as long as
    ``incoming`` has not been made distinct.
    """
    if narrow_on is not None:
        return _absent_by_value(existing, incoming, narrow_on)
    if existing is None:
        return incoming.distinct()
    columns = existing.columns
    keys = keys or columns
    return incoming.select(*columns).distinct().join(existing.select(*keys), keys, "left_anti").select(*columns)


def _absent_by_value(existing: DataFrame | None, incoming: DataFrame, column: str) -> DataFrame:
    """``insert_absent`` in one shuffle by ``column``, in which equal rows meet."""
    columns = incoming.columns if existing is None else existing.columns
    span = incoming.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        F.approx_count_distinct(column).alias("values"),
    ).first()
    rows = incoming.select(*columns, F.lit(True).alias("_new"))
    if existing is not None:
        inside = existing.where(F.col(column).isNull() | F.col(column).between(span["low"], span["high"]))
        stored = maybe_among(inside, incoming, column, span["values"])
        rows = rows.unionByName(stored.select(*columns, F.lit(False).alias("_new")))
    # A number of tasks by rows, as shuffled bytes say little of the memory that rows need.
    tasks = min(MOST_TASKS, 1 + span["rows"] // ROWS_PER_TASK)
    # Few rows repeat: grouped before the shuffle, nearly all would be held in memory.
    grouped = rows.repartition(tasks, column).groupBy(*columns).agg(F.min("_new").alias("_new"))
    return grouped.where("_new").select(*columns)


def maybe_among(rows: DataFrame, others: DataFrame, column: str, values: int) -> DataFrame:
    """``rows`` without most of those whose ``column`` value ``others`` does not hold; none that it holds is lost.

    A Bloom filter with one hash: the values of ``others`` set bits of 64-bit words,
    and ``rows`` look their own bit up in the broadcast words. With about eight bits a
    value an eighth of the other rows stays. However many ``values`` there are, the
    filter has at most ``MOST_FILTER_WORDS`` words; it then lets more rows pass.
    """
    words = min(MOST_FILTER_WORDS, 1 + values // 8)
    place = F.pmod(F.xxhash64(column), F.lit(64 * words))
    word, bit = F.shiftright(place, 6).alias("_word"), F.expr("shiftleft(1L, cast(_place & 63 as int))")
    marked = others.select(place.alias("_place"), word)
    bits = marked.groupBy("_word").agg(F.bit_or(bit).alias("_bits"))
    looked_up = rows.select("*", place.alias("_place"), word).join(F.broadcast(bits), "_word")
    return looked_up.where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def replace_sales(stored: DataFrame, sales: DataFrame, edges: DataFrame) -> DataFrame:
    """The stored edges, with those of every transaction id in ``sales`` replaced by ``edges``.

    Stored edges outside the sales' range of ids take no part in the join.
    """
    ids = sales.select("transaction_id").distinct()
    span = ids.agg(F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high")).first()
    inside = F.coalesce(F.col("transaction_id").between(span["low"], span["high"]), F.lit(False))
    others = stored.where(inside).join(ids, "transaction_id", "left_anti").select(*stored.columns)
    return stored.where(~inside).unionByName(others).unionByName(edges)


def merge_rows(existing: DataFrame, incoming: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``existing`` plus the absent rows of ``incoming``."""
    return existing.unionByName(insert_absent(existing, incoming, keys))


def merge_graph(existing: PurchaseGraph, rows: DataFrame, match: str = "product_id") -> PurchaseGraph:
    """The graph after merging typed raw rows into ``existing``, as lazy plans (nothing is written).

    Nodes are merged first, and the rows' sales link to the variants of the
    merged product table, as a stored load does.
    """
    clean = clean_rows(rows)
    customers = merge_rows(existing.customers, customer_nodes(clean))
    products = merge_rows(existing.products, product_nodes(clean))
    bought = existing.bought.unionByName(
        insert_absent(existing.bought, sale_edges(clean, products, match), narrow_on="transaction_id")
    )
    return PurchaseGraph(customers, products, bought)


def match_purchases(graph: PurchaseGraph) -> DataFrame:
    """Every Customer-BOUGHT-Product path: edges whose two end nodes are stored.

    The product end is matched on the full variant key, so an edge is never
    repeated for the other variants of its product id.
    """
    with_product = graph.bought.join(graph.products.select(*PRODUCT_KEY), PRODUCT_KEY, "left_semi")
    return with_product.join(graph.customers.select(*CUSTOMER_KEY), CUSTOMER_KEY, "left_semi").select(*EDGE_COLUMNS)


def edges_with_stored_product(graph: PurchaseGraph) -> DataFrame:
    """Edges whose product node is stored; the customer check is left to the caller.

    Reports keyed by customer aggregate these first and check the customer on
    the (much smaller) aggregate, which gives the same rows as checking every
    edge because the check depends on the grouping key only.
    """
    return graph.bought.join(graph.products.select(*PRODUCT_KEY), PRODUCT_KEY, "left_semi").select(*EDGE_COLUMNS)


def with_stored_customer(per_customer: DataFrame, graph: PurchaseGraph, column: str = "customer_id") -> DataFrame:
    """Keep the rows of a per-customer table whose customer node is stored.

    Written as an inner join with the distinct stored ids rather than a semi
    join: the optimiser would push a semi join below the aggregation that
    made ``per_customer``, back onto every edge, where a customer holding a
    large share of the edges becomes one oversized join partition. Both
    sides of this join are already hash-partitioned by customer id (the
    aggregate and the distinct), so it adds no exchange of edge rows.
    """
    customers = graph.customers.select(F.col("customer_id").alias(column)).distinct()
    return per_customer.join(customers, column, "inner").select(*per_customer.columns)


def purchases(graph: PurchaseGraph) -> DataFrame:
    """Each purchase path as ``Customer_ID, Product_ID, Standard_Cost``; duplicates stay."""
    return match_purchases(graph).select(
        F.col("customer_id").alias("Customer_ID"),
        F.col("product_id").alias("Product_ID"),
        F.col("standard_cost").alias("Standard_Cost"),
    )


def dangling_edges(graph: PurchaseGraph) -> DataFrame:
    """Edges whose customer node, product node or both are not stored."""
    customers, products = graph.customers.select(*CUSTOMER_KEY), graph.products.select(*PRODUCT_KEY)
    edges = graph.bought.select(*EDGE_COLUMNS)
    # Semi and anti joins on the plain node tables leave hot customers to skew-join splitting.
    no_customer = edges.join(customers, CUSTOMER_KEY, "left_anti")
    no_product = edges.join(products, PRODUCT_KEY, "left_anti")
    parts = {
        "both": no_customer.join(products, PRODUCT_KEY, "left_anti"),
        "customer": no_customer.join(products, PRODUCT_KEY, "left_semi"),
        "product": no_product.join(customers, CUSTOMER_KEY, "left_semi"),
    }
    marked = [part.select(*EDGE_COLUMNS, F.lit(name).alias("missing")) for name, part in parts.items()]
    return marked[0].unionByName(marked[1]).unionByName(marked[2])
