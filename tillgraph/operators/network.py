"""Network analytics on the customer-product purchase graph.

Product-product figures (common buyers) are sums over customers of products
of per-customer weights: entries of AᵀB for customer-by-product matrices A and
B. They are computed as block matrix products. Customers are hashed into blocks of bounded size; within a
block AᵀB is accumulated with numpy over chunks of customers, one output tile
of products at a time, so memory per task is bounded whatever the numbers of
customers and products; only the non-zero product-pair sums leave the task,
to be added up by a Spark aggregation.
No per-customer list of pairs is ever produced, so a customer who bought
every product costs one dense row, not a quadratic fan-out of join rows.

Iterative algorithms (connected components, PageRank) cut lineage with
tables written to the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillgraph.operators.components import connected_components
from tillgraph.operators.graph import edges_with_stored_product, with_stored_customer
from tillgraph.session import new_work_folder, ship_package
from tillgraph.sources.tables import PurchaseGraph

# Target number of (customer, product) entries per block, and the largest
# number of product columns multiplied at once.
BLOCK_ENTRIES = 200_000
TILE = 2_048
# Largest customers x products chunk matrix built at once (4M doubles, 32 MB).
CHUNK_CELLS = 4_000_000


def buyer_pairs(graph: PurchaseGraph) -> DataFrame:
    """Distinct (customer_id, product_id) pairs with the number of purchase edges between them."""
    pairs = edges_with_stored_product(graph).groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("weight"))
    return with_stored_customer(pairs, graph)


def _block_products(
    groups: pd.DataFrame, left: str, right: str, diagonal: bool, upper_only: bool
) -> pd.DataFrame:
    """AᵀB of one customer block, in output tiles of at most TILE x TILE products.

    Each output tile is accumulated over chunks of customers, so the task
    never holds more than one tile of sums and two chunk matrices of at most
    CHUNK_CELLS cells, whatever the number of customers or products.
    """
    order = np.argsort(groups["customer_id"].to_numpy(), kind="stable")
    customer_ids = groups["customer_id"].to_numpy()[order]
    _, customer_index = np.unique(customer_ids, return_inverse=True)
    products, product_index = np.unique(groups["product_id"].to_numpy()[order], return_inverse=True)
    left_values = groups[left].to_numpy(dtype=np.float64)[order]
    right_values = groups[right].to_numpy(dtype=np.float64)[order]
    customers = int(customer_index.max()) + 1 if len(customer_index) else 0
    outputs = []
    for i in range(0, len(products), TILE):
        for j in range(0, len(products), TILE):
            if upper_only and j + TILE <= i:
                continue
            width_i, width_j = min(TILE, len(products) - i), min(TILE, len(products) - j)
            in_i = (product_index >= i) & (product_index < i + width_i)
            in_j = (product_index >= j) & (product_index < j + width_j)
            step = max(1, CHUNK_CELLS // max(width_i, width_j))
            acc = np.zeros((width_i, width_j))
            for c0 in range(0, customers, step):
                c1 = min(customers, c0 + step)
                lo, hi = np.searchsorted(customer_index, [c0, c1])
                rows = customer_index[lo:hi] - c0
                a = np.zeros((c1 - c0, width_i))
                b = np.zeros((c1 - c0, width_j))
                mask_i, mask_j = in_i[lo:hi], in_j[lo:hi]
                a[rows[mask_i], product_index[lo:hi][mask_i] - i] = left_values[lo:hi][mask_i]
                b[rows[mask_j], product_index[lo:hi][mask_j] - j] = right_values[lo:hi][mask_j]
                acc += a.T @ b
            rows_out, cols_out = np.nonzero(acc)
            first, second = products[i + rows_out], products[j + cols_out]
            keep = np.ones(len(rows_out), dtype=bool)
            if upper_only:
                keep &= first < second
            elif not diagonal:
                keep &= first != second
            outputs.append(
                pd.DataFrame({"a": first[keep], "b": second[keep], "value": acc[rows_out[keep], cols_out[keep]]})
            )
    if not outputs:
        return pd.DataFrame({"a": [], "b": [], "value": []})
    return pd.concat(outputs, ignore_index=True)


def pair_sums(
    entries: DataFrame, left: str, right: str, diagonal: bool = False, upper_only: bool = False
) -> DataFrame:
    """Σ over customers of ``left``(c, a) × ``right``(c, b) for product pairs (a, b) with a non-zero sum.

    ``entries`` has one row per (customer_id, product_id) with the two weight
    columns. ``upper_only`` keeps a < b only (for symmetric sums).
    """
    spark = entries.sparkSession
    ship_package(spark)
    total = entries.count()
    blocks = max(1, -(-total // BLOCK_ENTRIES))
    schema = T.StructType(
        [T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), T.StructField("value", T.DoubleType())]
    )
    keyed = entries.select(
        "customer_id", "product_id", F.col(left).alias("_l"), F.col(right).alias("_r")
    ).withColumn("_block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)))
    partial = keyed.groupBy("_block").applyInPandas(
        lambda pdf: _block_products(pdf, "_l", "_r", diagonal, upper_only), schema
    )
    return partial.groupBy("a", "b").agg(F.sum("value").alias("value"))


def co_purchase_pairs(graph: PurchaseGraph, min_customers: int = 2) -> DataFrame:
    """Pairs of product ids with at least ``min_customers`` common buyers, and each side's buyers."""
    pairs = buyer_pairs(graph).withColumn("one", F.lit(1.0))
    common = pair_sums(pairs, "one", "one", upper_only=True).where(F.col("value") >= min_customers)
    buyers = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    result = (
        common.join(buyers.select(F.col("product_id").alias("a"), F.col("buyers").alias("customers_a")), "a")
        .join(buyers.select(F.col("product_id").alias("b"), F.col("buyers").alias("customers_b")), "b")
    )
    return result.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("value").cast("long").alias("customers"),
        "customers_a",
        "customers_b",
    )


def jaccard_neighbours(graph: PurchaseGraph, k: int = 10) -> DataFrame:
    """For each product id, the ``k`` ids with the most similar buyer sets (ties to the smaller id)."""
    pairs = buyer_pairs(graph).withColumn("one", F.lit(1.0))
    common = pair_sums(pairs, "one", "one", upper_only=True)
    both_ways = common.select("a", "b", "value").unionByName(common.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    buyers = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    scored = (
        both_ways.join(buyers.select(F.col("product_id").alias("a"), F.col("buyers").alias("na")), "a")
        .join(buyers.select(F.col("product_id").alias("b"), F.col("buyers").alias("nb")), "b")
        .withColumn("jaccard", F.col("value") / (F.col("na") + F.col("nb") - F.col("value")))
    )
    window = Window.partitionBy("a").orderBy(F.desc("jaccard"), F.asc("b"))
    ranked = scored.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("a").alias("product_id"), F.col("b").alias("neighbour_id"), F.col("rank").cast("int"), "jaccard"
    )


def customer_components(graph: PurchaseGraph) -> DataFrame:
    """Connected communities of customers linked through the product ids they bought.

    Every buyer of a product is linked with its smallest buyer, which connects
    the same customers as linking all of them; each community is named after
    its smallest customer id.
    """
    bought = buyer_pairs(graph).select("customer_id", "product_id")
    first = bought.groupBy("product_id").agg(F.min("customer_id").alias("b"))
    groups = connected_components(bought.join(first, "product_id").select(F.col("customer_id").alias("a"), "b"))
    labels = (
        bought.select("customer_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("component_id"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_customers"))
    return labels.join(sizes, "component_id").select("customer_id", "component_id", "component_customers")


def _shares(pairs: DataFrame) -> DataFrame:
    """Purchase links with the part of each end's purchases that they hold."""
    customers = pairs.groupBy("customer_id").agg(F.sum("weight").alias("wc"))
    products = pairs.groupBy("product_id").agg(F.sum("weight").alias("wp"))
    return (
        pairs.join(customers, "customer_id")
        .join(products, "product_id")
        .select(
            "customer_id",
            "product_id",
            "weight",
            (F.col("weight") / F.col("wp")).alias("from_product"),
            (F.col("weight") / F.col("wc")).alias("from_customer"),
        )
    )


def _passed_on(links: DataFrame, ranks: DataFrame, source: str, target: str, teleport: float, damping: float) -> DataFrame:
    """Ranks of the ``target`` nodes after one step of the walk from the ``source`` nodes."""
    flow = F.sum(F.col("rank") * F.col(f"from_{source}"))
    return (
        links.join(ranks, f"{source}_id")
        .groupBy(f"{target}_id")
        .agg((F.lit(teleport) + F.lit(damping) * flow).alias("rank"))
    )


def pagerank(graph: PurchaseGraph, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """PageRank of customers and product ids in the undirected, purchase-weighted graph.

    Customers only link to products and back, so a round is two steps over the
    purchase links: product ranks give customer ranks, and these give new product
    ranks. Nothing larger than the links is ever stored. Two steps of this walk shrink
    any error by a factor between 0 and damping², a range known beforehand, so
    Chebyshev iteration applies: it reaches the result in about 15 rounds where plain
    repetition takes 40, whatever the graph. It stops when no product rank moves by
    more than ``tolerance`` relative to its value.
    """
    spark = graph.bought.sparkSession
    folder = new_work_folder(spark, "pagerank")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    links = stored(_shares(stored(buyer_pairs(graph), "pairs")), "links")
    totals = links.agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("product_id").alias("p"), F.sum("weight").alias("w")
    ).first()
    teleport = (1.0 - damping) / max(1, totals["c"] + totals["p"])
    # The start, each product's share of the purchases, is near the result.
    share = F.lit(teleport) + F.lit(damping / 2 / (totals["w"] or 1)) * F.sum("weight")
    ranks = stored(links.groupBy("product_id").agg(share.alias("rank"), F.lit(0.0).alias("step")), "ranks-0")

    middle, reach = 1 - damping**2 / 2, damping**2 / 2
    pace, number, moved = 0.0, 0, 1.0
    while moved > tolerance:
        customers = _passed_on(links, ranks, "product", "customer", teleport, damping)
        after = _passed_on(links, customers, "customer", "product", teleport, damping).withColumnRenamed("rank", "after")
        if number:
            faster = 1 / (2 * middle / reach - pace)
            keep, gain, pace = faster * pace, 2 * faster / reach, faster
        else:
            keep, gain, pace = 0.0, 1 / middle, reach / middle
        step = F.lit(keep) * F.col("step") + F.lit(gain) * (F.col("after") - F.col("rank"))
        updated = ranks.join(after, "product_id").select("product_id", (F.col("rank") + step).alias("rank"), step.alias("step"))
        number += 1
        ranks = stored(updated, f"ranks-{number}")
        state = ranks.agg(F.max(F.abs(F.col("step")) / F.col("rank")).alias("moved"), F.sum("rank").alias("total")).first()
        moved = state["moved"] or 0.0

    # What all products hold together is known exactly.
    total = teleport * (totals["p"] + damping * totals["c"]) / (1 - damping**2)
    ranks = ranks.select("product_id", (F.col("rank") * F.lit(total / (state["total"] or 1.0))).alias("rank"))
    customers = _passed_on(links, ranks, "product", "customer", teleport, damping)
    return customers.select(F.lit("customer").alias("node_type"), F.col("customer_id").alias("node_id"), "rank").unionByName(
        ranks.select(F.lit("product").alias("node_type"), F.col("product_id").alias("node_id"), "rank")
    )
