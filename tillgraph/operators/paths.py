"""Shortest paths over the purchase graph, from one customer to everything it is connected with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.operators.graph import match_purchases
from tillgraph.session import new_work_folder
from tillgraph.sources.tables import PurchaseGraph

LEVEL = "node_id bigint, path array<bigint>"


def purchase_links(graph: PurchaseGraph, leave_out: list[int]) -> DataFrame:
    """Distinct (customer_id, product_id) of all purchases but those of the customers to leave out."""
    purchases = match_purchases(graph).select("customer_id", "product_id")
    return purchases.where(~F.col("customer_id").isin(leave_out)).distinct()


def purchase_paths(links: DataFrame, start: int | None, max_steps: int) -> DataFrame:
    """The nodes within ``max_steps`` links of customer ``start``: node_type, node_id, steps and path.

    ``path`` lists the ids from the start to the node, customers and products in
    turn; of several shortest paths it is the one with the smallest ids, compared
    from the start. A start without a link, or none, gives no rows.

    The search goes level by level. A level joins the latest nodes with their links
    and keeps the least path per new node, so each link is read at most twice and no
    list of neighbours is ever held. Levels are written, which keeps plans short.
    """
    spark = links.sparkSession
    folder = new_work_folder(spark, "paths")
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema(links.schema).parquet(f"{folder}/links")
    ends = ["customer_id", "product_id"]
    level = links.where(F.col("customer_id") == F.lit(start)).select(F.col("customer_id").alias("node_id")).distinct()
    level = level.withColumn("path", F.array("node_id"))
    levels: list[DataFrame] = []
    for step in range(max_steps + 1):
        if step:
            here, there = ends[(step - 1) % 2], ends[step % 2]
            ahead = levels[-1].join(links, F.col("node_id") == F.col(here)).select(F.col(there).alias("node_id"), "path")
            for seen in levels[step % 2 :: 2]:
                ahead = ahead.join(seen.select("node_id"), "node_id", "left_anti")
            level = ahead.groupBy("node_id").agg(F.min("path").alias("path"))
            level = level.select("node_id", F.concat("path", F.array("node_id")).alias("path"))
        level.write.parquet(f"{folder}/{step}")
        levels.append(spark.read.schema(LEVEL).parquet(f"{folder}/{step}"))
        if levels[-1].isEmpty():
            break
    found = [
        level.select(F.lit(("customer", "product")[step % 2]).alias("node_type"), "node_id", F.lit(step).alias("steps"), "path")
        for step, level in enumerate(levels)
    ]
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result
