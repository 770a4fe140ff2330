"""Connected components of any graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.session import new_work_folder


def _min_of(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is its smallest node.

    Alternates two steps until nothing changes. First every node hands its
    larger neighbours over to the smallest node it knows; then it hands its
    smaller neighbours over to the smallest of them. The number of rounds
    grows with the logarithm of the longest chain, and a node with very many
    neighbours only takes part in sums and joins that Spark can split.
    Links with a null end or from a node to itself add nothing.
    """
    spark = links.sparkSession
    folder = new_work_folder(spark, "components")
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a is not null and b is not null and a <> b"
    ).distinct().write.parquet(f"{folder}/0")
    before, number = None, 0
    while True:
        edges = spark.read.parquet(f"{folder}/{number}")
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state == before or not state["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before, number = state, number + 1
        both = edges.union(edges.select("b", "a"))
        handed = (
            both.join(_min_of(both).withColumn("m", F.least("a", "m")), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        least = _min_of(handed)
        handed.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", "m")
        ).distinct().write.parquet(f"{folder}/{number}")
