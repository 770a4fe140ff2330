"""Customer and product reports that every load into the purchase graph brings up to date.

The reports are kept as partial aggregates: purchases, exact spend and a sketch of
distinct partners per node. A load summarises only the edges it adds and merges
these sums into the stored ones; the graph's older edges are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgraph.functions.columns import MONEY_TYPE, utc_date
from tillgraph.operators import graph as graph_ops
from tillgraph.operators.clean import check_loadable, clean_rows
from tillgraph.plans.loads import copy_graph
from tillgraph.sources.graph_store import GraphStore, path_exists
from tillgraph.sources.tables import PurchaseGraph, read_purchase_rows, read_stored_graph

SUMS = "node_type string, node_id bigint, purchase_count bigint, spent decimal(38,6), partners binary"
NODES = {"customer": ("customer_id", "product_id"), "product": ("product_id", "customer_id")}


def summaries(edges: DataFrame) -> DataFrame:
    """Purchases, spend and a sketch of partners for both ends of the edges."""
    sides = [
        edges.groupBy(F.lit(kind).alias("node_type"), F.col(node).alias("node_id")).agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum(F.col("standard_cost").cast(MONEY_TYPE)).cast("decimal(38,6)").alias("spent"),
            F.hll_sketch_agg(partner, F.lit(12)).alias("partners"),
        )
        for kind, (node, partner) in NODES.items()
    ]
    return sides[0].union(sides[1])


def merged(sums: DataFrame) -> DataFrame:
    """One row per node from any number of partial ones."""
    return sums.groupBy("node_type", "node_id").agg(
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("spent").cast("decimal(38,6)").alias("spent"),
        F.hll_union_agg("partners").alias("partners"),
    )


class MaintainedReports:
    """Reports on the graph of ``store``, kept with their history under ``folder``.

    Loads are numbered from 1. What a load adds is written down before the graph is
    touched, and its reports are made from those of the load before. So a load that
    stopped anywhere can be repeated under its number, and counts nothing twice.
    Version 0 describes the graph as it was before the first load.
    """

    def __init__(self, store: GraphStore, folder: str):
        self.store, self.spark, self.folder = store, store.spark, folder.rstrip("/")

    def _written(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows as first written under ``name``; a finished table is never made again."""
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def start(self) -> None:
        """Summarise the graph as it is, and note the edges that lack a node."""
        graph = self.store.read()
        self._written("waiting", graph_ops.dangling_edges(graph).drop("missing"))
        self._written("reports-0", summaries(graph_ops.match_purchases(graph)))

    def load(self, number: int, rows: DataFrame, match: str = "product_id") -> None:
        """Merge raw rows into the graph as load ``number`` and bring the reports up to date."""
        check_loadable(rows)
        repeated = path_exists(self.spark, f"{self.folder}/load-{number}/customers/_SUCCESS")
        clean, before = clean_rows(rows), self.store.read()
        new = {
            "customers": graph_ops.insert_absent(before.customers, graph_ops.customer_nodes(clean)),
            "products": graph_ops.insert_absent(before.products, graph_ops.product_nodes(clean)),
        }
        new = {table: self._written(f"load-{number}/{table}", absent) for table, absent in new.items()}
        products = before.products.union(new["products"]).distinct()
        edges = f"load-{number}/bought"
        if path_exists(self.spark, f"{self.folder}/{edges}/_SUCCESS"):
            new["bought"] = self._written(edges, before.bought)
        else:
            incoming = graph_ops.sale_edges(clean, products, match)
            new["bought"] = self._written(edges, graph_ops.insert_absent(before.bought, incoming, narrow_on="transaction_id"))
        for table, absent in new.items():
            # Only a load that stopped may have stored some of its rows already.
            if repeated:
                narrow_on = "transaction_id" if table == "bought" else None
                absent = graph_ops.insert_absent(self.store.read_table(table), absent, narrow_on=narrow_on)
            self.store.append(table, absent)
        added = new["bought"].union(self._completed(new))
        earlier = self.read_sums(number - 1)
        merged(earlier.union(summaries(added))).write.mode("overwrite").parquet(f"{self.folder}/reports-{number}")

    def _completed(self, new: dict[str, DataFrame]) -> DataFrame:
        """Edges stored before the first load whose last missing node came with this one."""
        nodes = self.store.read()
        waiting = self.spark.read.schema(nodes.bought.schema).parquet(f"{self.folder}/waiting")
        whole = graph_ops.match_purchases(PurchaseGraph(nodes.customers, nodes.products, waiting))
        by_customer = whole.join(new["customers"], "customer_id", "left_semi")
        by_product = whole.join(new["products"], new["products"].columns, "left_semi")
        return by_customer.select(*whole.columns).union(by_product.select(*whole.columns)).distinct()

    def read_sums(self, number: int) -> DataFrame:
        return self.spark.read.schema(SUMS).parquet(f"{self.folder}/reports-{number}")

    def read(self, number: int) -> DataFrame:
        """The reports after load ``number``: one row per customer and product id with a purchase."""
        return self.read_sums(number).select(
            "node_type",
            "node_id",
            "purchase_count",
            F.col("spent").cast("double").alias("total_spent"),
            F.hll_sketch_estimate("partners").alias("partners"),
        )


def maintained_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the raw rows year by year of arrival into a copy of the stored graph; the reports after the last load."""
    store = copy_graph(spark, read_stored_graph(spark, base_dir), "maintained-reports")
    reports = MaintainedReports(store, f"{store.path}/reports")
    reports.start()
    rows = read_purchase_rows(spark, base_dir)
    year = F.year(utc_date("loaded_at"))
    years = sorted(row[0] for row in rows.select(year).distinct().collect())
    for number, own in enumerate(years, 1):
        reports.load(number, rows.where(year == own))
    return reports.read(len(years))
