"""Reading the landing and graph tables of a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgraph.schema import (
    BOUGHT_SCHEMA,
    CUSTOMERS_SCHEMA,
    EDGE_COLUMNS,
    PRODUCTS_SCHEMA,
    PURCHASE_ROW_COLUMNS,
)


@dataclass(frozen=True)
class PurchaseGraph:
    """The stored purchase graph: customer nodes, product variant nodes, BOUGHT edges."""

    customers: DataFrame
    products: DataFrame
    bought: DataFrame


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_purchase_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw transaction rows, with the columns in their documented order."""
    return read_table(spark, base_dir, "purchase_rows").select(*PURCHASE_ROW_COLUMNS)


def read_stored_graph(spark: SparkSession, base_dir: str) -> PurchaseGraph:
    """The graph tables ``customer_nodes``, ``product_nodes`` and ``bought_edges``."""
    customers = read_table(spark, base_dir, "customer_nodes").select(
        *[F.col(f.name).cast(f.dataType) for f in CUSTOMERS_SCHEMA.fields]
    )
    products = read_table(spark, base_dir, "product_nodes").select(
        *[F.col(f.name).cast(f.dataType) for f in PRODUCTS_SCHEMA.fields]
    )
    bought = read_table(spark, base_dir, "bought_edges").select(
        *[F.col(f.name).cast(f.dataType) for f in BOUGHT_SCHEMA.fields]
    )
    return PurchaseGraph(customers, products, bought.select(*EDGE_COLUMNS))


def empty_graph(spark: SparkSession) -> PurchaseGraph:
    return PurchaseGraph(
        spark.createDataFrame([], CUSTOMERS_SCHEMA),
        spark.createDataFrame([], PRODUCTS_SCHEMA),
        spark.createDataFrame([], BOUGHT_SCHEMA),
    )
