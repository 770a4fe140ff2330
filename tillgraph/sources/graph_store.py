"""The purchase graph kept as three Parquet tables in one folder.

Tables are only ever appended to: a load writes the absent rows of a batch
as new files and re-reads the table before the next step, so a rerun after a
stop adds exactly what is still missing. Reads always use the declared
schemas, so an empty or absent table reads as an empty, typed table.

Where stored rows must change, the table gets a new version beside the old one
(``bought_edges-v1``, ``-v2`` ...). A version counts once it is complete, so a
stopped job leaves the table as it was. Older versions stay for jobs that still
read them; whoever keeps the store may delete them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tillgraph.schema import BOUGHT_SCHEMA, CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA
from tillgraph.sources.tables import PurchaseGraph

TABLES = {
    "customers": ("customer_nodes", CUSTOMERS_SCHEMA),
    "products": ("product_nodes", PRODUCTS_SCHEMA),
    "bought": ("bought_edges", BOUGHT_SCHEMA),
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _versions(spark: SparkSession, pattern: str) -> list[int]:
    """The numbers of the table versions whose files match a pattern."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [re.search(r"-v([0-9]+)(/_SUCCESS)?$", status.getPath().toString()) for status in fs.globStatus(hadoop_path) or []]
    return [int(match[1]) for match in found if match]


def _sorted(table: str, rows: DataFrame) -> DataFrame:
    """Edge files are written sorted by transaction id within each file, so
    their row groups carry narrow id ranges that filters on the id can skip."""
    return rows.sortWithinPartitions("transaction_id") if table == "bought" else rows


class GraphStore:
    """Customer, product and BOUGHT tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, table: str) -> str:
        """Folder of the table's latest complete version."""
        first = f"{self.path}/{TABLES[table][0]}"
        complete = _versions(self.spark, f"{first}-v*/_SUCCESS")
        return f"{first}-v{max(complete)}" if complete else first

    def has_table(self, table: str) -> bool:
        """Whether the table has been written at all (a metadata check, no job)."""
        return path_exists(self.spark, self.table_path(table))

    def read_table(self, table: str) -> DataFrame:
        path = self.table_path(table)
        schema = TABLES[table][1]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self) -> PurchaseGraph:
        return PurchaseGraph(self.read_table("customers"), self.read_table("products"), self.read_table("bought"))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows (already checked to be absent) to one table."""
        _sorted(table, rows.select(*[f.name for f in TABLES[table][1].fields])).write.mode("append").parquet(
            self.table_path(table)
        )

    def write(self, graph: PurchaseGraph, as_sets: bool = False) -> None:
        """Store a whole graph, replacing earlier contents; nodes before edges.

        The tables are written in full, so writing the same graph twice gives
        the same stored tables. With ``as_sets`` repeated rows are stored once,
        which is what a graph whose rows are their own keys holds.
        """
        for table in TABLES:
            self.write_table(table, getattr(graph, table), as_sets)

    def write_table(self, table: str, rows: DataFrame, as_sets: bool = False) -> None:
        """Store one table, replacing its earlier contents; see :meth:`write`."""
        rows = rows.select(*[f.name for f in TABLES[table][1].fields])
        if as_sets:
            rows = rows.distinct()
        _sorted(table, rows).write.mode("overwrite").parquet(self.table_path(table))

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Store ``rows``, which may be read from the table itself, as its next version."""
        first = f"{self.path}/{TABLES[table][0]}"
        number = max(_versions(self.spark, f"{first}-v*"), default=0) + 1
        _sorted(table, rows.select(*[f.name for f in TABLES[table][1].fields])).write.parquet(f"{first}-v{number}")
