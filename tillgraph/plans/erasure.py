"""Erasing customers who ask for it from a data folder: graph, raw rows and uploaded files."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgraph.functions.columns import whole_number
from tillgraph.session import ship_package
from tillgraph.sources import csv_exports, workbook_edits, workbooks
from tillgraph.sources.tables import read_table, table_path

# Tables with a customer_id column, and what the report calls their rows.
ROW_TABLES = {"customer_nodes": "node_rows", "bought_edges": "edge_rows", "purchase_rows": "raw_rows"}
FILE_TABLES = {"csv_files": "csv_records", "workbook_files": "workbook_rows"}


def _file_key() -> Column:
    """Path and digest: files of one path are still told apart, and errors name the path."""
    return F.concat_ws(" ", "path", F.sha2(F.col("content").cast("binary"), 256))


def _file_customers(files: DataFrame, table: str) -> DataFrame:
    """(file, number, customer_id) of every record or sheet row that names a customer."""
    keyed = files.select(_file_key().alias("path"), "content")
    if table == "csv_files":
        found = csv_exports.raw_records(keyed, ["customer_id"]).withColumnRenamed("record_number", "number")
    else:
        found = workbooks.decode_workbooks(keyed, columns=["customer_id"]).withColumnRenamed("sheet_row", "number")
    customer = whole_number("customer_id").alias("customer_id")
    return found.select(F.col("path").alias("file"), F.col("number").cast("long"), customer).where("customer_id is not null")


def customers_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer_id that the graph, the raw rows or a file names, once."""
    ids = [read_table(spark, base_dir, table).select("customer_id") for table in ROW_TABLES]
    ids += [_file_customers(read_table(spark, base_dir, table), table).select("customer_id") for table in FILE_TABLES]
    return reduce(DataFrame.union, ids).where("customer_id is not null").distinct()


def _rewritten(files: DataFrame, erased: DataFrame, table: str) -> DataFrame:
    """``files`` without the ``erased`` (file, number); the content of other files is not touched."""
    ship_package(files.sparkSession)
    cut: Callable = csv_exports.without_records if table == "csv_files" else workbook_edits.without_rows
    kind = files.schema["content"].dataType

    @F.pandas_udf(kind)
    def without(contents: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([c if n is None else cut(c, set(n)) for c, n in zip(contents, numbers)], dtype=object)

    numbers = erased.groupBy(F.col("file").alias("_file")).agg(F.collect_set("number").alias("_numbers"))
    joined = files.join(numbers, _file_key() == F.col("_file"), "left")
    joined = joined.withColumn("content", without("content", "_numbers"))
    if "length" in files.columns:
        length = F.when(F.col("_numbers").isNull(), F.col("length")).otherwise(F.octet_length("content"))
        joined = joined.withColumn("length", length.cast(files.schema["length"].dataType))
    return joined.select(*files.columns)


def erase_customers(spark: SparkSession, base_dir: str, requests: DataFrame, destination: str) -> DataFrame:
    """Write a data folder's five tables to ``destination`` without the customers in ``requests``.

    ``requests`` has a ``customer_id`` column; repeats and unknown ids do no harm.
    Removed are the customers' nodes, edges and raw rows, their records in CSV
    exports and their rows on the transaction sheet of workbooks. Product nodes,
    rows without a customer and files that name none of the customers stay as
    they are. ``destination`` must be new: nothing is replaced, and the old folder
    is left for its keeper to delete.

    Returns what ``destination``'s table ``erasure_report`` holds: one row per
    customer found, with the number of rows removed from each table.
    """
    requests = requests.select(F.col("customer_id").cast("long")).distinct()
    tables = {table: read_table(spark, base_dir, table) for table in [*ROW_TABLES, *FILE_TABLES]}
    erased = {
        table: _file_customers(tables[table], table).join(requests, "customer_id", "left_semi").persist()
        for table in FILE_TABLES
    }
    names = ROW_TABLES | FILE_TABLES
    mentions = [(erased.get(t, tables[t])).select("customer_id", F.lit(name).alias("source")) for t, name in names.items()]
    # Counted before the join with the requests: a customer with very many rows is then one row.
    counts = [F.count_if(F.col("source") == name).alias(name) for name in names.values()]
    report = reduce(DataFrame.union, mentions).groupBy("customer_id").agg(*counts)
    report.join(requests, "customer_id", "left_semi").write.parquet(table_path(destination, "erasure_report"))

    for table in ROW_TABLES:
        kept = tables[table].join(requests, "customer_id", "left_anti").select(*tables[table].columns)
        kept.write.parquet(table_path(destination, table))
    for table in FILE_TABLES:
        _rewritten(tables[table], erased[table], table).write.parquet(table_path(destination, table))
        erased[table].unpersist()
    return read_table(spark, destination, "erasure_report")
