"""Reading uploaded files without a given schema, keeping every column they have."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgraph.functions.columns import null_missing_tokens
from tillgraph.operators.inference import infer_types, typed
from tillgraph.session import new_work_folder
from tillgraph.sources import csv_exports, workbooks
from tillgraph.sources.tables import read_table

REPORT = "source string, column_name string, file_count bigint, value_count bigint, missing_count bigint, data_type string"
_PLACE = ["source_path", "source_record"]


def table_names(columns: list[str]) -> list[str]:
    """A column name for each header name, with a number behind those that differ only in case from an earlier one."""
    taken, names = {name.lower() for name in _PLACE}, []
    for column in columns:
        name, number = column, 2
        while name.lower() in taken:
            name, number = f"{column}_{number}", number + 1
        taken.add(name.lower())
        names.append(name)
    return names


def ingest_files(
    files: DataFrame, headers: DataFrame, read: Callable[[DataFrame, list[str], list[str]], DataFrame], folder: str
) -> list[tuple[str, int, int, int, str]]:
    """Write all records of ``files`` as one typed table at ``folder``/table; describe its columns.

    ``headers`` lists each file's columns (path, column_name) and ``read`` gives the
    records' texts for a list of columns under other names. The table has every
    column that any header names, in its inferred type, and each record's place
    (source_path, source_record). The files are parsed once: their texts are stored
    at ``folder``/texts, from which types are inferred and the table is written.

    Returns (column name, files that have it, values, missing values in those
    files, type), sorted by name. Only names and counts reach the driver.
    """
    spark = files.sparkSession
    headers.write.mode("overwrite").parquet(f"{folder}/headers")
    headers = spark.read.schema("path string, column_name string").parquet(f"{folder}/headers")
    columns = sorted(row[0] for row in headers.select("column_name").distinct().collect())
    fields = [f"c{i}" for i in range(len(columns))]
    records = read(files, columns, fields).toDF(*_PLACE, *fields)
    present = records.select(*_PLACE, *[null_missing_tokens(c).alias(c) for c in fields])
    present.write.mode("overwrite").parquet(f"{folder}/texts")
    texts = spark.read.schema(present.schema).parquet(f"{folder}/texts")
    types = infer_types(texts, fields)
    texts.select(
        *_PLACE, *[typed(c, types[c][1]).alias(name) for c, name in zip(fields, table_names(columns), strict=True)]
    ).write.mode("overwrite").parquet(f"{folder}/table")
    held = texts.groupBy(F.col("source_path").alias("path")).agg(F.count(F.lit(1)).alias("records"))
    counts = headers.join(held, "path", "left").groupBy("column_name").agg(
        F.count_distinct("path").alias("files"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")
    )
    found = {row["column_name"]: row for row in counts.collect()}
    report = []
    for field, column in zip(fields, columns, strict=True):
        values, data_type = types[field]
        report.append((column, found[column]["files"], values, found[column]["records"] - values, data_type))
    return report


def schema_free_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all CSV exports and workbooks with every column they have; report each column's counts and type."""
    folder = new_work_folder(spark, "ingest")
    exports = read_table(spark, base_dir, "csv_files").select("path", "content")
    uploads = read_table(spark, base_dir, "workbook_files").select("path", "content")
    found = {
        "csv": ingest_files(exports, csv_exports.header_columns(exports), csv_exports.raw_records, f"{folder}/csv"),
        "workbook": ingest_files(
            uploads,
            workbooks.header_columns(uploads),
            lambda files, columns, names: workbooks.decode_workbooks(files, columns=columns, names=names),
            f"{folder}/workbook",
        ),
    }
    return spark.createDataFrame([(source, *row) for source, rows in found.items() for row in rows], REPORT)
