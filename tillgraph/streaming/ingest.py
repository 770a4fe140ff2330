"""Continuous loading: raw rows, CSV exports and workbooks into the purchase graph as they land.

Each micro-batch is loaded with the same insert-if-absent loader as a batch
load. Because a load only appends what is absent, a batch that Structured
Streaming re-runs after a failure adds nothing twice, and the checkpoint
makes sure every landed file is taken exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillgraph.operators import conform as conform_ops
from tillgraph.plans.files import load_uploads
from tillgraph.plans.loads import load_batch
from tillgraph.schema import EXPORT_COLUMNS
from tillgraph.sources import workbooks
from tillgraph.sources.graph_store import GraphStore
from tillgraph.streaming.batch_log import BatchLog, start_for_each_batch

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def stream_graph_load(rows: DataFrame, store: GraphStore, checkpoint: str, match: str = "variant") -> StreamingQuery:
    """Merge every batch of arriving raw rows into the stored graph, nodes before edges.

    With ``match="variant"`` the final graph does not depend on batch
    boundaries. With the default fan-out a batch links to the variants
    stored so far, like a batch load.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_batch(store, batch, match=match)

    return start_for_each_batch(rows, load, checkpoint, name=f"graph_load_{match}")


def csv_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of CSV export files landing in ``folder`` (and its subfolders) as ``path, content`` rows."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def stream_csv_to_graph(
    files: DataFrame, store: GraphStore, quarantine: str, checkpoint: str, match: str = "variant"
) -> StreamingQuery:
    """Load each landed CSV export into the graph, quarantining failing records.

    Quarantined fields go to a ``BatchLog`` (path, record number, column, raw
    value, problem), written before the batch's graph load. Each file is parsed once.
    """
    log = BatchLog(files.sparkSession, quarantine, conform_ops.PROBLEM_SCHEMA)

    def load(batch: DataFrame, batch_id: int) -> None:
        load_uploads(store, log.batch_path(batch_id), exports=batch, match=match)

    return start_for_each_batch(files, load, checkpoint, name="csv_to_graph")


def workbook_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of workbook files landing in ``folder`` and its subfolders."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


WORKBOOK_ROWS_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("sheet_row", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
)
WORKBOOK_ERRORS_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("error", T.StringType())])


def stream_workbook_ingest(files: DataFrame, output: str, errors: str, checkpoint: str) -> StreamingQuery:
    """Convert each uploaded workbook to CSV rows once; unreadable workbooks are reported and skipped."""
    spark = files.sparkSession
    rows_log = BatchLog(spark, output, WORKBOOK_ROWS_SCHEMA)
    errors_log = BatchLog(spark, errors, WORKBOOK_ERRORS_SCHEMA)

    def convert(batch: DataFrame, batch_id: int) -> None:
        decoded = workbooks.decode_workbooks(batch, on_error="report").persist()
        try:
            errors_log.write(decoded.where(F.col("error").isNotNull()), batch_id)
            rows_log.write(decoded.where(F.col("error").isNull()), batch_id)
        finally:
            decoded.unpersist()

    return start_for_each_batch(files, convert, checkpoint, name="workbook_ingest")


def workbook_rows_result(spark: SparkSession, output: str) -> DataFrame:
    return BatchLog(spark, output, WORKBOOK_ROWS_SCHEMA).read().drop("batch_id")


def workbook_errors_result(spark: SparkSession, errors: str) -> DataFrame:
    return BatchLog(spark, errors, WORKBOOK_ERRORS_SCHEMA).read().drop("batch_id")
