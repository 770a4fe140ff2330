"""Idempotent per-batch output for ``foreachBatch`` sinks, and running streams to completion.

A ``BatchLog`` is a Parquet table partitioned by ``batch_id``. Writing batch
N replaces only partition N, so when Structured Streaming re-runs a batch
after a failure (it does, with the same id and the same input) the rerun
leaves the same rows as the first attempt: output is exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillgraph.sources.graph_store import path_exists


class BatchLog:
    """Rows written per micro-batch under ``path/batch_id=N``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        columns = [f.name for f in self.schema.fields]
        rows.select(*columns).write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self) -> DataFrame:
        """All rows with their ``batch_id``."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def latest(self, keys: list[str]) -> DataFrame:
        """For a log of updated rows, the newest row of each key."""
        values = [f.name for f in self.schema.fields if f.name not in keys]
        newest = self.read().groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
        )
        return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``handler`` with a checkpoint; by default drain what is there and stop."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now and processing_time is None:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
