"""Running figures over a stream of arriving transaction rows.

Rows land as Parquet files in a folder; Structured Streaming reads new files
in arrival order. Figures that count each distinct sale once keep the seen
sales in a ``BatchLog``: every batch adds those that no earlier batch had, and
the figures' changes, so the current figure of a key is the sum of its rows.
Both are plain tables, which Spark joins and spills like any other. Other
aggregates are maintained by streaming aggregation in update mode; the newest
row per key is the current figure. Nothing is dropped for lateness: no
watermark discards rows.

Checkpoints hold the source progress, and a batch run again after a stop
replaces what it wrote before, so a restart counts no row twice. Sessions from
``build_session`` keep the state of streaming aggregations in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillgraph.functions.columns import MONEY_TYPE, utc_date
from tillgraph.operators.audits import LATE_AFTER_DAYS, with_delay_days
from tillgraph.operators.clean import clean_rows, fill_all
from tillgraph.operators.graph import insert_absent
from tillgraph.schema import CLEAN_SCHEMA, LOADER_COLUMNS, PURCHASE_ROWS_SCHEMA
from tillgraph.streaming.batch_log import BatchLog, start_for_each_batch

SUM_TYPE = T.DecimalType(38, 6)


def purchase_row_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the raw-row Parquet files landing in ``folder``, oldest file first."""
    reader = spark.readStream.schema(PURCHASE_ROWS_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def new_sales(rows: DataFrame, seen: BatchLog, batch_id: int) -> DataFrame:
    """The batch's distinct filled sales that no earlier batch had, as written to ``seen``."""
    earlier = seen.read().where(F.col("batch_id") < batch_id).select(*LOADER_COLUMNS) if batch_id else None
    seen.write(insert_absent(earlier, clean_rows(rows), narrow_on="transaction_id"), batch_id)
    return seen.read().where(F.col("batch_id") == batch_id)


def _stream_sales_sums(rows: DataFrame, keys: list[str], output: str, checkpoint: str, name: str) -> StreamingQuery:
    """Purchases and exact spend per key, of the sales that are new in each batch."""
    seen, sums = BatchLog(rows.sparkSession, f"{output}/sales", CLEAN_SCHEMA), _sums_log(rows.sparkSession, output, keys)

    def add(batch: DataFrame, batch_id: int) -> None:
        sales = new_sales(batch, seen, batch_id).groupBy(*keys)
        spent = F.sum(F.col("standard_cost").cast(MONEY_TYPE)).cast(SUM_TYPE).alias("spent")
        sums.write(sales.agg(F.count(F.lit(1)).alias("purchases"), spent), batch_id)

    return start_for_each_batch(rows, add, checkpoint, name=name)


def _sums_log(spark: SparkSession, output: str, keys: list[str]) -> BatchLog:
    sums = [T.StructField("purchases", T.LongType()), T.StructField("spent", SUM_TYPE)]
    return BatchLog(spark, f"{output}/sums", T.StructType([CLEAN_SCHEMA[key] for key in keys] + sums))


def _sales_sums(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Purchases and exact spend per key over all batches."""
    changes = _sums_log(spark, output, keys).read().groupBy(*keys)
    return changes.agg(F.sum("purchases").alias("purchases"), F.sum("spent").cast(SUM_TYPE).alias("spent"))


def _update_log(aggregated: DataFrame, log: BatchLog, checkpoint: str, name: str) -> StreamingQuery:
    return start_for_each_batch(aggregated, log.write, checkpoint, name=name, output_mode="update")


# ---------------------------------------------------------------- aggregates


def stream_total_spent(rows: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Total spend and purchases per customer over distinct sales, updated after every batch."""
    return _stream_sales_sums(rows, ["customer_id"], output, checkpoint, "total_spent")


def total_spent_result(spark: SparkSession, output: str) -> DataFrame:
    return _sales_sums(spark, output, ["customer_id"]).select(
        F.col("customer_id").alias("Customer_ID"),
        F.col("spent").cast("double").alias("Total_Spent"),
        F.col("purchases").alias("Transaction_Count"),
    )


def stream_purchase_counts(rows: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Purchases per product id over distinct sales, updated after every batch."""
    return _stream_sales_sums(rows, ["product_id"], output, checkpoint, "purchase_counts")


def purchase_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return _sales_sums(spark, output, ["product_id"]).select(
        F.col("product_id").alias("Product_ID"), F.col("purchases").alias("Purchase_Count")
    )


def stream_daily_spend(rows: DataFrame, output: str, checkpoint: str) -> list[StreamingQuery]:
    """Purchases, spend and distinct customers per transaction date, late rows included.

    The sums are kept per date and customer. A late row updates its date's
    figures whenever it arrives.
    """
    return [_stream_sales_sums(rows, ["transaction_date", "customer_id"], output, checkpoint, "daily_spend")]


def daily_spend_result(spark: SparkSession, output: str) -> DataFrame:
    return _sales_sums(spark, output, ["transaction_date", "customer_id"]).groupBy("transaction_date").agg(
        F.sum("purchases").alias("purchase_count"),
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("spent").cast("double").alias("total_spent"),
    )


LATE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("max_delay_days", T.IntegerType()),
    ]
)


def stream_late_arrivals(rows: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Rows, rows more than a week late and the largest delay per UTC arrival day."""
    per_day = (
        with_delay_days(rows)
        .groupBy(utc_date("loaded_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_days") > LATE_AFTER_DAYS).alias("late_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )
    return _update_log(per_day, BatchLog(rows.sparkSession, output, LATE_SCHEMA), checkpoint, "late_arrivals")


def late_arrivals_result(spark: SparkSession, output: str) -> DataFrame:
    return BatchLog(spark, output, LATE_SCHEMA).latest(["arrival_date"])


# ---------------------------------------------------------------- emit-once events


FIRST_ARRIVAL_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields
    + [T.StructField("first_loaded_at", T.TimestampType()), T.StructField("first_source_file", T.StringType())]
)


def _first_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key once, in the first batch that holds it, with its earliest ``loaded_at`` there.

    State keeps per key the times of the first and the latest batch with a row of it. They are
    equal only in the first; a batch run again after a stop has the time it had before.
    """
    arrival = F.struct("loaded_at", "source_file")
    grouped = rows.withColumn("batch_time", F.current_timestamp()).groupBy(*keys).agg(
        F.min(arrival).alias("first"), F.min("batch_time").alias("began"), F.max("batch_time").alias("latest")
    )
    return grouped.where("began = latest").select(
        *keys, F.col("first.loaded_at").alias("first_loaded_at"), F.col("first.source_file").alias("first_source_file")
    )


def stream_first_arrivals(rows: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Each distinct filled sale once, with the time and file of its first arrival.

    The batch holding a sale's first arrival emits it with the earliest ``loaded_at``
    of its rows there (smallest file name on a tie), and it is never emitted again.
    """
    filled = fill_all(rows.select(*LOADER_COLUMNS, "source_file", "loaded_at"))
    log = BatchLog(rows.sparkSession, output, FIRST_ARRIVAL_SCHEMA)
    return _update_log(_first_rows(filled, LOADER_COLUMNS), log, checkpoint, "first_arrivals")


def first_arrivals_result(spark: SparkSession, output: str) -> DataFrame:
    return BatchLog(spark, output, FIRST_ARRIVAL_SCHEMA).read().drop("batch_id")


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_loaded_at", T.TimestampType()),
        T.StructField("first_source_file", T.StringType()),
    ]
)


def stream_new_customer_alerts(rows: DataFrame, customers: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """One alert per customer of the stream that is not a stored customer node.

    The stored customers are a static table joined to each batch; per-customer
    state makes every alert fire once, also across restarts.
    """
    unknown = rows.select("customer_id", "source_file", "loaded_at").join(
        customers.select("customer_id"), "customer_id", "left_anti"
    )
    log = BatchLog(rows.sparkSession, output, ALERT_SCHEMA)
    return _update_log(_first_rows(unknown, ["customer_id"]), log, checkpoint, "new_customer_alerts")


def new_customer_alerts_result(spark: SparkSession, output: str) -> DataFrame:
    return BatchLog(spark, output, ALERT_SCHEMA).read().drop("batch_id")
