"""Models learned from the purchase graph with Spark ML.

* Customer segments: k-means on standardised log recency, frequency and spend.
* Cancellation model: logistic regression on sale features, scored on a
  held-out set of sales.
* Recommendations: implicit-feedback ALS on purchase counts; each customer
  gets its best-scored products among those it has not bought.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillgraph.operators.clean import clean_rows
from tillgraph.operators.network import buyer_pairs
from tillgraph.operators.reports import customer_rfm
from tillgraph.session import new_work_folder, ship_package
from tillgraph.sources.tables import PurchaseGraph

SEED = 42


# ---------------------------------------------------------------- segments


def customer_segments(graph: PurchaseGraph, segments: int = 4) -> DataFrame:
    """A segment number per customer from recency, frequency and spend (k-means)."""
    rfm = customer_rfm(graph)
    worst = rfm.agg(F.max("recency_days")).scalar()
    features = rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.coalesce(F.col("recency_days"), worst, F.lit(0)).cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=segments, seed=SEED, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary"
    )


# ---------------------------------------------------------------- cancellations


def sale_labels_and_features(rows: DataFrame) -> DataFrame:
    """One row per sale (transaction id) with a cancel label and features.

    A sale counts when it has a row with a known status; it is cancelled if
    any such row says Cancelled. Features never use the status.
    """
    clean = clean_rows(rows)
    return clean.groupBy("transaction_id").agg(
        F.max(F.when(F.col("order_status") != "nan", F.col("order_status") == "Cancelled").cast("int")).alias("label"),
        F.max(F.col("online_order").cast("double")).alias("online"),
        F.avg(F.log1p(F.greatest(F.col("list_price"), F.lit(0.0)))).alias("log_price"),
        F.avg(F.log1p(F.greatest(F.col("standard_cost"), F.lit(0.0)))).alias("log_cost"),
        F.avg(
            F.when(F.col("list_price") > 0, (F.col("list_price") - F.col("standard_cost")) / F.col("list_price"))
        ).alias("margin"),
        F.max((F.col("customer_id") == 1).cast("double")).alias("counter_sale"),
    )


def cancellation_scores(rows: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Cancel probability of each held-out sale (transaction id divisible by the modulus).

    Logistic regression on the channel, log list price, log cost, margin and
    whether the sale went to the shared counter account. Held-out labels are
    never used to fit. Per-product indicators and customer cancel history
    were tried and dropped: they over-fit and lowered held-out AUC.
    """
    sales = (
        sale_labels_and_features(rows)
        .where(F.col("label").isNotNull())
        .fillna({"margin": 0.0, "log_price": 0.0, "log_cost": 0.0, "online": 0.0})
    )
    holdout = (F.col("transaction_id") % holdout_modulus) == 0
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["online", "log_price", "log_cost", "margin", "counter_sale"], outputCol="features"
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100),
        ]
    )
    model = pipeline.fit(sales.where(~holdout))
    scored = model.transform(sales.where(holdout))
    return scored.select("transaction_id", vector_to_array("probability")[1].alias("cancel_probability"))


def holdout_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of held-out scores against their 0/1 labels (ties count half)."""
    joined = scores.join(labels.select("transaction_id", F.col("label").cast("double")), "transaction_id")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="cancel_probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(joined)


# ---------------------------------------------------------------- recommendations

# Customers and products are scored in blocks of about so many, each pair of blocks in one task.
BLOCK_ROWS = 4096
# ALS takes ids up to this one.
LARGEST_ALS_ID = (1 << 31) - 1


def _numbered(ids: DataFrame) -> DataFrame:
    """The distinct values of a one-column table, each with a ``number`` counted from 0."""
    spark, name = ids.sparkSession, ids.columns[0]
    folder, place = new_work_folder(spark, "numbered-ids"), F.monotonically_increasing_id()
    parts = ids.distinct().select(name, F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place"))
    parts.write.parquet(folder)
    parts = spark.read.schema(parts.schema).parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return parts.join(F.broadcast(starts), "part").select(name, (F.col("start") + F.col("place")).cast("int").alias("number"))


def _top_unbought(users: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best items of one block that each user of another has not bought."""
    found = {"customer_id": [], "product_id": [], "score": []}
    if len(users) and len(items):
        ids = items["product_id"].to_numpy()
        position = {item: i for i, item in enumerate(ids)}
        scores = np.stack(users["features"].to_numpy()).astype(float) @ np.stack(items["features"].to_numpy()).astype(float).T
        for customer, bought, own in zip(users["customer_id"], users["bought"], scores, strict=True):
            if bought is not None:
                own[[position[item] for item in bought if item in position]] = -np.inf
            least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
            near = np.flatnonzero((own >= least) & np.isfinite(own))
            best = near[np.lexsort((ids[near], -own[near]))[:k]]
            found["customer_id"] += [customer] * len(best)
            found["product_id"] += ids[best].tolist()
            found["score"] += own[best].tolist()
    return pd.DataFrame(found)


def recommend_products(graph: PurchaseGraph, rows: DataFrame | None = None, k: int = 10, rank: int = 16) -> DataFrame:
    """Up to ``k`` product ids per customer that it has not bought, best ALS score first.

    "Bought" covers the graph's purchases and, when given, the raw rows. Blocks of
    customers are scored against blocks of products, without those already bought,
    and each customer's best of all blocks are kept.
    """
    spark = graph.bought.sparkSession
    pairs = buyer_pairs(graph)
    als = ALS(
        rank=rank,
        implicitPrefs=True,
        userCol="customer_id",
        itemCol="product_id",
        ratingCol="weight",
        coldStartStrategy="drop",
        seed=SEED,
        maxIter=10,
        regParam=0.05,
        alpha=10.0,
    )
    rated, numbers = pairs.select("customer_id", "product_id", F.col("weight").cast("float")), {}
    largest = pairs.agg(F.max(F.abs("customer_id")).alias("customer_id"), F.max(F.abs("product_id")).alias("product_id")).first()
    for column in ("customer_id", "product_id"):
        if (largest[column] or 0) > LARGEST_ALS_ID:
            numbers[column] = _numbered(pairs.select(column))
            rated = rated.join(numbers[column], column).drop(column).withColumnRenamed("number", column)
    model = als.fit(rated)
    bought = pairs.select("customer_id", "product_id")
    if rows is not None:
        bought = bought.unionByName(rows.select("customer_id", "product_id")).distinct()
    ship_package(spark)

    def factors(learned: DataFrame, column: str) -> DataFrame:
        if column in numbers:
            return learned.join(numbers[column], F.col("id") == F.col("number")).select(column, "features")
        return learned.select(F.col("id").cast("long").alias(column), "features")

    users, items = factors(model.userFactors, "customer_id"), factors(model.itemFactors, "product_id")
    parts, blocks = (max(1, -(-table.count() // BLOCK_ROWS)) for table in (users, items))

    def block(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(blocks)).cast("int").alias("block")

    had = bought.select("customer_id", "product_id", block("product_id")).groupBy("customer_id", "block")
    had = had.agg(F.collect_list("product_id").alias("bought"))
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int").alias("part")
    asked = users.select("customer_id", "features", part, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    offered = items.select("product_id", "features", block("product_id"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    found = (
        asked.join(had, ["customer_id", "block"], "left")
        .groupBy("block", "part")
        .cogroup(offered.groupBy("block", "part"))
        .applyInPandas(lambda own, other: _top_unbought(own, other, k), "customer_id long, product_id long, score double")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("product_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("customer_id", "product_id", "rank", "score")
