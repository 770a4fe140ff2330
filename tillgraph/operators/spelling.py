"""Mending misspelt brands, so that typing errors don't multiply a product's variants.

Within a product id, two brand texts belong together when they are equal but for
case and outer white space, or, from four characters on, one inserted, left-out or
replaced character apart. Texts one edit apart share at least one text that lacks a
character of each, so an equi-join of those finds all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgraph.operators.audits import fold_brand
from tillgraph.operators.components import connected_components
from tillgraph.session import ship_package

LEAST_LENGTH = 4


def _shortened() -> Column:
    """``norm`` itself and each text that lacks one of its characters."""
    places = F.sequence(F.lit(1), F.length("norm"))
    without = F.transform(places, lambda i: F.concat(F.left("norm", i - 1), F.substring("norm", i + 1, F.length("norm"))))
    return F.array_distinct(F.concat(F.array("norm"), without))


def brand_repairs(rows: DataFrame) -> DataFrame:
    """(product_id, brand, repaired) for every brand text of filled rows.

    ``repaired`` is the text of its group with the most distinct sales, the
    smallest by code point of several. Chains of similar texts are one group.
    """
    ship_package(rows.sparkSession)
    texts = rows.groupBy("product_id", "brand").agg(F.count_distinct("transaction_id").alias("sales"))
    texts = texts.withColumn("norm", fold_brand("brand"))
    texts = texts.withColumn("node", F.concat_ws(":", "product_id", "norm"))
    long = texts.where(F.length("norm") >= LEAST_LENGTH).select("product_id", "norm", "node").distinct()
    keyed = long.select("*", F.explode(_shortened()).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    similar = F.levenshtein(F.col("a.norm"), F.col("b.norm"), 1) == 1
    same_key = (F.col("a.product_id") == F.col("b.product_id")) & (F.col("a.key") == F.col("b.key"))
    links = a.join(b, same_key & (F.col("a.norm") < F.col("b.norm")) & similar).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    texts = texts.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    best = texts.groupBy("component").agg(F.min(F.struct((-F.col("sales")).alias("less"), "brand")).alias("best"))
    return texts.join(best, "component").select("product_id", "brand", F.col("best.brand").alias("repaired"))


def repair_brands(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Filled rows with every brand text replaced by its repaired one."""
    repaired = rows.join(repairs, ["product_id", "brand"], "left").withColumn("brand", F.coalesce("repaired", "brand"))
    return repaired.select(*rows.columns)
