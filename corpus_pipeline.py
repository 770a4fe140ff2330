"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a table that is written and
read again as the next stage's docs. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgraph.llm import languages, near_duplicates, packing, secret_scan
from tillgraph.session import new_work_folder

# A text that reaches less than this share of a language's usual score is not in it.
LEAST_KNOWN = 0.2


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no known language; fill in missing languages.

    Where no document has a language there is nothing to judge by, and all stay.
    """
    filters = languages.fit(docs)
    if not filters.languages:
        return docs
    least = languages.least_scores(docs, filters, LEAST_KNOWN)
    enough = F.lit(0.0)
    for language, score in least.items():
        enough = F.when(F.col("lang_pred") == language, score).otherwise(enough)
    found = languages.identify(docs, filters)
    found = found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= enough))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text by a mark; all documents stay."""
    masked = secret_scan.mask_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_identified),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
