"""The jobs of this package over a data folder: each takes (spark, folder) and returns a table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgraph.llm import (
    languages,
    near_duplicates,
    packing,
    page_text,
    secret_scan,
    sentencepieces,
    surrogates,
    token_files,
    vector_duplicates,
    vector_search,
)
from tillgraph.session import new_work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096: one row per piece with its place."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary())


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and report each one from what the files hold."""
    files = new_work_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), _vocabulary(), files)
    found = token_files.read_token_files(spark, files)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    spans = F.arrays_zip("kinds", "starts", "ends")

    def joined(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kinds"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learned from."""
    docs = _table(spark, folder, "documents")
    filters = languages.fit(docs.where(~_held_out()))
    found = languages.identify(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.9 or more, with each one's number of links."""
    return vector_duplicates.vector_duplicates(_table(spark, folder, "embeddings"), 0.9)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data, and what was replaced.

    The environment variable SURROGATE_KEY keeps surrogates the same from run to run. Without
    it each run draws a key that nobody knows, so no one can test guesses against the texts.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key).select("doc_id", "text", "replaced")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, decoded again as a check."""
    with open(_vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return sentencepieces.encode_documents(_table(spark, folder, "documents"), model)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    found = page_text.extract_text(pages, page_text.fit(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
