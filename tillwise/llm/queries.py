"""Queries that run each corpus operator with its default settings on the tables in a directory.

The directory holds ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id,
quality, toxic) and ``embeddings.parquet`` (vec_id, embedding). The ``TOKENIZER_DIR`` environment
variable points to the vocabulary files. Results contain digests instead of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2

from tillwise.functions.columns import flag
from tillwise.llm.byte_bpe import round_trip
from tillwise.llm.exact_dedup import find_exact_duplicates
from tillwise.llm.line_dedup import dedup_lines
from tillwise.llm.mixing import Mixture
from tillwise.llm.quality import train_quality
from tillwise.llm.sharding import assign_shards, shard_for_key
from tillwise.llm.simhash import find_near_duplicates
from tillwise.llm.texts import to_utf8_bytes
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.toxicity import train_toxicity
from tillwise.llm.vector_search import top_inner_products

SHARDS = 16
TOKEN_LIMIT = 512
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIXTURE = Mixture(weights=(1, 2, 3), scale=1.0, max_copies=3)
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which must not be used for training."""
    return crc32(to_utf8_bytes("doc_id")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after adding a 17th."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(doc_metadata, SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", SHARDS + 1))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context limit."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, vocabulary_path(TOKENIZER_FILE)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify which to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1, using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        train_toxicity(docs, read_training_labels(spark, data_dir)).score(docs),
        TOXIC_FROM,
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes decoded from them."""
    encoded = round_trip(
        read_table(spark, data_dir, "documents"), vocabulary_path(RANK_FILE)
    )
    return encoded.select("doc_id", "n_tokens", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return SHA-256 expressions for the token ids and decoded bytes added by ``round_trip``."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and duplicate line counts and a digest of the remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 of all vectors by inner product for each id that is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate component."""
    docs = read_table(spark, data_dir, "documents")
    components = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        train_quality(docs, read_training_labels(spark, data_dir)).score(docs),
        GOOD_FROM,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    plan = MIXTURE.plan(read_table(spark, data_dir, "documents"))
    return plan.withColumn("taken", col("size") * col("copies")).drop("copies")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = flag(col("score") >= threshold).alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
