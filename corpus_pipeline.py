"""From raw documents to a tokenized training mix.

Filters toxic documents, removes exact and near duplicates, resamples the remaining documents by
source weight, and tokenizes them. Each stage is materialized as Parquet in the session's shared
directory and read back by the next, so losing an executor recomputes at most the current stage.

Stages process texts of any length without truncation and return empty output for empty input. All
but the last preserve every input column, regardless of name. Identical rows count as duplicates.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import queries
from tillwise.llm.byte_bpe import round_trip
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.toxicity import train_toxicity
from tillwise.runtime.scratch import materialize
from tillwise.runtime.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null texts are scored as empty strings. If there are no toxic training examples, all documents
    are kept.
    """
    model = train_toxicity(docs, queries.read_training_labels(spark, sf_dir))
    return model.keep_clean(docs, queries.TOXIC_FROM)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ID.

    Null texts are treated as empty strings.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest ID in each SimHash cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, including each at most three times.

    Documents with no words are dropped.
    """
    return queries.MIXTURE.apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token IDs, with digests of the IDs and the decoded text.

    Null texts produce no tokens.
    """
    encoded = round_trip(docs, queries.vocabulary_path(queries.RANK_FILE))
    return encoded.select(
        "doc_id", "n_tokens", *queries.round_trip_digests(), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tokenized mix from the documents in ``sf_dir``. An empty corpus yields no rows."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from a shell or spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
