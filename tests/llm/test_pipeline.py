"""Tests for each pipeline stage on the previous stage's output. The toxic word is made up."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal
from tests.llm.corpus import create_docs_df, ascii_lower, generate_text
from tillwise.llm import queries
from tillwise.runtime.figures import create_small_dataframe
from tillwise.runtime.scratch import materialize


def write_tables(data_dir, docs, label_rows):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = create_small_dataframe(
        docs.sparkSession, label_rows, "doc_id bigint, toxic int"
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, odd_docs, tmp_path_factory):
    """Collect the input rows and each stage's output rows, keyed by stage name."""
    ids = range(1000, 1200)
    rows = [(n, generate_text(n, 60) + " zorchwig" * (n % 4 == 0), "web") for n in ids]
    article = generate_text("article", 5000)
    rows += [
        (2000, article, "web"),
        (2001, article.upper(), "web"),
        (2002, f"{article} ps", "web"),
    ]
    docs = odd_docs.unionByName(create_docs_df(spark, rows), allowMissingColumns=True)
    label_rows = [(n, int(n % 4 == 0)) for n in ids[:150]] + [(None, 1), (0, None)]
    data_dir = write_tables(tmp_path_factory.mktemp("corpus"), docs, label_rows)

    docs = queries.read_table(spark, data_dir, "documents")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_toxicity_filter_removes_only_toxic_documents(outputs):
    clean_rows = [row for row in outputs["input"] if "zorchwig" not in (row.text or "")]
    assert Counter(outputs["toxicity"]) == Counter(clean_rows)


def test_exact_dedup_keeps_one_row_per_text(outputs):
    texts = sorted(ascii_lower(row.text) for row in outputs["exact_dedup"])
    assert texts == sorted({ascii_lower(row.text) for row in outputs["toxicity"]})
    assert set(outputs["exact_dedup"]) < set(outputs["toxicity"])


def test_removes_near_duplicates_and_keeps_unrelated_documents(outputs):
    dropped_rows = set(outputs["exact_dedup"]) - set(outputs["simhash_near_dedup"])
    assert {row.doc_id for row in dropped_rows if row.source == "web"} == {2002}
    assert set(outputs["simhash_near_dedup"]) < set(outputs["exact_dedup"])


def test_mixing_upsamples_some_documents_and_drops_others(outputs):
    assert set(outputs["mixing"]) < set(outputs["simhash_near_dedup"])
    assert max(Counter(outputs["mixing"]).values()) == 3


def test_encoded_rows_decode_to_original_text(outputs):
    digests = (
        (r.doc_id, hashlib.sha256(r.text.encode()).hexdigest())
        for r in outputs["mixing"]
    )
    assert Counter(
        (r.doc_id, r.decoded_sha256) for r in outputs["byte_bpe"]
    ) == Counter(digests)


def test_empty_corpus_returns_no_rows(spark, no_docs, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_tables(tmp_path, no_docs, [])), []
    )
