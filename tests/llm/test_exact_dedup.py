"""Tests for extendible-hash exact deduplication against a dict-based reference."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_sql,
    create_docs_df,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
)
from tillwise.llm import definitions, exact_dedup, hash_directory, queries
from tillwise.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillwise.llm.hash_directory import HashDirectory


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[ascii_lower(text)].append(doc_id)
    for doc_id, text, _ in rows:
        ids = groups[normalized := ascii_lower(text)]
        keep_id = max(set(ids) - {None}, default=None)
        yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
            normalized.encode()
        ).hexdigest()


def test_sample_matches_reference_sql(spark, exports):
    result = queries.exact_duplicates(spark, exports)
    assert_matches_sql(result, exports, definitions.EXACT_DUPLICATES)


@pytest.mark.usefixtures("as_if_large")
def test_groups_edge_case_rows(odd_docs, no_docs):
    assert_rows_equal(
        find_exact_duplicates(odd_docs), reference_exact_dedup(make_edge_case_rows())
    )
    assert_rows_equal(find_exact_duplicates(no_docs), [])


def test_keeps_one_complete_row_per_group(odd_docs):
    rows = odd_docs.collect()
    reference_rows = reference_exact_dedup([row[:3] for row in rows])
    expected = {
        row for row, reference_row in zip(rows, reference_rows) if reference_row[3]
    }
    assert_rows_equal(drop_exact_duplicates(odd_docs), expected)


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    rows = [(n, f"{'Text' if n % 2 else 'tEXT'} {n % 701}", None) for n in range(1500)]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=600, key_bytes=1)
    assert_rows_equal(
        index.add(create_docs_df(spark, rows)), reference_exact_dedup(rows)
    )
    assert (
        spark.read.parquet(str(tmp_path / "000001" / "buckets"))
        .where("link > 2")
        .count()
        > 0
    )


def test_batches_split_buckets_and_rewrite_only_affected_buckets(spark, tmp_path):
    rows = [
        (n, generate_text(0 if n % 3 == 0 else n % 250, 30), None) for n in range(602)
    ]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=4000)
    depths = []
    for start, end in ((0, 50), (50, 600), (600, 601), (601, 602)):
        result = index.add(create_docs_df(spark, rows[start:end]))
        assert_rows_equal(result, list(reference_exact_dedup(rows[:end]))[start:])
        depths.append(index.directory().depth)
        if end == 600:
            # Simulate partial output from a batch interrupted before writing its hash directory.
            (tmp_path / "000003" / "buckets").mkdir(parents=True)
    assert 0 < depths[0] < depths[1]

    entries = spark.read.parquet(str(tmp_path / "000002" / "buckets")).toPandas()
    sizes = (entries.text.map(len) + exact_dedup._ENTRY_BYTES).groupby(entries.bucket)
    assert (sizes.sum() - sizes.max()).max() <= 4000
    assert (
        spark.read.parquet(str(tmp_path / "000005" / "buckets"))
        .toPandas()
        .bucket.nunique()
        == 1
    )


def test_directory_doubles_only_when_splitting_single_slot_bucket(monkeypatch):
    keys = [bytes([first_byte]) for first_byte in range(0, 256, 32)]
    directory = HashDirectory().split(np.array([1]), np.array([1.5]))
    directory = directory.split(np.array([3]), np.array([3.0]))
    assert (directory.depth, list(directory.buckets_of(keys))) == (
        3,
        [2, 2, 2, 2, 12, 13, 14, 15],
    )
    directory = directory.split(np.array([2]), np.array([1.1]))
    assert (directory.depth, list(directory.buckets_of(keys))) == (
        3,
        [4, 4, 5, 5, 12, 13, 14, 15],
    )

    monkeypatch.setattr(hash_directory, "MAX_DEPTH", 5)
    assert directory.split(np.array([4]), np.array([1e9])).depth == 5
