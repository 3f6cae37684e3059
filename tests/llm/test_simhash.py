"""Tests for SimHash fingerprints and anchor-based matching against brute-force references."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_rows_equal
from tests.llm.corpus import LONG_TEXTS, ascii_lower, make_edge_case_rows
from tillwise.llm import queries
from tillwise.llm.components import connected_components, to_star_edges
from tillwise.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_fingerprint,
    link_fingerprints,
)
from tillwise.runtime.figures import create_small_dataframe


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + shingle_size]), 42).intdigest()
        for n in starts
    ]
    bit_counts = [np.sum(np.array(hashes, np.uint64) >> bit & 1) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_components(fingerprints, max_distance):
    """Map each distinct fingerprint to its connected component by pairwise Hamming distance."""
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in itertools.combinations(list(groups), 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_near_dedup(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_components([value for _, value in fingerprints], 3)
    for doc_id, value in fingerprints:
        ids = {
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value]
        } - {None}
        yield doc_id, value, min(ids, default=None)


def collect_components(labels):
    return {
        frozenset(nodes) for _, nodes in labels.toPandas().groupby("component").node
    }


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(length):
    long_texts = ["x" * 70_000 + " y", ("z" * 70_000 + " ") * 6, *LONG_TEXTS.values()]
    for text in [row[1] or "" for row in make_edge_case_rows()] + long_texts:
        assert compute_fingerprint(text.encode(), length) == reference_fingerprint(
            text, length
        )


def test_sample_groups_match_all_pairs_reference(spark, exports):
    docs = (
        queries.read_table(spark, exports, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (n, f"{value % 2**64:016x}", group)
        for n, value, group in reference_near_dedup(docs)
    ]
    assert_rows_equal(queries.near_duplicates(spark, exports), expected)


def test_groups_edge_case_rows(odd_docs, no_docs):
    assert_rows_equal(
        find_near_duplicates(odd_docs), reference_near_dedup(make_edge_case_rows())
    )
    assert_rows_equal(find_near_duplicates(no_docs), [])


def test_keeps_one_complete_row_per_group(odd_docs):
    rows = odd_docs.collect()
    expected = {
        row
        for row, (n, _, group) in zip(rows, reference_near_dedup(rows))
        if n == group
    }
    assert_rows_equal(drop_near_duplicates(odd_docs), expected)


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(1, 8192), (3, 8192), (3, 16), (4, 8192)]
)
def test_finds_all_matches_with_skewed_anchors(spark, distance, slice_rows):
    rng = random.Random(distance)

    def flip_random_bits(centre, num_bits):
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    neighbours = [
        flip_random_bits(centre, rng.randint(distance, distance + 1))
        for centre in centres
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(2, 5)) for _ in range(300)
    ]
    fingerprints = set(
        map(signed, [*centres, *neighbours, *dense_cluster, 0, 2**31, 2**63, 2**64 - 1])
    )
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    expected = {
        group
        for group in reference_components(fingerprints, distance).values()
        if len(group) > 1
    }
    assert (
        collect_components(link_fingerprints(fingerprints_df, distance, slice_rows))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1500)]
        + [(-5, -5)]
    )
    labels = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint").repartition(8)
    )
    assert collect_components(labels) == set(
        map(frozenset, [range(301), range(1000, 1500), [-5]])
    )


def test_dense_component_reduces_to_one_star_edge_per_node():
    (star_edges,) = to_star_edges(
        [np.array(list(itertools.combinations(range(200), 2))).T]
    )
    assert (len(star_edges), len(set(star_edges["centre"].to_pylist()))) == (200, 1)
