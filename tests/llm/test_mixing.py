"""Tests that source targets match iterative redistribution and are met within half a document."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.helpers import assert_rows_equal, physical_plan
from tests.llm.corpus import create_docs_df
from tillwise.llm import queries
from tillwise.llm.mixing import Mixture


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_source_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if weights[name] * words_per_weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def count_words_by_source(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += count_words(row.text)
    return sizes


def assert_near_targets(plan, docs):
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    sizes = count_words_by_source(docs_by_id.values())
    targets, plan = reference_source_targets(sizes), plan.collect()
    assert sorted(row.doc_id for row in plan) == sorted(docs_by_id)
    for source, target in targets.items():
        source_rows = [row for row in plan if docs_by_id[row.doc_id].source == source]
        rate = target / (sizes[source] or 1)
        for row in source_rows:
            assert (row.size, row.source_size) == (
                count_words(docs_by_id[row.doc_id].text),
                sizes[source],
            )
            assert row.target == pytest.approx(target)
            assert row.taken in (np.floor(rate) * row.size, np.ceil(rate) * row.size)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mixes_sample_without_python_udfs(spark, exports):
    plan = queries.source_mix(spark, exports)
    assert "Python" not in physical_plan(plan)
    assert_near_targets(plan, queries.read_table(spark, exports, "documents"))


@pytest.mark.usefixtures("as_if_large")
def test_plan_redistributes_excess_and_is_independent_of_partitioning(spark):
    counts = {"hot": 900, "B": 2, "a": 30, "": 45, "￿": 1, "\U0001f642": 70, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "w w\x0b" * (n % 17), source) for n, source in enumerate(sources)]
    docs = create_docs_df(spark, [*rows, (-1, None, "silent")])
    plan = queries.MIXTURE.plan(docs)
    assert_near_targets(plan.withColumn("taken", expr("size * copies")), docs)
    assert_rows_equal(queries.MIXTURE.plan(docs.repartition(5)), plan.collect())


def test_samples_documents_in_proportion_to_preference(spark):
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "if(id < 20000, 'web', 'spam') AS source"
    )
    mixed_df = Mixture({"web": 1}, scale=0.25, preference=expr("doc_id % 4")).apply(
        docs
    )
    sampled_counts = dict(mixed_df.groupBy(expr("doc_id % 4")).count().collect())
    assert (
        sum(sampled_counts.values()) == 6000
        and mixed_df.filter("source = 'spam'").isEmpty()
    )
    assert sampled_counts == pytest.approx({1: 1000, 2: 2000, 3: 3000}, rel=0.08)


def test_resamples_edge_case_rows_unchanged(odd_docs, no_docs):
    rows = odd_docs.collect()
    mixed_rows = queries.MIXTURE.apply(odd_docs).collect()
    assert all(
        count_words(row.text) and n <= 3 * rows.count(row)
        for row, n in Counter(mixed_rows).items()
    )
    sampled_words = count_words_by_source(mixed_rows)
    for source, target in reference_source_targets(count_words_by_source(rows)).items():
        max_doc_words = max(
            count_words(row.text) for row in rows if row.source == source
        )
        assert abs(sampled_words[source] - target) <= max_doc_words / 2
    assert_rows_equal(queries.MIXTURE.apply(no_docs), [])


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_rejects_empty_or_negative_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
