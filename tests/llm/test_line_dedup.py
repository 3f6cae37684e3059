"""Tests that line deduplication matches a single global pass, regardless of batching."""

import re

import pytest

from tests.helpers import assert_rows_equal, physical_plan
from tests.llm import corpus
from tests.llm.corpus import create_docs_df, ascii_lower, make_edge_case_rows
from tillwise.llm import definitions, line_dedup, queries
from tillwise.llm.line_dedup import LineIndex, dedup_lines

OUTPUT_COLUMNS = ("text", "n_lines", "n_dropped")


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    first_doc_ids = {}
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or first_doc_ids.setdefault(normalize(x), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_sample_matches_reference_sql(spark, exports):
    result = queries.deduplicated_lines(spark, exports)
    corpus.assert_matches_sql(result, exports, definitions.DEDUPLICATED_LINES)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("batches", [1, 3])
def test_edge_case_rows_match_reference_for_any_batch_count(odd_docs, batches):
    result = dedup_lines(odd_docs, batches=batches)
    assert_rows_equal(
        result.select("doc_id", *OUTPUT_COLUMNS),
        reference_line_dedup(make_edge_case_rows()),
    )
    corpus.assert_rows_preserved(result, odd_docs, *OUTPUT_COLUMNS)


def test_empty_input_returns_no_rows(no_docs):
    assert_rows_equal(dedup_lines(no_docs), [])


def test_runs_are_compacted_by_level_and_joined_without_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = line_dedup.write_folder

    def record_plan_and_write(df, *args):
        plans.append(physical_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(line_dedup, "write_folder", record_plan_and_write)
    rows = [
        (n, f"A line in all\nshared line {n % 7}\nits own line {n}", None)
        for n in range(24)
    ]
    index = LineIndex(spark, str(tmp_path))
    expected = list(reference_line_dedup(rows))
    for batch_id in (0, 1, 2, 3, 1, 4, 5):
        batch_slice = slice(4 * batch_id, 4 * batch_id + 4)
        result = index.add(batch_id, create_docs_df(spark, rows[batch_slice]))
        assert_rows_equal(
            result.select("doc_id", *OUTPUT_COLUMNS), expected[batch_slice]
        )
    assert [run[:3] for run in index.live()] == [(0, 3, 2), (4, 4, 0), (5, 5, 0)]
    assert len(re.findall(r"\) SortMergeJoin", plans[-1])) == 2
    assert len(re.findall(r"\) Exchange", plans[-1])) == 1


def test_interrupted_batch_can_be_retried(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    docs = corpus.create_docs_from_texts(spark, ["the same line"] * 2)
    index.add(3, docs)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_rows_equal(
        index.add(3, docs).select("doc_id", "text"), [(0, "the same line"), (1, "")]
    )
    with pytest.raises(ValueError, match="cannot follow"):
        index.add(2, docs)
