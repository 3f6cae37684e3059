"""Tests for rendezvous sharding: weighted sizes, minimal reassignment and contiguous slots."""

import zlib
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, physical_plan
from tests.llm.corpus import assert_rows_preserved
from tillwise.llm import queries
from tillwise.llm.sharding import (
    assign_shards,
    find_reassigned_records,
    shard_for_key,
    write_shards,
)
from tillwise.runtime.session import settings

NUM_ROWS = 20_000


@pytest.fixture
def ids(spark):
    return spark.range(NUM_ROWS).toDF("doc_id")


def assert_contiguous_slots(pdf):
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shard_sizes_are_proportional_to_weights(ids):
    weights = {3: 1.0, 7: 2.0, 100: 5.0}
    sizes = dict(ids.groupBy(shard_for_key("doc_id", weights)).count().collect())
    assert sizes == pytest.approx(
        {n: NUM_ROWS * weight / 8 for n, weight in weights.items()}, rel=0.06
    )


def test_adding_shard_reassigns_only_its_share_of_records(ids):
    reassigned_counts = Counter(
        row.new_shard for row in find_reassigned_records(ids, 16, 17).collect()
    )
    assert reassigned_counts == pytest.approx({16: NUM_ROWS / 17}, rel=0.1)


def test_removing_or_reweighting_shard_moves_no_records_between_other_shards(ids):
    assert {
        row.old_shard for row in find_reassigned_records(ids, 3, {0: 1, 2: 1}).collect()
    } == {1}
    assert {
        row.new_shard
        for row in find_reassigned_records(ids, 3, {0: 1, 1: 1, 2: 3}).collect()
    } == {2}


@pytest.mark.usefixtures("as_if_large")
def test_slots_are_independent_of_partitioning_and_shards_span_tasks(spark, ids):
    sharded_df = assign_shards(ids, 2)
    assert_contiguous_slots(sharded_df.toPandas())
    assert (
        sharded_df.selectExpr("shard", "spark_partition_id()").distinct().count() == 16
    )
    expected = sharded_df.collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(assign_shards(ids.repartition(5), 2), expected)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_maps_to_one_shard_across_multiple_tasks(ids):
    sharded_df = assign_shards(ids.selectExpr("doc_id", "'hot' AS host"), 4, key="host")
    pdf = sharded_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert (pdf.shard.nunique(), pdf.task.nunique() > 4) == (1, True)
    assert_contiguous_slots(pdf)


def test_null_and_duplicate_keys_get_same_shard_and_distinct_slots(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 4)
    assert_rows_preserved(sharded_df, odd_docs, "shard", "slot")
    pdf = sharded_df.toPandas()
    assert_contiguous_slots(pdf)
    assert (pdf.groupby("doc_id", dropna=False).shard.nunique() == 1).all()
    assert assign_shards(no_docs, 4).isEmpty()


@pytest.mark.parametrize("shards", [0, {0: 0.0}, {0: float("nan")}])
def test_rejects_invalid_shard_count_or_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", shards)


def test_writes_one_partition_directory_per_shard(spark, ids, tmp_path):
    write_shards(ids, str(tmp_path / "out"), 3)
    shard_df = spark.read.parquet(str(tmp_path / "out" / "shard=1"))
    assert_rows_equal(shard_df, ids.where(shard_for_key("doc_id", 3) == 1).collect())


def test_shards_sample_without_python_udfs(spark, exports):
    result = queries.document_shards(spark, exports)
    assert "Python" not in physical_plan(result)
    pdf = result.join(
        queries.read_table(spark, exports, "documents"), "doc_id"
    ).toPandas()
    assert_contiguous_slots(pdf)
    assert ((pdf.grown_shard == pdf.shard) | (pdf.grown_shard == 16)).all()
    assert list(pdf["size"]) == [len(text.encode()) + 1 for text in pdf.text]
    assert list(pdf.text_crc32) == [zlib.crc32(text.encode()) for text in pdf.text]
