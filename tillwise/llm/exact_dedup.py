"""Exact deduplication using an extendible hash index on shared storage.

The index has one entry per distinct text, keyed by a prefix of its SHA-256 digest. A directory
maps key ranges to buckets and splits oversized buckets so that each fits in a single task. That
task resolves collisions by chaining and byte comparison; matching hashes alone never make two
texts duplicates. Duplicates are combined map-side before the shuffle, so a group of any size
reaches its reducer as a few entries per map task.

Each batch writes the affected buckets to a new generation, followed by the directory::

    index/000001/buckets/
    index/000001/directory/

A generation is committed once its directory is complete. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, lower, substring, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.columns import as_column
from tillwise.llm.hash_directory import HashDirectory
from tillwise.llm.rows import select_rows_by_key, row_key
from tillwise.llm.texts import bytes_udf, batch_by_size, to_utf8_bytes
from tillwise.operators.combine import union_all
from tillwise.operators.joins import join_to_one
from tillwise.runtime import storage
from tillwise.runtime.figures import create_small_dataframe
from tillwise.runtime.scratch import materialize, new_scratch_dir
from tillwise.sources.parquet_folders import is_complete, write_folder

# Memory overhead per entry, excluding its text.
_ENTRY_BYTES = 256
# A map task flushes its buffered entries when they reach this size.
_MAX_AGGREGATION_BYTES = 2**26


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are duplicates if they are identical after lowercasing A-Z; null is treated
    as empty. Each group keeps its largest id, or a null id only if it has no other. Repeated rows
    with that id and text all count towards ``group_size`` and are all marked ``kept``. Other
    columns are ignored. Empty input returns no rows.
    """
    return _create_temp_index(docs).add(docs, id_col, text_col)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep exactly one full row per ``find_exact_duplicates`` group, even if rows repeat."""
    groups = _create_temp_index(docs).insert(_select_texts(docs, id_col, text_col))
    keys_to_keep = (
        groups.where("id <=> keep_id")
        .groupBy("key", "link")
        .agg(F.min("row").alias("row"))
    )
    return select_rows_by_key(docs, row_key(id_col, text_col), keys_to_keep)


@dataclass(frozen=True)
class TextIndex:
    """Hash index stored in ``folder``, with up to ``bucket_bytes`` of distinct texts per bucket.

    ``key_bytes`` must not change for a given folder. Shorter keys produce longer collision chains
    but do not affect the results.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 2**24
    key_bytes: int = 16

    def add(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Index a batch; return its rows as ``find_exact_duplicates`` would over all batches."""
        return self.insert(_select_texts(docs, id_col, text_col)).select(
            col("id").alias(id_col),
            "keep_id",
            "group_size",
            expr("id <=> keep_id").alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def insert(self, texts: DataFrame) -> DataFrame:
        """Index rows of ``id``, ``row`` and binary ``text``, and join each to its index entry."""
        size = length("text").alias("size")
        probes = materialize(self._keyed(texts).withColumn("size", size).drop("text"))
        previous = self.directory()
        generation = max(self._generations(), default=0) + 1
        affected_buckets = (
            probes.select(self._lookup(previous.buckets_of)).distinct().toArrow()
        )
        directory = previous.rewritten(affected_buckets[0].to_numpy(), generation)

        sizes = probes.select("key", "size")
        entries = texts.selectExpr("text", "id AS keep_id", "1L AS group_size")
        if previous.generations.any():
            existing = self._entries(previous).withColumn(
                "to", self._lookup(directory.generations_of)
            )
            existing = existing.where(col("to") == generation)
            sizes = sizes.union(existing.select("key", size))
            entries = entries.union(existing.select(*entries.columns))
        directory = self._split_overfull(directory, materialize(sizes.distinct()))

        buckets = _aggregate_into_buckets(entries, directory, self.key_bytes)
        buckets.write.parquet(self._path(generation, "buckets"), compression="zstd")
        slots = [(directory.local_depths.tobytes(), directory.generations.tobytes())]
        directory_df = create_small_dataframe(
            self.spark, slots, "local_depths binary, generations binary"
        )
        write_folder(directory_df, self._path(generation, "directory"))
        return self._match(texts, probes, self._buckets(generation))

    def directory(self) -> HashDirectory:
        """Load the hash directory of the latest committed generation."""
        for generation in reversed(self._generations()):
            path = self._path(generation, "directory")
            if is_complete(self.spark, path):
                depths, generations = self.spark.read.parquet(path).first()
                return HashDirectory(
                    np.frombuffer(depths, np.uint8), np.frombuffer(generations, "<i4")
                )
        return HashDirectory()

    def _split_overfull(
        self, directory: HashDirectory, sizes: DataFrame
    ) -> HashDirectory:
        """Split buckets until each fits in ``bucket_bytes``, excluding its largest entry."""
        entry_bytes = col("size").cast("bigint") + _ENTRY_BYTES
        load_factor = (F.sum(entry_bytes) - F.max(entry_bytes)) / self.bucket_bytes
        while True:
            buckets = sizes.withColumn("bucket", self._lookup(directory.buckets_of))
            loads = buckets.groupBy("bucket").agg(
                when(F.min("key") != F.max("key"), load_factor)
            )
            overfull = loads.toDF("bucket", "fill").where("fill > 1").toArrow()
            updated = directory.split(
                overfull["bucket"].to_numpy(), overfull["fill"].to_numpy()
            )
            if updated is directory:
                return directory
            directory = updated

    def _match(
        self, texts: DataFrame, probes: DataFrame, entries: DataFrame
    ) -> DataFrame:
        """Join each indexed row to its index entry.

        If a key has a single entry, all its rows have already been compared byte for byte, so
        joining on the key is enough. Texts are only read again when there are key collisions.
        """
        entry_cols = ("link", "keep_id", "group_size")
        singletons = entries.where("chain_length = 1").select("key", *entry_cols)
        key_matches = join_to_one(probes.drop("size"), singletons, "key", ["row"])
        collisions = entries.where("chain_length > 1").select("text", *entry_cols)
        if collisions.isEmpty():
            return key_matches
        lower_udf = bytes_udf(
            self.spark, lambda batch: [text.lower() for text in batch], "binary"
        )
        lowercased = texts.withColumn("text", lower_udf("text"))
        text_matches = join_to_one(lowercased, materialize(collisions), "text", ["row"])
        return key_matches.unionByName(self._keyed(text_matches).drop("text"))

    def _keyed(self, texts: DataFrame) -> DataFrame:
        digest_udf = bytes_udf(
            self.spark, lambda batch: [_digest(t.lower()) for t in batch], "binary"
        )
        hashed = texts.withColumn("digest", digest_udf("text"))
        return hashed.withColumn("key", substring("digest", 1, self.key_bytes))

    def _lookup(self, lookup_func: Callable[[Sequence[bytes]], np.ndarray]) -> Column:
        return bytes_udf(self.spark, lookup_func, "bigint")("key")

    def _entries(self, directory: HashDirectory) -> DataFrame:
        """Read the entries of all buckets referenced by the directory."""
        active = np.setdiff1d(directory.generations, [0]).tolist()
        entries = union_all(
            self._buckets(g).withColumn("written", lit(g)) for g in active
        )
        with_latest = entries.withColumn(
            "latest", self._lookup(directory.generations_of)
        )
        return with_latest.where("written = latest")

    def _buckets(self, generation: int) -> DataFrame:
        return self.spark.read.parquet(self._path(generation, "buckets"))

    def _generations(self) -> list[int]:
        return sorted(
            map(int, filter(str.isdigit, storage.list_dir(self.spark, self.folder)))
        )

    def _path(self, generation: int, subdir: str) -> str:
        return f"{self.folder}/{generation:06d}/{subdir}"


@dataclass(slots=True)
class _IndexEntry:
    text: bytes
    keep_id: Any
    group_size: int


_HashChains = dict[bytes, list[_IndexEntry]]


def _aggregate_into_buckets(
    entries: DataFrame, directory: HashDirectory, key_bytes: int
) -> DataFrame:
    """Combine duplicate texts map-side, then merge the partial results within each bucket."""
    schema = StructType.fromDDL(
        f"bucket bigint, key binary, link int, chain_length int, {entries.schema.toDDL()}"
    ).toNullable()
    record_type = pa.struct(to_arrow_schema(schema))

    def to_record_batches(chains: _HashChains) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                bucket,
                key,
                position,
                len(chain),
                entry.text,
                entry.keep_id,
                entry.group_size,
            )
            for bucket, (key, chain) in zip(
                directory.buckets_of(list(chains)), chains.items()
            )
            for position, entry in enumerate(chain)
        )
        for batch in batch_by_size(rows, lambda row: len(row[4]) + _ENTRY_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, record_type))

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chains in _merge_duplicate_entries(
            batches, key_bytes, _MAX_AGGREGATION_BYTES
        ):
            yield from to_record_batches(chains)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chains in _merge_duplicate_entries(batches, key_bytes, np.inf):
            yield from to_record_batches(chains)

    return (
        entries.mapInArrow(combine_partition, schema)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def _merge_duplicate_entries(
    batches: Iterable[pa.RecordBatch], key_bytes: int, max_bytes: float
) -> Iterator[_HashChains]:
    """Chain entries by key and merge duplicate texts, flushing the buffer at ``max_bytes``."""
    chains, buffered_bytes = defaultdict(list), 0
    for batch in batches:
        aggregates = batch["keep_id"].to_pylist(), batch["group_size"].to_pylist()
        for value, keep_id, group_size in zip(batch["text"], *aggregates):
            text = value.as_py().lower()
            chain = chains[_digest(text)[:key_bytes]]
            existing = next((entry for entry in chain if entry.text == text), None)
            if existing is None:
                chain.append(_IndexEntry(text, keep_id, group_size))
                buffered_bytes += len(text) + _ENTRY_BYTES
            else:
                existing.keep_id = max(
                    {existing.keep_id, keep_id} - {None}, default=None
                )
                existing.group_size += group_size
            if buffered_bytes >= max_bytes:
                yield chains
                chains.clear()
                buffered_bytes = 0
    yield chains


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    columns = as_column(id_col), row_key(id_col, text_col), to_utf8_bytes(text_col)
    return docs.select(*columns).toDF("id", "row", "text")


def _create_temp_index(docs: DataFrame) -> TextIndex:
    return TextIndex(
        docs.sparkSession, new_scratch_dir(docs.sparkSession, "text-index")
    )
