"""Cross-document line deduplication using an LSM-style index of line hashes.

Documents are processed in batches of increasing ids. Each batch's hashes are sort-merge
anti-joined against the stored runs, and the unseen hashes are written as a level 0 run. A full
level is compacted into a single run at the next level, so the number of runs to join grows
logarithmically with the history. All runs use the same bucketing and are sorted by hash, so joins
never shuffle them.

A line is identified by 128 bits of the SHA-256 of its key. With a trillion distinct lines, the
probability of any collision is below one in 10**14.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sequence,
    size,
    split,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillwise.functions.columns import as_column, unique_column_name
from tillwise.llm.rows import join_column_by_key, row_key
from tillwise.llm.texts import bytes_udf, to_utf8_bytes
from tillwise.operators.combine import union_all
from tillwise.operators.joins import join_null_safe
from tillwise.runtime import storage
from tillwise.runtime.scratch import materialize, new_scratch_dir
from tillwise.runtime.session import get_shuffle_partitions
from tillwise.sources.parquet_folders import (
    BucketSpec,
    is_complete,
    read_folder,
    write_folder,
)

_RUN_NAME = re.compile(r"(\d+)-(\d+)\.level-(\d+)\.buckets-(\d+)\.write-(\d+)")


def dedup_lines(
    docs: DataFrame,
    min_length: int = 10,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that appear in earlier documents, and add ``n_lines`` and ``n_dropped``.

    Texts are split on ``\\n``; a null or empty text counts as one empty line. A line's key is the
    line with ASCII whitespace trimmed and A-Z lowercased. Lines with a key of at least
    ``min_length`` code points are kept only in the lowest-id document containing that key, which
    keeps every occurrence. Ids must be numeric; nulls sort last, and rows that share an id count as
    one document. Every row is returned regardless of length, and empty input returns no rows. The
    two count columns are overwritten if present; other columns pass through.

    The input is processed in ``batches`` id ranges. The batch count does not affect the result.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_dir(spark, "line-runs"), min_length)
    lines = _hash_lines(docs, min_length, id_col, text_col)
    quantiles = [batch_id / batches for batch_id in range(1, batches)]
    upper_bounds = (
        sorted(set(lines.approxQuantile("id", quantiles, 0.01))) if quantiles else []
    )

    duplicates, remaining = [], lines
    for batch_id, upper_bound in enumerate(upper_bounds):
        duplicates.append(
            index.repeats(batch_id, remaining.filter(col("id") <= upper_bound))
        )
        remaining = lines.filter((col("id") > upper_bound) | col("id").isNull())
    duplicates.append(index.repeats(len(upper_bounds), remaining))
    return _drop_duplicate_lines(docs, union_all(duplicates), id_col, text_col)


class IndexRun(NamedTuple):
    """Sorted run of hashes first seen in batches ``first`` to ``last``, each with the id to keep.

    ``write`` is a folder sequence number that isolates a retry from earlier partial output.
    """

    first: int
    last: int
    level: int
    buckets: int
    write: int = 0


@dataclass(frozen=True)
class LineIndex:
    """Index of lines seen so far, stored in ``folder``. A level is compacted at ``fanout`` runs.

    Superseded runs stay on disk but are no longer joined. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    min_length: int = 10
    fanout: int = 2

    def add(
        self,
        batch_id: int,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Apply ``dedup_lines`` incrementally. Stored batches take precedence regardless of ids.

        Batch ids must increase. Replaying a batch, e.g. after a restart, returns the same rows.
        """
        lines = _hash_lines(docs, self.min_length, id_col, text_col)
        return _drop_duplicate_lines(
            docs, self.repeats(batch_id, lines), id_col, text_col
        )

    def repeats(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index new ``hash`` values and return the lines first seen under a different ``id``."""
        schema = lines.select("hash", "id").schema
        batch_run = next(
            (run for run in self._complete() if run.first == run.last == batch_id), None
        )
        if batch_run is None:
            prior_runs = self._compact(schema)
            if prior_runs and prior_runs[-1].last > batch_id:
                raise ValueError(
                    f"Batch {batch_id} cannot follow batch {prior_runs[-1].last}"
                )
            num_buckets = (
                prior_runs[0].buckets
                if prior_runs
                else get_shuffle_partitions(self.spark)
            )
            unseen = lines.groupBy("hash").agg(F.min("id").alias("id"))
            for run in prior_runs:
                seen = self._read(run, schema).select("hash")
                unseen = unseen.join(seen.hint("merge"), "hash", "left_anti")
            batch_run = self._write(
                IndexRun(batch_id, batch_id, 0, num_buckets), unseen
            )
        # Including the id in the join key avoids skew from lines that appear in most documents.
        return join_null_safe(
            lines, self._read(batch_run, schema), ["hash", "id"], "left_anti"
        )

    def live(self) -> list[IndexRun]:
        """Return the runs not yet superseded by compaction, oldest first."""
        live_runs = []
        for run in sorted(self._complete(), key=lambda run: (run.first, -run.level)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def _compact(self, schema: StructType) -> list[IndexRun]:
        """Compact every full level and return the live runs."""
        live_runs = self.live()
        level_runs = [run for run in live_runs if run.level == live_runs[-1].level]
        if len(level_runs) < max(self.fanout, 2):
            return live_runs
        merged = level_runs[0]._replace(
            last=level_runs[-1].last, level=level_runs[0].level + 1
        )
        self._write(
            merged, self.spark.read.schema(schema).parquet(*map(self._path, level_runs))
        )
        return self._compact(schema)

    def _complete(self) -> list[IndexRun]:
        matches = filter(
            None, map(_RUN_NAME.fullmatch, storage.list_dir(self.spark, self.folder))
        )
        runs = (IndexRun(*map(int, match.groups())) for match in matches)
        return [run for run in runs if is_complete(self.spark, self._path(run))]

    def _read(self, run: IndexRun, schema: StructType) -> DataFrame:
        return read_folder(
            self.spark, self._path(run), schema, BucketSpec(run.buckets, "hash")
        )

    def _write(self, run: IndexRun, hashes: DataFrame) -> IndexRun:
        run = run._replace(write=len(storage.list_dir(self.spark, self.folder)))
        write_folder(hashes, self._path(run), BucketSpec(run.buckets, "hash"))
        return run

    def _path(self, run: IndexRun) -> str:
        batch_range = f"{run.first:06d}-{run.last:06d}"
        return f"{self.folder}/{batch_range}.level-{run.level}.buckets-{run.buckets}.write-{run.write}"


def _hash_lines(
    docs: DataFrame, min_length: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``id``, ``row``, 0-based ``line`` and ``hash`` for keys of at least ``min_length``."""

    def compute_hashes(text: bytes) -> list[tuple[int, bytes]]:
        return [
            (line_number, hashlib.sha256(key).digest()[:16])
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            )
            if len(key.decode(errors="replace")) >= min_length
        ]

    return_type = "array<struct<line: int, hash: binary>>"
    hash_udf = bytes_udf(
        docs.sparkSession, lambda texts: list(map(compute_hashes, texts)), return_type
    )
    rows = docs.select(
        as_column(id_col), row_key(id_col, text_col), hash_udf(to_utf8_bytes(text_col))
    )
    return materialize(
        rows.toDF("id", "row", "lines").select("id", "row", inline("lines"))
    )


def _drop_duplicate_lines(
    docs: DataFrame, duplicates: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    drop_indices = duplicates.groupBy("row").agg(collect_set("line"))
    text = to_utf8_bytes(text_col).cast("string")
    keep_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    deduped_text = array_join(
        transform(keep_indices, lambda i: col(lines_col)[i]), "\n"
    )
    outputs = {
        text_col: coalesce(deduped_text, text),
        "n_lines": size(lines_col).cast("bigint"),
        "n_dropped": zeroifnull(array_size(dropped_col)).cast("bigint"),
    }
    joined = join_column_by_key(
        docs, row_key(id_col, text_col), drop_indices, dropped_col
    )
    return (
        joined.withColumn(lines_col, split(text, "\n"))
        .withColumns(outputs)
        .drop(dropped_col, lines_col)
    )
