"""A warehouse of named, merge-on-read Parquet tables under one folder.

Overwriting a Parquet folder in place leaves the table unreadable if the job fails midway. Instead,
each write goes to a new numbered folder and is committed by its success marker::

    dim_orders/000001.replace/
    dim_orders/000002.upsert.key-order_id/
    dim_orders/000003.upsert.key-order_id/
    dim_orders/000004.upsert.key-order_id.since-2/

A table consists of its last committed ``replace`` (the base) plus later commits (the deltas). Write
cost is therefore proportional to the changed rows, and previously read DataFrames stay valid.
Accumulated deltas are merged together, like 2 and 3 into 4 above; only ``compact`` rewrites a whole
table. Each table supports a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwise.functions.columns import quoted
from tillwise.operators.combine import union_all, union_labelled
from tillwise.operators.joins import is_broadcastable, join_null_safe
from tillwise.operators.screening import may_match, may_be_duplicate
from tillwise.runtime import storage
from tillwise.runtime.figures import create_small_dataframe
from tillwise.runtime.threads import parallel_map
from tillwise.sources.parquet_folders import (
    BucketSpec,
    delete_folder_if_owned,
    is_complete,
    mark_complete,
    read_folder,
    write_folder,
)

_FOLDER_NAME_PATTERN = re.compile(
    r"(\d+)\.(replace|append|upsert)(?:\.key-(\w+))?(?:\.since-(\d+))?"
    r"(?:\.buckets-(\d+)-(\w+))?(?:\.tag-([\w-]+))?"
)


class MissingTableError(LookupError):
    """Raised when the warehouse has no committed table with the given name."""


class _Commit(NamedTuple):
    number: int
    path: str
    mode: str
    key: str | None
    since: int
    buckets: BucketSpec | None
    tag: str | None

    @classmethod
    def at(cls, root: str, match: re.Match) -> _Commit:
        number, mode, key, since, num_buckets, bucket_column, tag = match.groups()
        buckets = BucketSpec(int(num_buckets), bucket_column) if num_buckets else None
        return cls(
            int(number),
            f"{root}/{match[0]}",
            mode,
            key,
            int(since or number),
            buckets,
            tag,
        )


def _drop_superseded_rows(df: DataFrame, upserts_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key was upserted in a later commit (a higher ``_write``)."""
    latest_df = upserts_df.groupBy(col(key).alias("_key")).agg(
        F.max("_write").alias("_last")
    )
    is_superseded = col(key).eqNullSafe(col("_key")) & (col("_write") < col("_last"))
    return df.join(latest_df, is_superseded, "left_anti")


# A table snapshot, represented by its commits, oldest first.
Version = tuple[_Commit, ...]


@dataclass(frozen=True)
class Warehouse:
    """Manage the tables in ``folder``. Tables prefixed with ``_`` are hidden from listings.

    A write may include a ``tag`` (letters, digits, ``_`` and ``-``) so that a restarted job can
    detect work it has already committed. Deltas are merged once ``merge_after`` consecutive ones
    share a mode and key. Superseded commits are retained unless ``keep_superseded`` is set, in
    which case each write calls ``expire`` with that value.
    """

    spark: SparkSession
    folder: str
    merge_after: int = 10
    keep_superseded: int | None = None

    def tables(self) -> list[str]:
        """List the names of the stored tables, excluding hidden ones."""
        names = storage.list_dir(self.spark, self.folder)
        return [name for name in names if not name.startswith("_") and self.has(name)]

    def has(self, table: str) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._current(table))

    def last_tag(self, table: str) -> str | None:
        """Return the tag of the table's latest completed commit, if any."""
        commits = self._current(table)
        return commits[-1].tag if commits else None

    def read(
        self, table: str, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table's current snapshot, optionally filtered by ``prefilter``.

        Use ``prefilter`` to push down semi joins, which Spark would otherwise run only after
        resolving upserts across the whole table.
        """
        return self._applied(self.version(table), prefilter)

    def version(self, table: str) -> Version:
        """Return the table's current version, for later use as a baseline in ``changes``."""
        commits = self._current(table)
        if not commits:
            raise MissingTableError(f"{self.folder} has no table {table}")
        return tuple(commits)

    def changes(self, table: str, since: Version) -> tuple[DataFrame, DataFrame]:
        """Return the rows replaced after version ``since`` and the current rows written after it.

        A row rewritten with the same values appears in both. The version must not have expired.
        """
        commits = self.version(table)
        deltas = commits[len(since) :]
        keys = list({commit.key for commit in deltas if commit.key})
        if commits[: len(since)] != since or len(keys) > 1:
            return self._applied(since), self._applied(commits)
        empty_df = self._applied(since[:1]).limit(0)
        written_df = self._applied(deltas) if deltas else empty_df
        if not keys:
            return empty_df, written_df
        upserted_keys = union_all(
            self._applied([c]).select(*keys) for c in deltas if c.key
        )
        candidates_df = self._applied(since).filter(may_match(upserted_keys))
        return (
            join_null_safe(candidates_df, upserted_keys, keys, "left_semi"),
            written_df,
        )

    def create(self, table: str, schema: str | StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.replace(table, create_small_dataframe(self.spark, [], schema))

    def replace(
        self,
        table: str,
        df: DataFrame,
        tag: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Overwrite the table with ``df``. Later deltas disable bucketing until compaction."""
        write_folder(df, self._next_path(table, "replace", tag, buckets), buckets)
        self._tidy(table)

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``, creating the table if needed. Empty, untagged deltas are discarded."""
        self._change(table, df, "append", tag)

    def upsert(
        self, table: str, df: DataFrame, key: str, tag: str | None = None
    ) -> None:
        """Write ``df`` like ``append``, replacing all stored rows with the same key (null-safe)."""
        self._change(table, df, f"upsert.key-{key}", tag)

    def compact(self, table: str) -> str:
        """Merge any deltas into a new base and return the path of its plain Parquet folder."""
        df, (base, *deltas) = self.read(table), self._current(table)
        if deltas:
            self.replace(table, df, deltas[-1].tag, base.buckets)
        return self._current(table)[0].path

    def superseded(self, table: str) -> list[str]:
        """List the superseded folders, oldest first. New readers will not open them."""
        active = self._current(table)
        older = [
            c for c in self._writes(table) if active and c.number < active[-1].number
        ]
        return [commit.path for commit in older if commit not in active]

    def expire(self, table: str, retain_last: int = 0) -> None:
        """Delete superseded folders, but only those written by this application.

        The newest ``retain_last`` folders are kept for readers that may still be using them.
        """
        for path in self.superseded(table)[: -retain_last or None]:
            delete_folder_if_owned(self.spark, path)

    def inventory(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of every listed table."""
        tables = parallel_map(self.spark, self.tables(), self.read)
        if not tables:
            return create_small_dataframe(
                self.spark, [], "table_name string, row_count bigint"
            )
        count = F.count("*").alias("row_count")
        return union_labelled(
            {name: df.agg(count) for name, df in tables.items()}, "table_name"
        )

    def register_views(self) -> None:
        """Register each listed table as a temporary view of the same name for ``spark.sql``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def _writes(self, table: str) -> list[_Commit]:
        """List all commits, including incomplete ones, oldest first."""
        root = f"{self.folder}/{table}"
        matches = filter(
            None,
            map(_FOLDER_NAME_PATTERN.fullmatch, storage.list_dir(self.spark, root)),
        )
        return sorted(_Commit.at(root, match) for match in matches)

    def _current(self, table: str) -> list[_Commit]:
        """List the completed commits in the current snapshot, oldest first."""
        active = []
        for commit in reversed(self._writes(table)):
            is_merged = active and commit.number >= active[0].since
            if not is_merged and is_complete(self.spark, commit.path):
                active.insert(0, commit)
                if commit.mode == "replace":
                    break
        return active

    def _applied(
        self,
        commits: Sequence[_Commit],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the commits and resolve upserts, without shuffling rows no upsert can replace."""
        schema = self.spark.read.parquet(commits[0].path).schema
        scans = {c: read_folder(self.spark, c.path, schema, c.buckets) for c in commits}
        commit_dfs = {
            c: scan.withColumn("_write", lit(c.number)) for c, scan in scans.items()
        }
        df = union_all(commit_dfs.values())
        if prefilter:
            df = prefilter(df)
        for key in sorted({commit.key for commit in commits[1:] if commit.key}):
            upsert_commits = [commit for commit in commits[1:] if commit.key == key]
            upserts_df = union_all(commit_dfs[commit] for commit in upsert_commits)
            if prefilter or is_broadcastable(upserts_df.select(key)):
                df = _drop_superseded_rows(df, upserts_df, key)
                continue
            base_df, *delta_dfs = commit_dfs.values()
            delta_keys = union_all(delta_dfs).select(key, "_write")
            base_keys = base_df.filter(may_match(upserts_df.select(key))).select(
                key, "_write"
            )
            maybe_dup = may_be_duplicate(delta_keys.union(base_keys), across="_write")
            maybe_stale = maybe_dup & (col("_write") < upsert_commits[-1].number)
            live_df = _drop_superseded_rows(
                df.filter(maybe_stale), upserts_df.filter(maybe_dup), key
            )
            df = df.filter(~maybe_stale).union(live_df)
        return df.drop("_write")

    def _change(self, table: str, df: DataFrame, mode: str, tag: str | None) -> None:
        commits = self._current(table)
        if not commits:
            self.replace(table, df, tag)
            return
        base_df = self.spark.read.parquet(commits[0].path)
        schema_diff = set(df.dtypes) ^ set(base_df.dtypes)
        if schema_diff:
            raise ValueError(
                f"The rows and {table} differ in the columns {sorted(schema_diff)}"
            )

        # The initial load into an empty table becomes its base.
        is_initial_load = len(commits) == 1 and base_df.isEmpty()
        buckets = commits[0].buckets if is_initial_load else None
        path = self._next_path(
            table, "replace" if is_initial_load else mode, tag, buckets
        )
        write_folder(
            df.select(*map(quoted, base_df.columns)), path, buckets, complete=False
        )
        if not tag and self.spark.read.schema(base_df.schema).parquet(path).isEmpty():
            delete_folder_if_owned(self.spark, path)
            return
        mark_complete(self.spark, path)
        self._merge_changes(table, mode)
        self._tidy(table)

    def _merge_changes(self, table: str, mode: str) -> None:
        """Merge recent deltas, back to the oldest that is no larger than all newer ones combined.

        This keeps each row's write amplification logarithmic in the number of later deltas.
        """
        last, *older = reversed(self._current(table))
        deltas = [
            last,
            *takewhile(lambda c: (c.mode, c.key) == (last.mode, last.key), older),
        ]
        if len(deltas) < max(self.merge_after, 2):
            return
        sizes = [storage.size(self.spark, commit.path) for commit in deltas]
        oldest_idx = max(
            (i for i in range(1, len(deltas)) if sizes[i] <= sum(sizes[:i])), default=1
        )
        to_merge = deltas[oldest_idx::-1]
        path = self._next_path(table, f"{mode}.since-{to_merge[0].since}", last.tag)
        write_folder(self._applied(to_merge).hint("rebalance"), path)

    def _tidy(self, table: str) -> None:
        if self.keep_superseded is not None:
            self.expire(table, self.keep_superseded)

    def _next_path(
        self, table: str, mode: str, tag: str | None, buckets: BucketSpec | None = None
    ) -> str:
        number = max((commit.number for commit in self._writes(table)), default=0) + 1
        bucket_suffix = f".buckets-{buckets.number}-{buckets.column}" if buckets else ""
        name = f"{number:06d}.{mode}{bucket_suffix}" + (f".tag-{tag}" if tag else "")
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} has characters that a key or tag may not have")
        return f"{self.folder}/{table}/{name}"
