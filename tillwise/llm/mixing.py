"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

Each source's target is first filled with full copies of all its documents. The remainder is
sampled without replacement: each document gets an inclusion probability and is ranked by the odds
of a uniform random value divided by the odds of that probability, and the lowest ranks are
selected (Rosén, 1997). The sample size is fixed in words rather than documents, so each source is
within half a document of its target.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.functions.columns import as_column, unique_column_name
from tillwise.llm.rows import join_column_by_key, row_key
from tillwise.operators.combine import attach_scalar
from tillwise.operators.joins import join_to_one
from tillwise.operators.ranking import ordinal_rank, running_totals
from tillwise.runtime.scratch import materialize

# Either a mapping from source name to weight (unlisted sources get 0), or a sequence of weights
# assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text.cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    return zeroifnull(num_words).cast("bigint")


@dataclass(frozen=True)
class Mixture:
    """Data mixture that allocates ``scale`` times the corpus word count to sources by ``weights``.

    Each source is capped at ``max_copies`` copies, and any excess is redistributed by weight.
    Within a source, inclusion probabilities are proportional to the ``preference`` column
    expression. It defaults to log(1 + words), which slightly favours longer documents. Results
    are deterministic for a given ``seed`` and input, regardless of partitioning.

    Null is treated as its own source. Documents with no words are never selected, and those without
    a positive preference appear only in the full copies. Rows with the same id, source and text
    share a random value and get the same number of copies. Texts are never truncated, ``apply``
    preserves all columns regardless of name, and empty input returns no rows.
    """

    weights: Weights
    scale: float = 1.0
    max_copies: int = 3
    preference: Column | None = None
    seed: int = 42
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_copies) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``size`` and ``copies``, with its source's size and ``target``."""
        plan_cols = "size", "source_size", "target", "copies"
        return self._plan(docs).select(col("id").alias(self.id_col), *plan_cols)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row replicated unchanged according to the plan."""
        copies_col = unique_column_name(docs, "copies")
        copy_counts = (
            self._plan(docs).filter("copies > 0").groupBy("row").agg(F.max("copies"))
        )
        replicas = explode(array_repeat(lit(True), col(copies_col)))
        return (
            join_column_by_key(docs, self._row(), copy_counts, copies_col)
            .withColumn(copies_col, replicas)
            .drop(copies_col)
        )

    def _row(self) -> Column:
        return row_key(self.id_col, self.source_col, self.text_col)

    def _plan(self, docs: DataFrame) -> DataFrame:
        doc_stats = self._sized(docs)
        rows = join_to_one(doc_stats, self._targets(doc_stats), "source", ["row"])

        full_copies = zeroifnull(floor(try_divide("target", "source_size")))
        remainder = col("target") - full_copies * col("source_size")
        expected = zeroifnull(
            try_divide(remainder * col("preference"), "preferred_size")
        )
        inclusion_prob = least(expected, lit(1.0))
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), "row"), 12) + 0.5
        ) / 2.0**52
        rank = try_divide(
            uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
        )
        ranked = rows.withColumns(
            {"whole": full_copies, "remainder": remainder, "rank": rank}
        )

        # Use a range-partitioned running total to spread a skewed source across many tasks.
        sort_keys = [asc_nulls_last("rank"), "row"]
        totals = running_totals(ranked, sort_keys, ["size"], by=["source"])
        is_sampled = expr(
            "rank IS NOT NULL AND size_through - size / 2 <= remainder"
        ).cast("int")
        copies = when(col("size") > 0, col("whole") + is_sampled).otherwise(0)
        return totals.withColumn("copies", copies.cast("int"))

    def _sized(self, docs: DataFrame) -> DataFrame:
        """Scan the texts once to build the narrow per-document stats table used by later steps."""
        rows = docs.select(
            as_column(self.id_col).alias("id"),
            self._row().alias("row"),
            _source_key(as_column(self.source_col)).alias("source"),
            word_count(as_column(self.text_col)).alias("size"),
            lit(self.preference).cast("double").alias("preference"),
        )
        preference = log1p("size") if self.preference is None else col("preference")
        valid_preference = when(
            (preference > 0) & (preference < math.inf), preference
        ).otherwise(0.0)
        return materialize(rows.withColumn("preference", valid_preference))

    def _targets(self, doc_stats: DataFrame) -> DataFrame:
        """Compute ``source_size``, ``preferred_size`` and ``target`` for each source.

        Uses water-filling: sources saturate in order of capacity per unit weight. For each source,
        assuming all earlier ones are saturated gives a candidate level (words per unit weight) for
        the rest. Redistribution converges at the highest of these levels.
        """
        # Sum as decimals so that row order cannot affect the probabilities.
        weighted_size = expr("double(sum(CAST(preference * size AS decimal(38, 12))))")
        size_aggs = F.sum("size").alias("source_size"), weighted_size.alias(
            "preferred_size"
        )
        sources = self._weighted(
            materialize(doc_stats.groupBy("source").agg(*size_aggs))
        )
        sources = sources.withColumn("most", col("source_size") * self.max_copies)
        sources = attach_scalar(
            sources, sources.agg(F.sum("source_size").alias("words"))
        )

        sort_keys = [col("most") / col("weight"), "source"]
        totals = running_totals(
            sources.filter("weight > 0"), sort_keys, ["most", "weight"]
        )
        remaining_budget = col("words") * self.scale - expr("most_through - most")
        level = F.max(
            remaining_budget / expr("weight_total - weight_through + weight")
        ).alias("level")
        target = least(col("most").cast("double"), zeroifnull("level") * col("weight"))
        allocations = attach_scalar(sources, totals.agg(level)).withColumn(
            "target", target
        )
        return materialize(
            allocations.select("source", "source_size", "preferred_size", "target")
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_exprs = (
                when(col("source") == _source_key(lit(name)), float(weight))
                for name, weight in self.weights.items()
            )
            return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
        weights = lit([float(weight) for weight in self.weights])
        weight_idx = ((col("place") - 1) % len(self.weights)).cast("int")
        return ordinal_rank(sources, ["source"], "place").withColumn(
            "weight", weights[weight_idx]
        )


def _source_key(source: Column) -> Column:
    """Build a null-safe join and sort key for the source, with nulls sorting last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))
