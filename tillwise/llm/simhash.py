"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

The anchors are the codewords of a covering code, so every fingerprint has a primary anchor within
the covering radius. Any match within the distance threshold then lies within radius plus threshold
of that anchor. Each fingerprint is replicated as a candidate to every anchor in that range, and
each anchor's primary fingerprints are compared with its candidates, so no match is missed.

A code over all 64 bits would need about ten thousand replicas per fingerprint at a threshold of 3.
But fingerprints within d bits differ by at most d // 2 in one of their halves, so each half is
covered separately, by the Hamming code of length 31: 2**26 anchors of radius 1. At a threshold of
3 the replication factor is 32. Comparisons always use all 64 bits.
"""

from __future__ import annotations

import functools
import itertools
import json
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwise.functions.columns import as_column
from tillwise.llm.components import (
    STAR_SCHEMA,
    connected_components_from_stars,
    to_star_edges,
)
from tillwise.llm.rows import select_rows_by_key, row_key
from tillwise.llm.texts import (
    WORD_BOUNDARY,
    bytes_udf,
    split_into_chunks,
    to_utf8_bytes,
)
from tillwise.operators.joins import join_to_one
from tillwise.runtime.scratch import materialize
from tillwise.runtime.workers import ship_package

SEED = 42
CODE_LENGTH, COVERING_RADIUS = 31, 1

_COMPARISON_BATCH_SIZE = 2**20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a long) and ``component_id``.

    Fingerprints match within Hamming distance ``max_distance``. ``component_id`` is the smallest id
    in the connected component, and is null only if all its ids are. Null, empty and blank texts
    have fingerprint 0 and match like any other; long texts are not truncated. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    components = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    return components.select("id", "fingerprint", "first.id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per component, with the smallest id, even given duplicate rows."""
    components = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    return select_rows_by_key(
        docs, row_key(id_col, text_col), components.filter("row = first.row")
    )


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed long: the bits set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in split_into_chunks(text, boundary=WORD_BOUNDARY):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, itertools.repeat(SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return compute_fingerprint(b" ".join(words), len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = 8192
) -> DataFrame:
    """Return (``node``, ``component``) for each distinct ``fingerprint`` that has a match.

    Skewed anchors with over about ``slice_rows`` candidates are salted into slices, and each pair
    of slices is compared separately. Tasks emit only spanning star edges, not all matching pairs.
    """
    ship_package(fingerprints.sparkSession)
    offsets = _offsets_by_syndrome(COVERING_RADIUS + max_distance // 2)
    halves = [
        shiftright("fingerprint", 32 * half).bitwiseAND(2**CODE_LENGTH - 1)
        + (half << 32)
        for half in (0, 1)
    ]
    words = fingerprints.select("fingerprint", explode(array(*halves)).alias("word"))

    # An anchor has a bounded number of words in range, so rare words alone cannot overflow a slice.
    frequent_words = words.groupBy("word").count()
    frequent_words = frequent_words.filter(
        col("count") > slice_rows / sum(map(len, offsets))
    )
    required_slices = ceil(F.sum("count") / slice_rows).alias("slices")
    skewed_anchors = (
        _explode_anchors(frequent_words, offsets)
        .groupBy("anchor")
        .agg(required_slices)
        .filter("slices > 1")
    )

    num_slices = coalesce("slices", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_slices)
    candidate_groups = (
        _explode_anchors(words, offsets)
        .join(materialize(skewed_anchors), "anchor", "left")
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .withColumn(
            "meeting", least(salt, "other") * num_slices + greatest(salt, "other")
        )
        .select("anchor", "meeting", "fingerprint", "at_home")
        .repartition("anchor", "meeting")
        .groupBy("anchor", "meeting")
        .agg(
            collect_list(when(col("at_home"), col("fingerprint"))).alias("residents"),
            collect_list("fingerprint").alias("visitors"),
        )
        .filter("size(residents) > 0 AND size(visitors) > 1")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_star_edges(
            pairs
            for batch in batches
            for pairs in _find_matching_pairs(batch, max_distance)
        )

    return connected_components_from_stars(
        candidate_groups.mapInArrow(build_edges, STAR_SCHEMA)
    )


def _offsets_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of at most ``radius`` bits that map its words to anchors.

    A word's syndrome is the XOR of the 1-based positions of its set bits. Anchors have syndrome 0.
    """
    offsets = [[] for _ in range(CODE_LENGTH + 1)]
    for num_flips in range(radius + 1):
        for positions in itertools.combinations(range(1, CODE_LENGTH + 1), num_flips):
            syndrome = functools.reduce(operator.xor, positions, 0)
            offsets[syndrome].append(sum(1 << (position - 1) for position in positions))
    return offsets


def _explode_anchors(words: DataFrame, offsets: list[list[int]]) -> DataFrame:
    """Emit a row per ``anchor`` in range of each ``word``; ``at_home`` flags the primary anchor."""
    syndrome = lit(0)
    for parity_bit in range(CODE_LENGTH.bit_length()):
        parity_mask = sum(
            1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> parity_bit & 1
        )
        syndrome += bit_count(col("word").bitwiseAND(parity_mask)) % 2 * 2**parity_bit
    offset_lookup = from_json(lit(json.dumps(offsets)), "array<array<bigint>>")
    return words.withColumn("offset", explode(offset_lookup[syndrome])).withColumns(
        {
            "anchor": expr("word ^ offset"),
            "at_home": bit_count("offset") <= COVERING_RADIUS,
        }
    )


def _find_matching_pairs(
    candidate_groups: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    for primaries, candidates in zip(
        candidate_groups["residents"], candidate_groups["visitors"]
    ):
        primaries = primaries.values.to_numpy()
        candidates = candidates.values.to_numpy()
        step = max(1, _COMPARISON_BATCH_SIZE // len(candidates))
        for start in range(0, len(primaries), step):
            differing_bits = primaries[start : start + step, None] ^ candidates
            # View as unsigned: for signed integers, numpy counts the bits of the absolute value.
            distances = np.bitwise_count(differing_bits.view(np.uint64))
            left, right = np.nonzero((distances > 0) & (distances <= max_distance))
            if len(left):
                yield np.stack([primaries[start + left], candidates[right]])


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id``, ``row``, ``fingerprint`` and component representative ``first``."""
    simhash_udf = bytes_udf(
        docs.sparkSession,
        lambda texts: [compute_fingerprint(t, shingle_words) for t in texts],
        "bigint",
    )
    rows = docs.select(
        as_column(id_col),
        row_key(id_col, text_col),
        simhash_udf(to_utf8_bytes(text_col)),
    )
    rows = materialize(rows.toDF("id", "row", "fingerprint"))

    # Deduplicate fingerprints before replicating or comparing them.
    first_row = F.min(struct(isnull("id").alias("lacks_id"), "id", "row")).alias(
        "first"
    )
    fingerprints = materialize(rows.groupBy("fingerprint").agg(first_row))
    components = link_fingerprints(fingerprints, max_distance).toDF(
        "fingerprint", "component"
    )
    members = materialize(components.join(fingerprints, "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    member_representatives = join_to_one(
        members.drop("first"), representatives, "component", ["fingerprint"]
    )
    representative_lookup = fingerprints.join(
        member_representatives, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("first"))
    return join_to_one(rows, representative_lookup, "fingerprint", ["row"])
