"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes ratios.

Each feature is the log-scaled count of distinct lowercased words in a text that contain a hashed
n-gram. As a result, an insult is not diluted by the surrounding text, inflected or concatenated
forms share most of their features, and several forms of a stem outweigh one chance match.
Each feature is scaled by the log ratio of its frequencies in toxic and clean text, so the
regression favours the features that naive Bayes finds discriminative (Wang and Manning, 2012).
A final feature counts all distinct words, which lets the model correct for chance matches.
"""

from __future__ import annotations

import functools
import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, ln, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.labelled import (
    LabelledSample,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from tillwise.llm.texts import (
    bytes_udf,
    code_points,
    batch_by_size,
    iter_chunk_batches,
    to_utf8_bytes,
)
from tillwise.runtime.scratch import materialize

# N-gram length range. Word boundaries count as characters, and no n-gram crosses them.
SHORTEST, LONGEST = 4, 8
HASH_BITS = 22
# Enough hash bits to distinguish the words in one text that share an n-gram.
_WORD_BITS = 16
# The last hash bucket is reserved for the word-count feature (the empty n-gram, which matches every
# word). It is measured in pages of distinct words and, having no log-count ratio, uses a typical one.
_ANY_WORD = 2**HASH_BITS - 1
_PAGE_WORDS = 500
_ANY_WORD_RATIO = 3.0

# The 32-bit FNV prime for the rolling hash, and the golden ratio constant for bit mixing.
_ROLL = np.uint32(16777619)
_MIX = np.uint32(2654435761)
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model. ``weights`` has one entry per n-gram, then one for the word count."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column from 0 (clean) to 1 (toxic), without a shuffle.

        The score depends only on the text, which is never truncated, so duplicates score the same.
        Null or empty text scores like any text with no features. Other columns pass through, an
        existing ``score`` is replaced, and empty input gives empty output.
        """
        return docs.withColumn("score", self._chance(docs, text_col))

    def keep_clean(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(self._chance(docs, text_col) < threshold)

    def _chance(self, docs: DataFrame, text_col: str) -> Column:
        return bytes_udf(docs.sparkSession, self._probabilities, "double")(
            to_utf8_bytes(text_col)
        )

    def _probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        features = _features(texts, self.ngrams)
        weighted_sums = [
            (self.weights[indices] * values).sum() for indices, values in features
        ]
        return sigmoid(np.array(weighted_sums) + self.intercept)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 30_000,
    max_features: int = 20_000,
    min_chi2: float = 26.0,
    penalty: float = 5.0,
    toxic_weight: float = 5.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on the full text of at most ``max_rows`` documents labelled 0 or 1 in ``labels``.

    Selects up to ``max_features`` n-grams whose chi-square against the label is at least
    ``min_chi2``. If none qualify, as with single-class data, every text scores roughly the fraction
    of toxic examples, or 0 if there are none. To offset class imbalance, each toxic example is
    weighted by ``toxic_weight`` relative to a clean one.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows, id_col, text_col)
    ngrams, ratios = _log_count_ratios(sample, max_features, min_chi2)
    if not len(ngrams):
        odds = sample.positives / (sample.negatives + 0.5)
        return ToxicityModel(ngrams, np.zeros(1), math.log(odds) if odds else -math.inf)
    ratios = np.append(ratios, _ANY_WORD_RATIO)
    train_df = _build_scaled_features(sample, ngrams, ratios)
    weights, intercept = fit_logistic(train_df, penalty, toxic_weight)
    return ToxicityModel(ngrams, weights * ratios, intercept)


def _log_count_ratios(
    sample: LabelledSample, max_features: int, min_chi2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by chi-square, sorted by hash, and their naive Bayes log-count ratios.

    An n-gram is counted once per distinct word containing it in each text. A stem with many
    inflections can therefore be selected from a few texts, while one heavily repeated word cannot.
    """
    if not (sample.positives and sample.negatives):
        return np.zeros(0, np.int32), np.zeros(0)
    words = array_distinct(split(col("text").cast("string"), r"[\p{Z}\p{P}\p{C}]+"))
    tokens = sample.rows.select("label", explode(words).alias("word"))
    word_counts = tokens.groupBy("word").agg(
        count("*").alias("all"), F.sum("label").alias("toxic")
    )
    word_counts = materialize(word_counts)
    (prior,) = word_counts.agg(F.sum("toxic") / F.sum("all")).first()

    ngrams_udf = bytes_udf(word_counts.sparkSession, _hash_ngrams, "array<int>")
    ngram_counts = (
        word_counts.withColumn("ngrams", ngrams_udf(to_utf8_bytes("word")))
        .withColumn("ngram", explode("ngrams"))
        .groupBy("ngram")
        .agg(F.sum("all").alias("all"), F.sum("toxic").alias("toxic"))
    )
    total, toxic = col("all"), col("toxic")
    chi2 = (toxic - total * prior) ** 2 / (total * prior * (1 - prior))
    # Smooth with one pseudocount, split by the class prior so that neither label is favoured.
    ratio = ln((toxic + prior) / prior) - ln((total - toxic + 1 - prior) / (1 - prior))
    ranked = ngram_counts.where(chi2 >= min_chi2).orderBy(chi2.desc(), "ngram")
    table = ranked.limit(max_features).select("ngram", ratio).toArrow().sort_by("ngram")
    return table[0].to_numpy(), table[1].to_numpy()


def _build_scaled_features(
    sample: LabelledSample, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's label and sparse feature vector, scaled by ``ratios``."""
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    record_type = pa.struct(to_arrow_schema(schema))

    def to_sparse_vector(indices: np.ndarray, values: np.ndarray) -> dict:
        scaled = values * ratios[indices]
        return {"type": 0, "size": len(ratios), "indices": indices, "values": scaled}

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        examples = (row for batch in batches for row in batch.to_pylist())
        for rows in batch_by_size(examples, lambda row: len(row["text"])):
            features = _features([row["text"] for row in rows], ngrams)
            labelled = [
                (row["label"], to_sparse_vector(*x)) for row, x in zip(rows, features)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(labelled, record_type))

    return sample.rows.mapInArrow(vectorize_batches, schema)


def _features(
    texts: Sequence[bytes], ngrams: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's indices into the sorted ``ngrams`` and their log2(1 + word count) values."""
    for hashes in _hash_ngrams(texts, ngrams):
        indices, word_counts = np.unique(
            np.searchsorted(ngrams, hashes), return_counts=True
        )
        divisors = np.where(indices < len(ngrams), 1, _PAGE_WORDS)
        yield indices.astype(np.int32), np.log2(1 + word_counts / divisors)


def _hash_ngrams(
    texts: Sequence[bytes], vocabulary: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's sorted n-gram hashes, with one entry per distinct word containing them.

    If ``vocabulary`` is given, return only those hashes, followed by the empty n-gram's hash.
    """
    bucket_mask = np.zeros(2**HASH_BITS, bool)
    bucket_mask[slice(_ANY_WORD) if vocabulary is None else vocabulary] = True
    keys = np.zeros(0, np.int64)
    for text_indices, batch in iter_chunk_batches(enumerate(texts)):
        padded = [f" {chunk.lower()} " for chunk in batch]
        text_keys = np.repeat(
            text_indices << HASH_BITS, [len(chunk) for chunk in padded]
        )
        characters = _build_word_char_table()[code_points("".join(padded))]
        starts, word_hashes = _hash_words(characters)
        hashes = characters
        within_word = np.ones(len(characters) - 1, bool)
        key_arrays = [keys]
        if vocabulary is not None:
            nonempty = characters[starts + 1] != _WORD_SEPARATOR
            key_arrays.append(
                (text_keys[starts[nonempty]] | _ANY_WORD) << _WORD_BITS
                | word_hashes[nonempty]
            )
        for length in range(2, LONGEST + 1):
            hashes = hashes[:-1] * _ROLL + characters[length - 1 :]
            if length > 2:
                within_word = within_word[:-1] & (
                    characters[length - 2 : -1] != _WORD_SEPARATOR
                )
            if length >= SHORTEST:
                buckets = hashes * _MIX >> (32 - HASH_BITS)
                offsets = np.flatnonzero(within_word & bucket_mask[buckets])
                word_keys = word_hashes[np.searchsorted(starts, offsets, "right") - 1]
                key_arrays.append(
                    (text_keys[offsets] | buckets[offsets]) << _WORD_BITS | word_keys
                )
        keys = np.sort(np.concatenate(key_arrays))
        keys = keys[np.diff(keys, prepend=-1) > 0]
    keys >>= _WORD_BITS
    ends = np.searchsorted(keys >> HASH_BITS, np.arange(1, len(texts)))
    return np.split((keys % 2**HASH_BITS).astype(np.int32), ends)


def _hash_words(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each word's leading separator and a hash of its character bigrams."""
    starts = np.flatnonzero(characters[:-1] == _WORD_SEPARATOR)
    bigram_hashes = (characters[:-1] * _ROLL + characters[1:]) * _MIX
    sums = np.add.reduceat(bigram_hashes ^ bigram_hashes >> 15, starts, dtype=np.uint32)
    return starts, sums * _MIX >> (32 - _WORD_BITS)


@functools.cache
def _build_word_char_table() -> np.ndarray:
    """Build a code point lookup table that maps separators, punctuation and controls to a space."""
    all_chars = range(sys.maxunicode + 1)
    return np.array(
        [
            _WORD_SEPARATOR if unicodedata.category(chr(c))[0] in "ZPC" else c
            for c in all_chars
        ],
        "u4",
    )
