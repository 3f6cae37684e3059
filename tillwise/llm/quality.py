"""A text quality classifier based on compressed size under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. The difference in compressed size,
normalised by text size, is converted to a probability by a logistic regression that is fitted on a
calibration set held out from dictionary training.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from tillwise.llm.labelled import fit_logistic, sample_labelled_docs, sigmoid
from tillwise.llm.texts import bytes_udf, to_utf8_bytes

# Compress each block independently. In a single stream, a long text would mostly match its own
# earlier content, so the dictionary would only affect the start of the text.
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 2**15

# The lowest level that searches a dictionary thoroughly, and a minimum match of about one word.
_LEVEL, _MIN_MATCH = 5, 6
# Segments are only a few words long, so that a dictionary holds many different ones.
_SEGMENT_BYTES = 48
# Smoothing term added to each size before dividing, to avoid extreme ratios for short texts.
_DAMPING_BYTES = 200
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and a logistic regression over compression features."""

    bad_dictionary: bytes = b""
    good_dictionary: bytes = b""
    weights: Sequence[float] = (0.0, 0.0, 0.0, 0.0)
    intercept: float = 0.0

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text is good, without a shuffle.

        The score depends only on the text and uses all its blocks, so duplicates score the same.
        Null and empty texts score like a very short text with equal compressed sizes. Other columns
        are preserved, an existing ``score`` is overwritten, and empty input gives empty output.
        """

        def predict_proba(texts: Sequence[bytes]) -> np.ndarray:
            return sigmoid(
                (self.savings(texts) * self.weights).sum(axis=1) + self.intercept
            )

        score_udf = bytes_udf(docs.sparkSession, predict_proba, "double")
        return docs.withColumn("score", score_udf(to_utf8_bytes(text_col)))

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the good dictionary's savings per text, as percentages of raw and compressed size.

        Two more features, the damping term's share of each size, let the model distinguish why the
        savings may be near zero: the text is too short, or too repetitive to need a dictionary.
        """
        compressors = [
            _create_compressor(self.bad_dictionary),
            _create_compressor(self.good_dictionary),
        ]
        sizes = np.zeros((len(texts), 3))
        for row, text in zip(sizes, texts):
            blocks = _split_into_blocks(text)
            row[:] = len(text), *(
                sum(len(c.compress(b)) for b in blocks) for c in compressors
            )
        raw_sizes, bad_sizes, good_sizes = (sizes + _DAMPING_BYTES).T
        scales = 100 / np.c_[raw_sizes, bad_sizes + good_sizes]
        return np.c_[
            (bad_sizes - good_sizes)[:, None] * scales, _DAMPING_BYTES * scales
        ]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    max_blocks: int = 4096,
    blocks_per_text: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on at most ``max_rows`` documents labelled 0 (bad) or 1 (good) in ``labels``.

    Half of the sample trains the dictionaries, on at most ``max_blocks`` blocks each. A text
    contributes at most ``blocks_per_text`` evenly spaced blocks, so long documents cannot dominate.
    The other half fits the logistic regression. If either half is missing a class, the model always
    predicts the smoothed positive rate, which is 0.5 for an empty sample.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows, id_col, text_col)
    examples = sample.rows.withColumn("calibrates", xxhash64("text") < 0)
    if examples.select("label", "calibrates").distinct().count() < 4:
        return QualityModel(
            intercept=math.log((sample.positives + 1) / (sample.negatives + 1))
        )

    training_sets = (
        examples.filter(f"NOT calibrates AND label = {label}") for label in (0, 1)
    )
    model = QualityModel(
        *(
            _train_dictionary(texts, max_blocks, blocks_per_text)
            for texts in training_sets
        )
    )
    savings_udf = bytes_udf(
        docs.sparkSession, lambda texts: list(model.savings(texts)), "array<double>"
    )
    features = array_to_vector(savings_udf("text")).alias("features")
    weights, intercept = fit_logistic(
        examples.filter("calibrates").select("label", features), _L2_PENALTY
    )
    return replace(model, weights=tuple(weights), intercept=intercept)


def _train_dictionary(texts: DataFrame, max_blocks: int, blocks_per_text: int) -> bytes:
    """Train a dictionary on distinct blocks, sampled by hash from across the texts."""

    def sample_blocks(batch: Sequence[bytes]) -> list[list[bytes]]:
        return [
            text_blocks[:: len(text_blocks) // blocks_per_text + 1]
            for text_blocks in map(_split_into_blocks, batch)
        ]

    sample_udf = bytes_udf(texts.sparkSession, sample_blocks, "array<binary>")
    blocks = texts.select(sample_udf("text").alias("blocks")).select(
        explode("blocks").alias("block")
    )
    sampled_rows = (
        blocks.distinct().orderBy(xxhash64("block")).limit(max_blocks).collect()
    )
    samples = [bytes(row.block) for row in sampled_rows]
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        # All samples fit, so skip training: zstandard also accepts raw content as a dictionary.
        return b"".join(samples)
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=_SEGMENT_BYTES, d=_MIN_MATCH, level=_LEVEL
    )
    return dictionary.as_bytes()


def _create_compressor(dictionary_bytes: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=_MIN_MATCH,
        write_content_size=0,
        write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(dictionary_bytes)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


def _split_into_blocks(text: bytes) -> list[bytes]:
    num_blocks = math.ceil(len(text) / BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]
