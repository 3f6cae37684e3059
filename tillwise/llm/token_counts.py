"""Vectorised token counting for byte-level BPE.

Each task stores a batch's distinct pre-tokens as one ragged array of symbols. Every iteration
merges each sequence's lowest-ranked pair, across all sequences at once. A sequence with no
mergeable pair is removed, and its remaining symbols are its tokens. Counts match the
``tokenizers`` library without materialising lists of token ids.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from tokenizers import Regex
from tokenizers.pre_tokenizers import ByteLevel, Split

from tillwise.llm.texts import bytes_udf, code_points, iter_chunk_batches, to_utf8_bytes

# A pre-token is a run of one character class with an optional leading space, or a contraction.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Unicode planes from this code point up contain no letters, numbers or whitespace.
_CODE_POINT_SCAN_LIMIT = 0x40000

_NO_RANK = np.iinfo(np.uint32).max


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` using a byte-level BPE tokenizer file, without a shuffle.

    Null and empty texts count as 0. Texts are not truncated, and duplicate rows are counted
    separately. No special tokens are added; any that appear in the text count as one token each.
    The two output columns are overwritten, others are preserved; empty input gives empty output.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(TokenCounter(tokenizer_file))
    count_udf = bytes_udf(spark, lambda texts: counter.value.count(texts), "bigint")
    text = to_utf8_bytes(text_col)
    return docs.withColumns(
        {"n_bytes": length(text).cast("bigint"), "n_tokens": count_udf(text)}
    )


class TokenCounter:
    """A BPE token counter that stores the merge table as arrays, a few megabytes in total."""

    def __init__(self, tokenizer_file: str):
        tokenizer = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(tokenizer):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        vocab, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        byte_decoder = _build_byte_decoder()

        self._kinds = _build_char_class_table()
        self._symbol_of_byte = np.array(
            [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)]
        )
        self._pairs_by_rank = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged_by_rank = np.array([vocab[left + right] for left, right in merges])
        self._ever_joined = np.zeros((256, 256), bool)
        for left, right in merges:
            self._ever_joined[byte_decoder[left[-1]], byte_decoder[right[0]]] = True
        special_tokens = sorted(
            (t["content"] for t in tokenizer["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens)).encode() or b"(?!)"
        )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        split_texts = [self._special.split(text) for text in texts]
        counts = np.array([len(parts) - 1 for parts in split_texts], np.int64)
        indexed_parts = (
            (index, part) for index, parts in enumerate(split_texts) for part in parts
        )
        for indices, batch in iter_chunk_batches(indexed_parts):
            np.add.at(counts, indices, self._count_ordinary(batch))
        return counts

    def _count_ordinary(self, texts: list[str]) -> np.ndarray:
        joined = "".join(texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_starts = np.cumsum([0, *map(len, texts[:-1])])

        # Also split between bytes that never merge, to shorten sequences without changing counts.
        is_boundary = np.r_[True, ~self._ever_joined[data[:-1], data[1:]], True]
        is_boundary[char_offsets[self._pre_token_starts(joined, text_starts)]] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = pre_tokens.dictionary_encode()

        _, distinct_offsets, distinct_bytes = encoded.dictionary.buffers()
        lengths = np.diff(
            np.frombuffer(distinct_offsets, np.int64, len(encoded.dictionary) + 1)
        )
        symbols = self._symbol_of_byte[
            np.frombuffer(distinct_bytes, np.uint8, lengths.sum())
        ]
        token_counts = self._surviving_symbols(symbols, lengths)[
            encoded.indices.to_numpy()
        ]
        return np.add.reduceat(
            token_counts, np.searchsorted(offsets, char_offsets[text_starts])
        )

    def _pre_token_starts(self, joined: str, text_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters in ``joined`` that start a pre-token."""
        char_codes = code_points(joined)
        char_classes = self._kinds[char_codes]
        is_text_start = np.zeros(len(joined), bool)
        is_text_start[text_starts] = True
        starts = is_text_start | np.r_[True, char_classes[1:] != char_classes[:-1]]

        # The last whitespace before a word is its own pre-token; a plain space prefixes the word.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        starts[last_whitespace] = True
        starts[last_whitespace + 1] = char_codes[last_whitespace] != ord(" ")

        for begin, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
            if starts[begin] and not is_text_start[begin + 1 : end].any():
                starts[begin + 1] = False
                starts[end : end + 1] = True
        return starts

    def _surviving_symbols(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each sequence in a ragged array after applying all BPE merges."""
        token_counts = lengths.copy()
        active_indices = np.arange(len(lengths))
        while len(active_indices):
            ends = np.cumsum(lengths)
            starts = ends - lengths
            pairs = symbols << 32 | np.roll(symbols, -1)
            ranks = self._pairs_by_rank.get_indexer(pairs).astype(np.uint32)
            ranks[ends - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_RANK
            keep_mask = np.repeat(can_merge, lengths)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )

            # For overlapping pairs, as in "aaa", merge every other occurrence from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            symbols[positions] = self._merged_by_rank[ranks[positions]]
            keep_mask[positions + 1] = False

            symbols = symbols[keep_mask]
            active_indices = active_indices[can_merge]
            token_counts[active_indices] = lengths = np.add.reduceat(keep_mask, starts)[
                can_merge
            ]
        return token_counts


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or tokenizer["normalizer"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[name] for token in tokenizer["added_tokens"] for name in token_options
        )
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map the byte-level alphabet to bytes: printable ones to themselves, the rest in order."""
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    return dict(zip(alphabet, printable + sorted(set(range(256)) - set(printable))))


@functools.cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, using the ``tokenizers`` Unicode version."""
    all_chars = (
        "".join(map(chr, range(_CODE_POINT_SCAN_LIMIT)))
        .encode(errors="replace")
        .decode()
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for _, span in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            all_chars
        ):
            char_classes[slice(*span)] = char_class
    return char_classes
