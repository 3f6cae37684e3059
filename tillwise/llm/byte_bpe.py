"""Byte-level BPE encoding and decoding using tiktoken and a local rank file.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training data
loaders memory-map. None of these operations trigger a shuffle.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, lit

from tillwise.functions.columns import as_column
from tillwise.llm.texts import (
    CHUNK_BYTES,
    split_into_chunks,
    to_utf8_bytes,
    with_computed_columns,
)

# Pre-tokenization pattern for byte-level BPE. Matches never cross from a word into whitespace, or
# from a letter or digit into punctuation, so text can be safely chunked at those boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

# A single SPLIT_PATTERN match that is too long for tiktoken's regex backtracking stack.
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)(\s{1024,})(?!\S)")
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class BpeCodec:
    """BPE codec loaded from a rank file with one base64-encoded token and its id per line."""

    def __init__(self, rank_file: str):
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def encode(self, text: bytes) -> bytes:
        """Encode text as packed token ids, treating special tokens as ordinary text."""
        return b"".join(
            encoding.encode_to_numpy(part, disallowed_special=())
            .astype(ID_TYPE)
            .tobytes()
            for encoding, part in self._parts(text)
            if part
        )

    def decode(self, packed_ids: bytes) -> bytes:
        """Decode packed token ids to bytes. Unknown ids become the replacement character."""
        ids = np.frombuffer(
            packed_ids, ID_TYPE, len(packed_ids) // ID_TYPE.itemsize
        ).tolist()
        try:
            return self._splitting.decode_bytes(ids)
        except KeyError:
            return b"".join(
                self._tokens.get(token_id, _REPLACEMENT_BYTES) for token_id in ids
            )

    def _parts(self, text: bytes) -> Iterator[tuple[tiktoken.Encoding, str]]:
        for chunk in split_into_chunks(text):
            decoded = chunk.decode(errors="replace")
            parts = (
                _LONG_WHITESPACE_PATTERN.split(decoded)
                if len(chunk) > 2 * CHUNK_BYTES
                else [decoded]
            )
            for i, part in enumerate(parts):
                yield self._whole if i % 2 else self._splitting, part

    @functools.cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @functools.cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    @functools.cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Tokenize each text, adding ``token_ids`` (packed) and ``n_tokens`` columns.

    Null and empty texts produce no tokens. Long texts are chunked at word boundaries, which gives
    the same ids as encoding them whole. Duplicate rows are encoded independently. The two output
    columns are overwritten if present and all others pass through. Empty input returns no rows.
    """

    def encode(codec: BpeCodec, text: bytes) -> tuple:
        return (codec.encode(text),)

    return _with_token_count(
        _apply_codec(
            docs, rank_file, to_utf8_bytes(text_col), encode, "token_ids binary"
        )
    )


def decode_tokens(
    df: DataFrame, rank_file: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a binary ``decoded`` column; null ids give empty bytes.

    The output stays binary because a token window may start or end mid-character.
    """
    ids = coalesce(as_column(ids_col), lit(b""))
    return _apply_codec(
        df, rank_file, ids, lambda codec, ids: (codec.decode(ids),), "decoded binary"
    )


def round_trip(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in a single pass through Python."""

    def encode_and_decode(codec: BpeCodec, text: bytes) -> tuple:
        ids = codec.encode(text)
        return ids, codec.decode(ids)

    schema = "token_ids binary, decoded binary"
    return _with_token_count(
        _apply_codec(
            docs, rank_file, to_utf8_bytes(text_col), encode_and_decode, schema
        )
    )


def _apply_codec(
    df: DataFrame,
    rank_file: str,
    input_col: Column,
    func: Callable[[BpeCodec, bytes], tuple],
    schema: str,
) -> DataFrame:
    codec = df.sparkSession.sparkContext.broadcast(BpeCodec(rank_file))
    return with_computed_columns(
        df, input_col, lambda batch: [func(codec.value, v) for v in batch], schema
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", (length("token_ids") / ID_TYPE.itemsize).cast("bigint")
    )
