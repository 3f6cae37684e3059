"""Tests that token counts match ``tokenizers`` and token IDs match ``tiktoken`` on full texts."""

import base64
import hashlib
import sys
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    LONG_TEXTS,
    assert_rows_preserved,
    make_edge_case_rows,
    generate_text,
)
from tillwise.llm import queries
from tillwise.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode_tokens,
    encode_texts,
    round_trip,
)
from tillwise.llm.texts import BATCH_BYTES, CHUNK_BYTES, split_into_chunks
from tillwise.llm.token_counts import TokenCounter, count_tokens
from tillwise.runtime.figures import create_small_dataframe

FRAGMENTS = [*" \n\t'stdma1!é漢½  \x85\x1c", "re", "ve", "ll", " the", "<|endoftext|>"]
PUNCTUATION = [*'",./:;?。，、']
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS + PUNCTUATION), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def rank_file():
    return queries.vocabulary_path(queries.RANK_FILE)


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def library_ids(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return TokenCounter(tokenizer_file)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=8))
def test_batched_counts_match_per_text_counts(counter, library_count, texts):
    assert list(counter.count([text.encode() for text in texts])) == list(
        map(library_count, texts)
    )


def test_counts_match_library_across_unicode_range(counter, library_count):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 13),
        *range(0xE000, sys.maxunicode, 29),
    ]
    texts = [f"a{chr(code)}'s {chr(code)}\n\n{chr(code)}" for code in code_points]
    assert list(counter.count([text.encode() for text in texts])) == list(
        map(library_count, texts)
    )


def test_counts_repeated_characters_and_texts_exceeding_batch_size(
    counter, library_count
):
    runs = [
        unit * size
        for unit in ("a", "ab", "0", " ", "\n", "=")
        for size in (3, 7, 64, 1001)
    ]
    texts = [*runs, generate_text(1, 20_000) * 20]
    assert len(texts[-1]) > BATCH_BYTES
    assert list(counter.count([text.encode() for text in texts])) == list(
        map(library_count, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(queries.vocabulary_path("word_bpe_49k.json"))


def test_counts_tokens_in_edge_case_rows(
    odd_docs, no_docs, tokenizer_file, library_count
):
    counts_df = count_tokens(odd_docs, tokenizer_file)
    expected = [
        (n, len((text or "").encode()), library_count(text))
        for n, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_rows_preserved(counts_df, odd_docs, "n_bytes", "n_tokens")
    assert_rows_equal(count_tokens(no_docs, tokenizer_file), [])


@settings(max_examples=300)
@given(edge_case_texts | st.text())
def test_splitting_at_every_safe_boundary_preserves_token_ids(library_ids, text):
    chunks = [chunk.decode() for chunk in split_into_chunks(text.encode(), size=1)]
    assert b"".join(map(library_ids, chunks)) == library_ids(text)


def test_chunking_preserves_tokens_in_both_libraries_across_unicode_range(
    library_ids, library_count
):
    for char in map(chr, [*range(0x3100), *range(0x3100, 0xD800, 13)]):
        text = f"a{char}  b{char}\n\n{char}.!{char}。，"
        chunks = [chunk.decode() for chunk in split_into_chunks(text.encode(), size=1)]
        assert b"".join(map(library_ids, chunks)) == library_ids(text)
        assert sum(map(library_count, chunks)) == library_count(text)


@pytest.mark.parametrize("text", LONG_TEXTS.values(), ids=LONG_TEXTS)
def test_long_texts_in_any_script_are_processed_in_bounded_chunks(
    counter, rank_file, library_count, library_ids, text
):
    assert max(map(len, split_into_chunks(text.encode()))) < CHUNK_BYTES + 100
    assert list(counter.count([text.encode()])) == [library_count(text)]
    assert BpeCodec(rank_file).encode(text.encode()) == library_ids(text)


def test_encodes_whitespace_of_any_length(rank_file, library_ids):
    codec = BpeCodec(rank_file)
    for text in (
        "a" + " \n" * 100_000 + " b",
        "a" + "\n" * 200_001 + "b " + "\n" * 2000,
    ):
        assert codec.encode(text.encode()) == library_ids(text)
    text_over_regex_limit = b"a" + b"\n" * 1_500_000 + b"b"
    assert codec.decode(codec.encode(text_over_regex_limit)) == text_over_regex_limit


def test_edge_case_rows_round_trip(odd_docs, no_docs, rank_file, library_ids):
    expected = [
        (n, library_ids(text), len(library_ids(text)) // 4, (text or "").encode())
        for n, text, _ in make_edge_case_rows()
    ]
    output_columns = "token_ids", "n_tokens", "decoded"
    decoded_df = decode_tokens(encode_texts(odd_docs, rank_file), rank_file)
    for result in (round_trip(odd_docs, rank_file), decoded_df):
        assert_rows_equal(result.select("doc_id", *output_columns), expected)
    assert_rows_preserved(decoded_df, odd_docs, *output_columns)
    assert_rows_equal(round_trip(no_docs, rank_file), [])


def test_decoding_returns_raw_bytes_and_replaces_unknown_ids(
    spark, rank_file, library_ids
):
    partial_emoji_ids = library_ids("\U0001f642")[:4]
    rows = [
        (0, partial_emoji_ids),
        (1, None),
        (2, library_ids("a") + pack_token_ids([2**32 - 1])),
    ]
    decoded_df = decode_tokens(
        create_small_dataframe(spark, rows, "n int, token_ids binary"), rank_file
    )
    expected = [(0, b"\xf0\x9f"), (1, b""), (2, "a�".encode())]
    assert_rows_equal(decoded_df.select("n", "decoded"), expected)


def test_tokenizes_sample_in_single_pass(spark, exports, library_count, library_ids):
    docs = (
        queries.read_table(spark, exports, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts_df = queries.token_counts(spark, exports)
    round_trips_df = queries.token_round_trips(spark, exports)
    for result in (counts_df, round_trips_df):
        assert physical_plan(result).count(") ArrowEvalPython") == 1
        assert "Exchange" not in physical_plan(result)

    def compute_digests(text):
        return [
            hashlib.sha256(data).hexdigest()
            for data in (library_ids(text), text.encode())
        ]

    sizes = [(n, len(text.encode()), library_count(text)) for n, text in docs]
    assert_rows_equal(counts_df, [(*row, row[2] > 512) for row in sizes])
    assert_rows_equal(
        round_trips_df,
        [(n, len(library_ids(text)) // 4, *compute_digests(text)) for n, text in docs],
    )
