"""A small synthetic test corpus covering edge cases."""

import random
from pathlib import Path

import duckdb

from tests.helpers import assert_rows_equal
from tillwise.runtime.figures import create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"

# Column names the operators use themselves, some in a different case, plus a name with a dot.
CONFLICTING_COLUMN_NAMES = (
    "id row key size label hash Score count line digest fingerprint n_tokens token_ids N_Lines "
    "shard slot copies target _row _computed _dropped _lines _stretch _start _copies a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two Words",
    "two words",
    "ÉCOLE İSTANBUL ẞ",
    "école İstanbul ẞ",
    "don't  stop\n\n it's 12,345.6!'s 'tis they'Re we'll've '",
    "a<|endoftext|> b <|endoftext|><|endoftext|>",
    "no break wide\x85next\x1cfile 　 end  ",
    "漢字かな \U0001f642\U0001f642 é \0 ٣٤ ½",
    "a shared line of text\r\n  A SHARED LINE OF TEXT\nshort\n",
    "ééééééééé\néééééééééé\n\ta shared line of text",
    "ééééééééé\néééééééééé\nshort",
]

# Multi-chunk texts in which no ASCII character is followed by whitespace.
LONG_TEXTS = {
    "chinese": "这是一个很长的句子。" * 8000,
    "korean": "이것은 긴 문장 " * 12_000,
    "hindi": "है की में " * 10_000,
    "json": "".join(f'{{"key":"value","n":{number}}},' for number in range(10_000)),
}


def generate_text(seed, num_words):
    """Generate lines of random nonsense words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu ver gan".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 14 + "\n") for word in words).capitalize()


def make_edge_case_rows():
    """Build rows with nulls in each column, long texts, hot keys, and duplicate rows and IDs."""
    long_text = generate_text("long", 60_000)
    hot_text = generate_text("hot", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " ending",
        "x" * 300_000,
        *(generate_text(n, 80) for n in range(40)),
    ]
    texts += [hot_text, hot_text.upper(), hot_text + " more"] * 10
    rows = [
        (n - 3, text, [None, "a", "b", "b", "é"][n % 5]) for n, text in enumerate(texts)
    ]
    duplicate_row = (500, generate_text("repeated", 50), "a")
    extra_rows = [
        (500, generate_text("same id", 50), "a"),
        (None, hot_text, None),
        (None, generate_text("no id", 30), "b"),
    ]
    return [*rows, duplicate_row, duplicate_row, *extra_rows, (None, None, None)]


def create_docs_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text, source) rows."""
    return create_small_dataframe(spark, rows, SCHEMA)


def create_docs_from_texts(spark, texts):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_docs_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )


def ascii_lower(text):
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns and rows as a DuckDB query over ``data_dir``."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        result = conn.sql(sql)
        assert df.columns == result.columns
        assert_rows_equal(df, result.fetchall())


def assert_rows_preserved(result, docs, *output_columns):
    """Assert that ``result`` has the same rows as ``docs``, ignoring ``output_columns``."""
    assert_rows_equal(
        result.drop(*output_columns), docs.drop(*output_columns).collect()
    )
