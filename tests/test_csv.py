"""Tests for reading, writing and parsing CSV. All malformed records and files are synthetic."""

import csv
import io
import itertools
import random
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, measure_shuffle_bytes, create_wide_df
from tests.marketplace import EDGE_CASE_TEXTS
from tillwise.runtime.figures import create_small_dataframe
from tillwise.runtime.session import settings
from tillwise.sources.csv_fields import NULL_MARKERS, infer_types, parse_records
from tillwise.sources.csv_files import (
    HeaderError,
    count_records,
    read_csv,
    read_fields,
    write_csv,
)

TEXTS = [*EDGE_CASE_TEXTS, "\r", '"', '""', '\\"', "a\0b", "\t", '",']
COLUMNS = {"id": "int", "text": "string"}


def as_read(text):
    return None if text in NULL_MARKERS else text


def write_file(path, rows, **dialect):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


def parse_csv_texts(spark, texts, columns):
    df = create_small_dataframe(spark, enumerate(texts), "n int, record string")
    return parse_records(df, "record", columns).drop("record")


def test_written_text_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    df = create_small_dataframe(
        spark, enumerate(TEXTS), "id int, text string"
    ).repartition(3)
    for _ in range(2):
        write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), COLUMNS), enumerate(map(as_read, TEXTS))
    )

    actual = {}
    for part_file in (tmp_path / "out").glob("*.csv"):
        with open(part_file, newline="", encoding="utf-8") as file:
            actual |= {
                int(row["id"]): row["text"] for row in csv.DictReader(file, strict=True)
            }
    assert actual == {i: text or "" for i, text in enumerate(TEXTS)}


def test_writes_timestamps_in_source_format(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(1, datetime(2017, 10, 15, 0, 30))], "id int, text timestamp_ntz"
    )
    write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), COLUMNS), [(1, "2017-10-15 00:30:00")]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_reads_files_from_stdlib_writer(spark, tmp_path, line_end, quoting):
    rows = [COLUMNS, *enumerate(TEXTS)]
    path = write_file(
        tmp_path / "in.csv", rows, lineterminator=line_end, quoting=quoting
    )
    assert_rows_equal(read_csv(spark, path, COLUMNS), enumerate(map(as_read, TEXTS)))


def test_quoted_and_unquoted_fields_parse_identically(spark, tmp_path):
    values = [
        "",
        " ",
        "\t",
        "#",
        "\\",
        "\0",
        "a\0b",
        "NA",
        " é ",
        "'",
        " ",
        "\U0001f642",
    ]
    rows = list(itertools.product(values, repeat=3))
    expected = [tuple(text or None for text in row) for row in rows]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        path = write_file(tmp_path / f"{quoting}.csv", ["abc", *rows], quoting=quoting)
        assert_rows_equal(read_fields(spark, path), expected)


def test_matches_columns_by_name_and_preserves_extra_columns(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        "note.1,price,id\n007,1.5,+4\nNA,free, 5\nshort\n", encoding="utf-8-sig"
    )
    df = read_csv(spark, str(path), {"id": "int", "price": "decimal(18,2)"})
    assert df.dtypes == [
        ("note.1", "string"),
        ("price", "decimal(18,2)"),
        ("id", "int"),
    ]
    assert_rows_equal(
        df, [("007", Decimal("1.50"), 4), (None, None, None), ("short", None, None)]
    )


def test_integer_columns_accept_whole_number_doubles(spark, tmp_path):
    path = write_file(
        tmp_path / "in.csv", [COLUMNS, ("12.0", "a"), ("12.5", "b"), ("-3.", "c")]
    )
    assert_rows_equal(
        read_csv(spark, path, COLUMNS), [(12, "a"), (None, "b"), (-3, "c")]
    )


@pytest.mark.parametrize("content", ["", "id,other\n1,2\n", "id,text,ID\n1,a,2\n"])
def test_rejects_header_with_missing_or_duplicate_columns(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(HeaderError):
        read_csv(spark, str(tmp_path / "in.csv"), COLUMNS)


@pytest.fixture(params=["128m", "2k"], ids=["one block", "many blocks"])
def any_blocks(spark, request):
    """Configure Spark to read each file as either one input split or many small splits."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def read_bytes(spark, directory, content):
    (directory / "in.csv").write_bytes(content)
    return read_csv(spark, str(directory / "in.csv"), COLUMNS, number_from=1)


@pytest.mark.usefixtures("any_blocks")
@pytest.mark.parametrize(("field", "text"), [(b"x", "x"), (b'"a\r\nb\r"', "a\r\nb\r")])
def test_mixed_line_endings_do_not_drop_or_alter_records(spark, tmp_path, field, text):
    line_endings = [b"\r\n"] * 500 + [b"\n"] * 500
    lines = (
        b"%d,%s%s" % (n, b"y" if n % 300 else field, ending)
        for n, ending in enumerate(line_endings)
    )
    expected = [(n, "y" if n % 300 else text, n + 1) for n in range(1000)]
    assert_rows_equal(
        read_bytes(spark, tmp_path, b"id,text\n" + b"".join(lines)), expected
    )


@pytest.mark.usefixtures("any_blocks")
def test_records_are_reassembled_across_splits_and_numbered_in_file_order(
    spark, tmp_path
):
    texts = [*TEXTS[-12:], "\n", '"\n"', 'id,text\n"a",\n\n' * 400, "plain\n" * 900]
    rows = list(enumerate(text and text[:6000] for text in texts * 2))
    for filename, file_rows, line_end in (
        ("a.csv", rows[:5], "\n"),
        ("b.csv", rows[5:], "\r\n"),
    ):
        write_file(tmp_path / filename, [COLUMNS, *file_rows], lineterminator=line_end)
    records = read_csv(spark, str(tmp_path), COLUMNS, number_from=100)
    assert_rows_equal(records, [(i, as_read(text), i + 100) for i, text in rows])
    assert count_records(spark, str(tmp_path)) == len(rows)


def test_records_round_trip_with_arbitrary_split_boundaries(spark, tmp_path):
    rng = random.Random(3)
    texts = ["".join(rng.choices('a,"\n\n\r', k=rng.randrange(9))) for _ in range(150)]
    path = write_file(tmp_path / "in.csv", [("text", "id"), *zip(texts, range(150))])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "23"}):
        records = read_csv(spark, path, COLUMNS, number_from=0)
    assert_rows_equal(records, [(as_read(text), i, i) for i, text in enumerate(texts)])


def test_skips_only_empty_lines_and_file_header(spark, tmp_path):
    records = read_bytes(spark, tmp_path, b"\nid,text\n1,a\n\r\n\n   \nid,text\n#2, b ")
    assert_rows_equal(
        records, [(1, "a", 1), (None, None, 2), (None, "text", 3), (None, " b ", 4)]
    )


csv_fields = st.lists(
    st.text(' a,"\\\r\n\0#N\U0001f4e6', max_size=6), min_size=3, max_size=3
)


@given(
    st.lists(csv_fields, min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_arbitrary_records_round_trip_through_parser(spark, records, quoting):
    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [(n, *map(as_read, record), False) for n, record in enumerate(records)]
    assert_rows_equal(
        parse_csv_texts(
            spark, map(serialize_record, records), dict.fromkeys("abc", "string")
        ),
        expected,
    )


def test_parser_skips_empty_pads_short_and_flags_malformed_records(spark):
    cases = {
        "7": (7, None, False),
        '"-7","NA"': (-7, None, False),
        "4.0,x": (None, "x", False),
        "4/5,na": (None, "na", False),
        "2147483648,x": (None, "x", False),
        "٥,x": (None, "x", False),
        '1,"' + 'a""' * 50_000 + '"': (1, 'a"' * 50_000, False),
        "1,a,": (None, None, True),
        '1,"open': (None, None, True),
        '1,"a"b': (None, None, True),
        '1,15" tv': (None, None, True),
    }
    expected = [(n, *parsed_row) for n, parsed_row in enumerate(cases.values())]
    assert_rows_equal(parse_csv_texts(spark, [*cases, "", None], COLUMNS), expected)


def test_single_incompatible_value_widens_inferred_type(spark):
    cases = {
        ("007", "-1", "NA"): ("bigint", 1),
        ("1", "2", "1" * 19): ("double", 0),
        ("7.", ".5", "-1.5e-3"): ("double", 0),
        ("1", "-Infinity", None): ("double", 1),
        (None, "", "null"): ("double", 3),
        ("1", "2", " 3"): ("string", 0),
        ("1", "2", "3\n"): ("string", 0),
        ("1", ".", "2"): ("string", 0),
    }
    names = [f"c{i}" for i in range(len(cases))]
    df = create_small_dataframe(
        spark, zip(*cases), ", ".join(f"{name} string" for name in names)
    )
    assert_rows_equal(
        infer_types(df),
        [(name, *expected) for name, expected in zip(names, cases.values())],
    )


def test_infers_types_when_schema_is_omitted(spark, tmp_path):
    df = read_csv(
        spark, write_file(tmp_path / "in.csv", ["abc", (1, 2.5, "x"), ("NA", 3, 4)])
    )
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]
    assert_rows_equal(df, [(1, 2.5, "x"), (None, 3.0, "4")])


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_counting_multiline_records_does_not_shuffle_text(spark, tmp_path, compression):
    df = create_wide_df(spark, tmp_path / "rows").selectExpr(
        "id", r"concat(text, '\n\n.') AS text"
    )
    write_csv(df, path := str(tmp_path / "csv"), compression)

    def assert_record_count():
        assert count_records(spark, path) == 20_000

    assert measure_shuffle_bytes(spark, assert_record_count) < 2_000_000
