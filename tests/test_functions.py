"""Tests for column expressions against known values and pure Python reference implementations."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.helpers import evaluate_expression
from tests.marketplace import EDGE_CASE_TIMESTAMPS
from tillwise.functions import arithmetic, columns, times
from tillwise.functions.text import title_case, upper_case
from tillwise.runtime.session import settings

timestamps = st.datetimes(datetime(1, 1, 1), datetime(9999, 12, 31)).map(
    lambda dt: dt.replace(microsecond=0)
)


def test_title_case_capitalizes_after_any_non_letter(spark):
    cases = {
        "vila d'éxo-RUTA 2a": "Vila D'Éxo-Ruta 2A",
        "SÃO  TEÇO ": "São  Teço ",
        "sa\N{COMBINING TILDE}o": "Sa\N{COMBINING TILDE}O",
        "içá PIAÇU": "Içá Piaçu",
        "Ⅷx": "ⅧX",
        "": "",
        None: None,
    }
    assert evaluate_expression(
        spark, title_case("text"), zip(cases), "text string"
    ) == list(cases.values())


@given(
    st.lists(st.text("abzABZéÉçÇжЖ 2-'\n\N{COMBINING TILDE}\N{PACKAGE}"), min_size=10)
)
def test_title_case_capitalizes_each_run_of_letters(spark, texts):
    expected = [
        "".join("".join(run).capitalize() for _, run in groupby(text, str.isalpha))
        for text in texts
    ]
    assert (
        evaluate_expression(spark, title_case("text"), zip(texts), "text string")
        == expected
    )


def test_upper_case_is_locale_independent(spark):
    assert evaluate_expression(
        spark, upper_case("text"), zip(["içá", None]), "text string"
    ) == ["IÇÁ", None]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    parsed = evaluate_expression(
        spark, times.parse_timestamp("text"), zip(EDGE_CASE_TIMESTAMPS), "text string"
    )
    assert parsed == [None] * (len(EDGE_CASE_TIMESTAMPS) - 1) + [
        datetime(2017, 10, 15, 0, 30)
    ]


@given(st.lists(timestamps, min_size=10))
def test_timestamp_parse_and_format_round_trip(spark, values):
    texts = [value.isoformat(" ") for value in values]
    round_trip = times.format_timestamp(times.parse_timestamp("text"))
    assert evaluate_expression(spark, round_trip, zip(texts), "text string") == texts


@given(st.lists(st.tuples(timestamps, timestamps), min_size=10))
def test_elapsed_days_round_down(spark, pairs):
    overnight_pair = datetime(2018, 1, 1, 23), datetime(2018, 1, 2, 1)
    pairs = [overnight_pair, overnight_pair[::-1], *pairs]
    days = evaluate_expression(
        spark, times.elapsed_days("a", "b"), pairs, "a timestamp_ntz, b timestamp_ntz"
    )
    assert days == [(end - start).days for start, end in pairs]
    assert days[:2] == [0, -1]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Apia"])
def test_time_functions_ignore_dst_gaps(spark, zone):
    expr = struct(
        times.elapsed_days("a", "b"),
        times.elapsed_hours("a", "b"),
        times.fractional_days("a", "b"),
        times.year_month("a"),
        *times.calendar_parts("a").values(),
    )
    interval = datetime(2017, 10, 15, 0, 30), datetime(2017, 11, 6, 6, 30)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        (actual,) = evaluate_expression(
            spark, expr, [interval], "a timestamp_ntz, b timestamp_ntz"
        )
    assert tuple(actual) == (22, 534.0, 22.25, "2017-10", 2017, 10, 15, 0, 6, 4)


def test_weekday_name_month_name_and_month_index(spark):
    expr = struct(
        times.weekday_name("n"),
        times.month_name("n"),
        times.month_index(lit(2018), "n", lit(2016)),
    )
    actual = evaluate_expression(spark, expr, zip([0, 6, 12, None]), "n int")
    assert list(map(tuple, actual)) == [
        ("Monday", None, 24),
        ("Sunday", "Jun", 30),
        (None, "Dec", 36),
        (None, None, None),
    ]


def reference_rounded_ratio(cents, divisor):
    if divisor == 0:
        return None
    quotient = Fraction(cents, divisor)
    return math.copysign(math.floor(abs(quotient) + Fraction(1, 2)) / 100, quotient)


@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-50, 10**15)), min_size=10
    )
)
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    pairs = [(201, 2), (-201, 2), (10**15 - 1, 2 * 10**15), (5, 0), *pairs]
    rows = [(Decimal(cents).scaleb(-2), divisor) for cents, divisor in pairs]
    actual = evaluate_expression(
        spark, arithmetic.rounded_ratio("a", "b"), rows, "a decimal(38,2), b bigint"
    )
    assert actual == [reference_rounded_ratio(*pair) for pair in pairs]
    assert actual[:4] == [1.01, -1.01, 0.0, None]


def test_rounded_ratio_is_exact_for_integers(spark):
    rounded = spark.range(2000).select("id", arithmetic.rounded_ratio("id", lit(200)))
    assert dict(rounded.collect()) == {
        n: reference_rounded_ratio(100 * n, 200) for n in range(2000)
    }


def test_nulls_propagate_except_in_flag(spark):
    expr = struct(
        arithmetic.clip_lower("n", 1),
        arithmetic.percentage(lit(1), "n"),
        columns.label_by_threshold(col("n"), [(2, "some"), (4, "many")], "few"),
        columns.flag(col("n") > 1),
    )
    actual = evaluate_expression(spark, expr, zip([0, 2, 4, None]), "n int")
    assert list(map(tuple, actual)) == [
        (1, None, "few", 0),
        (2, 50.0, "some", 1),
        (4, 25.0, "many", 1),
        (None, None, None, 0),
    ]
