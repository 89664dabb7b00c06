"""Unit tests for column expressions."""

import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from repomart.functions.numbers import parse_count, safe_divide, round_half_even
from repomart.functions.text import (
    WHITE_SPACE,
    clean_entries,
    parse_flag,
    split_entries,
    strip,
)
from repomart.functions.tiers import SIZE_TIERS, STAR_TIERS
from repomart.functions.times import (
    timestamp_literal,
    parse_instant,
    utc_date,
    whole_days_between,
)
from tests.samples import AS_OF, create_df


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture(params=["strict_utc", "lenient_elsewhere"])
def evaluate(request, spark, configure):
    """Return an expression evaluator. Results must not depend on ANSI mode or the session time zone."""
    if request.param == "lenient_elsewhere":
        configure("spark.sql.ansi.enabled", False)
        configure("spark.sql.session.timeZone", "Pacific/Auckland")

    def evaluate_expression(expression, values, data_type="string") -> list:
        df = create_df(
            spark, [{"value": value} for value in values], f"value {data_type}"
        )
        return df.select(expression(col("value"))).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_parse_count_truncates_toward_zero_and_defaults_invalid_to_zero(evaluate):
    valid_cases = {
        "1234.0": 1234,
        "1.9": 1,
        "-1.9": -1,
        "-0.5": 0,
        "1e3": 1000,
        "25E-1": 2,
        " 740 ": 740,
        "+12": 12,
    }
    boundary_cases = {"5.": 5, ".5e1": 5} | {
        f"{number}.9": number for number in (2**63 - 1, -(2**63), 2**53 + 1)
    }
    precision_cases = {
        f"0.{'9' * 30}": 0,
        f"{'9' * 30}e-28": 99,
        f"99.{'9' * 30}e-1": 9,
    }
    invalid_inputs = [
        None,
        "",
        "?",
        "1,234",
        "2.4k",
        "1d",
        "0x1F",
        "NaN",
        "inf",
        "1 2",
        str(2**63),
        "1e30",
        "1e999999999",
    ]
    cases = {
        **valid_cases,
        **boundary_cases,
        **precision_cases,
        **dict.fromkeys(invalid_inputs, 0),
    }
    assert evaluate(parse_count, cases) == list(cases.values())


def test_parse_count_matches_python_decimal_on_random_input(evaluate):
    def parse_with_python(text: str) -> int:
        try:
            number = Decimal(text)
        except InvalidOperation:
            return 0
        return int(number) if -(2**63) - 1 < number < 2**63 else 0

    rng = random.Random(11)
    fragments = [
        "0",
        "0" * 20,
        "1",
        "7",
        "25",
        "9" * 10,
        ".",
        ".",
        "e",
        "E",
        "+",
        "-",
        " ",
        ",",
        "k",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 7))) for _ in range(20_000)
    ]
    assert [
        text
        for text, count in zip(texts, evaluate(parse_count, texts))
        if count != parse_with_python(text)
    ] == []


def test_round_half_even_matches_numpy(evaluate):
    values = [0.575, 0.125, 2.675, -0.125, *(i / 1_000 for i in range(5, 2_000, 10))]
    assert (
        evaluate(lambda value: round_half_even(value, 2), values, "double")
        == np.round(values, 2).tolist()
    )


def test_safe_divide_treats_zero_denominator_as_one(evaluate):
    assert evaluate(
        lambda denominator: safe_divide(lit(6), denominator), [0, 4, -2, None], "bigint"
    ) == [6, 1.5, -3, None]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    padded = [f"{space}a{space}b{space}" for space in WHITE_SPACE]
    assert evaluate(strip, [*padded, WHITE_SPACE, None]) == [
        *(text.strip() for text in padded),
        "",
        None,
    ]


def test_entries_preserve_order_case_and_duplicates(evaluate):
    cases = {
        "a, b,,a ,": ["a", "b", "a"],
        "B,a,,B": ["B", "a", "B"],
        "\tx y\xa0,é": ["x y", "é"],
        " , ": [],
        "": [],
    }
    assert evaluate(split_entries, cases) == list(cases.values())
    assert evaluate(clean_entries, [None, [None, " a", "", "a"]], "array<string>") == [
        [],
        ["a", "a"],
    ]


def test_parse_flag_treats_only_true_and_one_as_true(evaluate):
    assert evaluate(parse_flag, ["True", "true", "TRUE", "1"]) == [True] * 4
    assert (
        evaluate(parse_flag, ["False", "0", "yes", "True ", "1.0", "", None])
        == [False] * 7
    )


def test_tier_upper_bounds_are_inclusive(evaluate):
    rising, popular, trending, hot, legendary = STAR_TIERS.labels
    stars = {
        None: None,
        0: None,
        1: rising,
        5_000: rising,
        5_001: popular,
        20_001: trending,
        100_000: hot,
    }
    assert evaluate(STAR_TIERS.label_of, [*stars, 100_001], "bigint") == [
        *stars.values(),
        legendary,
    ]
    sizes = {
        -1: None,
        0: "Tiny (<1MB)",
        1_000: "Tiny (<1MB)",
        1_001: "Small (1-10MB)",
        100_001: "Large (100MB+)",
    }
    assert evaluate(SIZE_TIERS.label_of, sizes, "bigint") == list(sizes.values())


def test_parse_instant_assumes_utc_unless_offset_is_given(evaluate):
    cases = {
        "2019-06-02T08:15:40Z": utc(2019, 6, 2, 8, 15, 40),
        "2019-06-02 08:15:40": utc(2019, 6, 2, 8, 15, 40),
        "2019-06-02T08:15:40.1234567-05:30": utc(2019, 6, 2, 13, 45, 40, 123_456),
        "2020-02-29": utc(2020, 2, 29),
        "2021-09-26T02:30:00": utc(2021, 9, 26, 2, 30),
    }
    assert evaluate(parse_instant, cases) == list(cases.values())


def test_parse_instant_returns_null_for_invalid_input(evaluate):
    texts = [
        None,
        "",
        "2019",
        "2019-6-2",
        "02/06/2019",
        "2021-02-29",
        "2019-06-02Z",
        " 2019-06-02",
        "2019-06-02\n",
        "2019-06-02T08:15",
        "2019-06-02T24:00:00Z",
        "2019-06-02T08:15:40 UTC",
        "2019-06-02T08:15:40+25:00",
        "now",
    ]
    assert evaluate(parse_instant, texts) == [None] * len(texts)


def test_parse_instant_matches_python_datetime_on_random_input(evaluate):
    def parse_with_python(text: str) -> datetime | None:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?",
            text,
        ):
            return None
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)

    rng = random.Random(12)
    parts = (
        ["0000", "0002", "1582", "1900", "1969", "2024", "9998", "24"],
        ["-02-29", "-10-10", "-12-31", "-04-31", "-13-01", "-01-00", "-1-1"],
        [
            "",
            "T00:00:00",
            " 23:59:59",
            "T23:59:60",
            "T24:00:00",
            "T12:60:00",
            "t01:02:03",
            "  01:02:03",
        ],
        ["", "", ".5", ".000001", ".9999999999", "."],
        [
            "",
            "",
            "Z",
            "z",
            "+00:00",
            "-00:30",
            "+05:45",
            "-18:00",
            "+01:60",
            "+0100",
            "+24:00",
        ],
    )
    texts = ["".join(map(rng.choice, parts)) for _ in range(20_000)]
    assert [
        text
        for text, timestamp in zip(texts, evaluate(parse_instant, texts))
        if timestamp != parse_with_python(text)
    ] == []


def test_whole_days_between_rounds_down(evaluate):
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    cases = {
        AS_OF: 0,
        AS_OF + microsecond: -1,
        AS_OF - day + microsecond: 0,
        AS_OF - day: 1,
        AS_OF - 150_000 * day + microsecond: 149_999,
    }
    assert evaluate(
        lambda start: whole_days_between(start, timestamp_literal(AS_OF)),
        cases,
        "timestamp",
    ) == list(cases.values())


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        utc(2019, 12, 31, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert evaluate(utc_date, timestamps, "timestamp") == [
        date(2019, 12, 31),
        date(1969, 12, 31),
    ]
