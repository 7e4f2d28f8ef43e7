"""Tests for the SQL expression builders, checked against Python equivalents. The malformed inputs are synthetic."""

import hashlib
from datetime import datetime

from holdfast.functions.numbers import finite_or_null, parse_number
from holdfast.functions.sql import literal
from holdfast.functions.text import md5_bucket, parse_json, strip, title_case
from holdfast.functions.times import parse_timestamp, full_days_between
from holdfast.scoring.sentences import format_numeric
from holdfast.sources.tables import create_small_dataframe
from tests.support import column


def evaluate(spark, expression, values, data_type="string"):
    return column(
        create_small_dataframe(
            spark, enumerate(values), f"row_id int, value {data_type}"
        ),
        expression,
    )


def test_parse_timestamp_accepts_only_valid_dates_in_supported_formats(spark):
    valid_inputs = [
        "2024-02-29",
        "2025-03-09 02:30:00",
        "2025-01-01 10:00:00.5",
        "2025-01-01 23:59:59.999999",
    ]
    invalid_inputs = [
        "2025-02-29",
        "2025-1-1",
        "2025-01-01T10:00:00",
        "2025-01-01 10:00",
        "2025-01-01 24:00:00",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01 10:00:00.1234567",
        "2025-01-01 10:00:00Z",
        "0000-01-01",
        "",
        None,
    ]
    expected = [datetime.fromisoformat(text) for text in valid_inputs] + [None] * len(
        invalid_inputs
    )
    assert (
        evaluate(spark, parse_timestamp("value"), valid_inputs + invalid_inputs)
        == expected
    )


def test_full_days_between_counts_elapsed_days_not_calendar_days(spark):
    start_times = [
        datetime(2026, 1, 1, 23),
        datetime(2026, 1, 1, 1),
        datetime(2026, 3, 1),
        None,
    ]
    days_expr = full_days_between("value", literal(datetime(2026, 1, 2, 1)), at_least=0)
    assert evaluate(spark, days_expr, start_times, "timestamp_ntz") == [0, 1, 0, None]


def test_parses_only_finite_decimal_numbers(spark):
    valid_inputs = {"1": 1.0, " -2.5\t": -2.5, "+.5": 0.5, "1.2e1": 12.0, "7.": 7.0}
    invalid_inputs = [
        "?",
        "inf",
        "NaN",
        "1,250",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
        "e",
        "-",
        " ",
        "",
        None,
    ]
    parsed = evaluate(
        spark, finite_or_null(parse_number("value")), [*valid_inputs, *invalid_inputs]
    )
    assert parsed == [*valid_inputs.values(), *[None] * len(invalid_inputs)]


def test_title_case_and_strip_match_python(spark):
    texts = ["pro-annual", "PRO", " pro plus\t", "été 2x", "o'neil", " x\n", "123", ""]
    assert evaluate(spark, title_case("value"), texts) == [
        text.title() for text in texts
    ]
    assert evaluate(spark, strip("value"), texts) == [text.strip() for text in texts]


def test_md5_bucket_uses_full_digest(spark):
    texts = [f"customer-{number}:ü" for number in range(300)]
    expected = [
        int.from_bytes(hashlib.md5(text.encode()).digest()) % 100 for text in texts
    ]
    assert evaluate(spark, md5_bucket("value", 100), texts) == expected


def test_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "'; DROP TABLE x; --",
        "line\nbreak",
        "%_😀",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_parse_json_requires_single_complete_value(spark):
    texts = [
        '{"a": 1}',
        '{"a": 1} trailing',
        '{"a": 1}}',
        '{"a": 1}, "b": 2',
        '{"a": 1',
        "[1]",
        "",
        None,
    ]
    assert (
        evaluate(spark, parse_json("value", "map<string, string>"), texts)
        == [{"a": "1"}] + [None] * 7
    )


def test_format_numeric_rounds_half_to_even(spark):
    assert evaluate(
        spark, format_numeric("value", "0"), [2.5, 3.5, -0.2, 1e300], "double"
    ) == ["2", "4", "0", None]
    assert evaluate(
        spark, format_numeric("value", "0.00"), [-0.126, 0.0, 12.0], "double"
    ) == ["-0.13", "0.00", "12.00"]
    assert evaluate(spark, format_numeric("value", "0%"), [0.125, 7 / 6], "double") == [
        "12%",
        "117%",
    ]
