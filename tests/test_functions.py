"""Edge case tests for column expressions."""

from datetime import date, datetime
from hashlib import md5

import pytest
from pyspark.sql.functions import array, col, lit

from starmart.functions import identifiers, numbers, text, times
from starmart.operators.frames import create_literal_df
from tests.samples import epoch_ms


@pytest.fixture
def evaluate(spark):
    def run(column_fn, sql_type, values):
        df = create_literal_df(
            spark, [(value,) for value in values], {"value": sql_type}
        )
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return run


def test_timestamps_preserve_milliseconds_before_and_after_epoch(evaluate):
    assert evaluate(
        times.instant, "bigint", [-1, 0, epoch_ms(milliseconds=796), None, 2**63 - 1]
    ) == [
        datetime(1969, 12, 31, 23, 59, 59, 999000),
        datetime(1970, 1, 1),
        datetime(2020, 1, 6, 10, 0, 0, 796000),
        None,
        None,
    ]


def test_truncates_seconds_toward_epoch_but_floors_dates_and_hours(evaluate):
    assert evaluate(times.whole_second, "bigint", [-1, -1500, 1999]) == [
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1, 0, 0, 1),
    ]
    assert evaluate(times.utc_date, "bigint", [-1, 0]) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate(times.hour_start, "bigint", [-1, -(2**63)]) == [
        datetime(1969, 12, 31, 23),
        None,
    ]
    assert evaluate(times.hour_of_day, "bigint", [-1, epoch_ms()]) == [23, 10]


@pytest.mark.parametrize(
    ("numbering", "expected"),
    [
        (times.WeekdayNumbering.MONDAY_0, [6, 0, 5]),
        (times.WeekdayNumbering.SUNDAY_0, [0, 1, 6]),
        (times.WeekdayNumbering.SUNDAY_1, [1, 2, 7]),
    ],
)
def test_weekday_numbering_for_sunday_monday_and_saturday(
    evaluate, numbering, expected
):
    assert (
        evaluate(
            numbering.of,
            "date",
            [date(2020, 1, 5), date(2020, 1, 6), date(2020, 1, 11)],
        )
        == expected
    )


def test_iso_week_can_cross_year_boundary(evaluate):
    def extract_date_parts(timestamp):
        return array(*times.calendar_parts(timestamp).values())

    timestamps = [
        datetime(2018, 12, 31, 23, 59),
        datetime(2021, 1, 3),
        datetime(2024, 2, 29, 7),
    ]
    assert evaluate(extract_date_parts, "timestamp_ntz", timestamps) == [
        [23, 31, 1, 12, 2018],
        [0, 3, 53, 1, 2021],
        [7, 29, 9, 2, 2024],
    ]


def test_parses_user_id_only_from_ascii_digits(evaluate):
    assert evaluate(identifiers.digits_as_id, "string", ["8", "007", "9" * 18]) == [
        8,
        7,
        int("9" * 18),
    ]
    invalid_ids = ["", " 8", "8 ", "8\n", "+8", "-8", "8.0", "x", "٣", "1" * 19, None]
    assert evaluate(identifiers.digits_as_id, "string", invalid_ids) == [None] * len(
        invalid_ids
    )


def test_hash_key_uses_timestamp_formatted_to_seconds(evaluate):
    keys = evaluate(
        lambda ts: identifiers.hash_key(lit(139), times.whole_second(ts)),
        "bigint",
        [epoch_ms() + 796, None],
    )
    assert keys == [md5(b"1392020-01-06 10:00:00").hexdigest(), None]


@pytest.mark.parametrize(("slices", "digits"), [(8, 1), (6, 8)])
def test_distribution_slice_uses_md5_prefix(evaluate, slices, digits):
    keys = ["a", "é", "", "S17"]
    expected = [
        int(md5(key.encode()).hexdigest()[:digits], 16) % slices for key in keys
    ]
    assert evaluate(
        lambda key: identifiers.distribution_slice(key, slices), "string", [*keys, None]
    ) == [*expected, 0]


def test_integer_truncation_and_rounding(evaluate):
    values = [152.92, 152.5, 0.49999999999999994, -0.4, -1.5, 1e18, -1e300, None]
    assert evaluate(numbers.truncate_whole, "double", values) == [
        152,
        152,
        0,
        0,
        -1,
        None,
        None,
        None,
    ]
    assert evaluate(numbers.nearest_whole, "double", values) == [
        153,
        153,
        0,
        0,
        -2,
        None,
        None,
        None,
    ]
    assert evaluate(numbers.drop_fraction, "double", values) == [
        152,
        152,
        0,
        0,
        -1,
        1e18,
        -1e300,
        None,
    ]


def test_text_normalisation(evaluate):
    values = ["  CAFÉ   Noir ", "a\tb", "", None]
    assert evaluate(text.normalised, "string", values) == [
        "café noir",
        "a\tb",
        "",
        None,
    ]
    assert evaluate(text.normalised, "string", [None]) == [None]
