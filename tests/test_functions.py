"""Edge-case tests for column expressions, with and without ANSI mode."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changelake.functions import money, times, values
from changelake.operators.reports import create_literal_df
from tests.compare import rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper asserting that a column expression maps each dictionary key to its value."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_maps(expression, expected, input_type="string"):
        input_df = create_literal_df(
            spark, enumerate(expected), f"position int, given {input_type}"
        ).repartition(1)
        actual = rows(
            input_df.select("position", expression(F.col("given")).alias("found"))
        )
        assert (
            dict(zip(expected, [value for _, value in actual], strict=True)) == expected
        )

    return assert_maps


def test_decimal_text_rounds_to_cents_half_away_from_zero(check):
    valid = {
        "0.005": "0.01",
        "-0.005": "-0.01",
        "007": "7",
        "99999999.994": "99999999.99",
        "1." + "0" * 60: "1",
    }
    invalid = [
        "99999999.995",
        "9" * 45,
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e2",
        "12,50",
        "١٢",
        None,
    ]
    check(
        money.from_decimal_text,
        {text: Decimal(amount) for text, amount in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_number_text_rejects_jvm_specific_formats(check):
    valid = {" 12.5 ": 12.5, "1e2": 100.0, "-.5": -0.5}
    check(
        money.from_number_text,
        valid | dict.fromkeys(["123d", "NaN", "Infinity", "0x1p3", "", "12,50"]),
    )


def test_base64_amounts_decode_as_signed_cents(check):
    valid = {
        "AYag": "1000",
        "/w==": "-0.01",
        "gAA=": "-327.68",
        "AA==": "0",
        "1234": "1234",
    }
    invalid = ["f/////8=", "AAAAAAAA", "AYa", "AYag\n", ""]
    check(
        money.parse_amount,
        {text: Decimal(amount) for text, amount in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_parse_instant_accepts_millis_micros_and_iso8601(check):
    timestamp = datetime(2025, 11, 2, 6, 30, 0, 123_000)
    valid = dict.fromkeys(
        ["1762065000123", "1762065000123000", "2025-11-02T06:30:00.123Z"], timestamp
    )
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-11-02",
        "0000-01-01T00:00:00Z",
        " 5",
        "1.5",
        "9" * 18,
        "9" * 30,
    ]
    check(times.parse_instant, valid | dict.fromkeys(invalid))


def test_out_of_range_epoch_millis_return_null(check):
    min_millis = -62_135_596_800_000
    max_millis = 253_402_300_799_999
    valid = {
        min_millis: datetime.min,
        max_millis: datetime.max.replace(microsecond=999_000),
    }
    check(
        times.from_epoch_millis,
        valid | dict.fromkeys([min_millis - 1, max_millis + 1, 2**63 - 1]),
        "bigint",
    )


def test_timestamps_are_floored_in_utc(check):
    # 06:30 UTC on 2025-11-02 falls in New York's ambiguous hour at the end of daylight saving time.
    seconds = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        1_762_065_000_123: datetime(2025, 11, 2, 6, 30),
    }
    check(
        lambda millis: times.period_start(F.timestamp_millis(millis), times.SECOND),
        seconds,
        "bigint",
    )
    days = {-1: date(1969, 12, 31), 0: date(1970, 1, 1)}
    check(lambda millis: times.utc_day(F.timestamp_millis(millis)), days, "bigint")


def test_normalizes_email_ascii_case_and_phone_punctuation(check):
    check(
        values.canonical_email,
        {" Al@X.test ": "al@x.test", "É@x": "É@x", "\ta@x": "\ta@x", "  ": None},
    )
    check(
        values.canonical_phone,
        {"+1 (555) 010": "1555010", "555-010": None, "٠١٢٣٤٥٦٧": None},
    )


def test_whole_cent_doubles_sum_exactly(spark):
    amounts_df = create_literal_df(
        spark,
        [(0.1,)] * 1000 + [(99999999.99,), (-99999999.99,), (None,)],
        "amount double",
    )
    assert rows(amounts_df.agg(money.sum_double_amounts(F.col("amount")))) == [(100.0,)]
