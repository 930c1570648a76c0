"""Expressions for parsing monetary amounts from connector encodings and summing them exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from changelake.schemas import MONEY, MONEY_TOTAL

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_SUB_CENT_PATTERN = r"\.[0-9]{2}0*[1-9]"
_NUMBER_PATTERN = r"\A\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"
_BASE64_CHAR = "[A-Za-z0-9+/]"
_BASE64_UP_TO_FIVE_BYTES = rf"\A({_BASE64_CHAR}{{4}}|({_BASE64_CHAR}{{4}})?({_BASE64_CHAR}{{2}}==|{_BASE64_CHAR}{{3}}=))\z"


def is_decimal_text(text: Column) -> Column:
    """Check whether ``text`` is a decimal string: digits with an optional minus sign and fractional part."""
    return text.rlike(_DECIMAL_PATTERN)


def has_sub_cent_precision(text: Column) -> Column:
    """Check whether a decimal string has a nonzero digit after the second decimal place."""
    return text.rlike(_SUB_CENT_PATTERN)


def from_decimal_text(text: Column, money: DecimalType = MONEY) -> Column:
    """Parse a decimal string to the nearest cent, rounding half away from zero; null if invalid or out of range."""
    return F.when(is_decimal_text(text), text.try_cast(money))


def from_number_text(text: Column) -> Column:
    """Parse a numeric string as a double. A plain cast would also accept 'NaN' and base64 such as '123d'."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def amount_encoding(text: Column) -> Column:
    """Detect the encoding: 'decimal', 'base64' or null. Four-digit strings match both and are treated as decimal."""
    return F.when(is_decimal_text(text), "decimal").when(
        text.rlike(_BASE64_UP_TO_FIVE_BYTES), "base64"
    )


def parse_amount(text: Column, money: DecimalType = MONEY) -> Column:
    """Parse an amount from a decimal string or base64-encoded cents (big-endian two's complement)."""
    raw_bytes = F.unbase64(F.when(text.rlike(_BASE64_UP_TO_FIVE_BYTES), text))
    unsigned = F.conv(F.hex(raw_bytes), 16, 10).cast("bigint")
    unused_bits = 64 - 8 * F.octet_length(raw_bytes)
    cents = F.call_function(
        "shiftright", F.call_function("shiftleft", unsigned, unused_bits), unused_bits
    )
    base64_amount = (cents.cast("decimal(13,0)") / 100).try_cast(money)
    return F.when(is_decimal_text(text), text.try_cast(money)).otherwise(base64_amount)


def sum_decimal_amounts(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_double_amounts(amount: Column) -> Column:
    """Sum amounts stored as doubles, returning null if there are none.

    Whole cents add up exactly in a double, so summing cents makes the total independent of
    row order while staying as fast as a plain sum. Amounts with sub-cent precision are not rounded.
    """
    cents = F.rint(amount * 100)
    return F.sum(F.when(cents / 100 == amount, cents).otherwise(amount * 100)) / 100
