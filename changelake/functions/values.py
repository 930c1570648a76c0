"""Helper expressions for string, binary and struct columns."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_PHONE_DIGITS = 7


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string; null if they aren't valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def fingerprint(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a payload, for duplicate detection."""
    return F.unhex(F.sha2(value, 256))


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    return F.concat_ws(
        ",",
        *[F.when(~left[name].eqNullSafe(right[name]), name) for name in field_names],
    )


def get_header_value(headers: Column, key: str) -> Column:
    """Return the value of the last message header with this key, decoded as UTF-8."""
    matching = F.filter(headers, lambda header: header["header_key"] == key)
    return decode_utf8(F.try_element_at(matching, F.lit(-1))["header_value"])


def canonical_email(email: Column) -> Column:
    """Normalize an email by trimming spaces and lowercasing ASCII letters; null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )


def canonical_phone(phone: Column) -> Column:
    """Normalize a phone number to digits only; null if it is too short to use as an identifier."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= _MIN_PHONE_DIGITS, digits)
