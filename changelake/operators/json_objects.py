"""Strict, field-level parsing of JSON objects with one parse per row.

``from_json`` already returns null for a field with a type mismatch and keeps the others. By default it also
accepts invalid UTF-8, ignores trailing content, returns partial results for malformed JSON and
reformats numbers read as strings (12345678.9 becomes 1.23456789E7). This module handles those cases.
Only rows flagged by the initial checks are parsed again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from changelake.functions.values import decode_utf8
from changelake.schemas import BOOLEAN, STRING, build_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
# Numbers whose text may change in a round trip: those with a fraction or an exponent, and negative zero.
_LOSSY_NUMBER = r"(?:-0|-?[0-9]++[.eE])"
_SPECIAL_NUMBER_LITERALS = (
    """'0', 'Infinity', '-Infinity', '"Infinity"', '"-Infinity"'"""
)
_PARSED_OBJECT_SQL = "get(_frame.items, 0)"


def parse_object(
    df: DataFrame, value: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse the binary or string column ``value`` as a JSON object. Supports streaming DataFrames.

    Adds ``doc``, the object parsed with ``schema``, which is null unless the value is exactly one complete
    UTF-8 JSON object. Fields that are missing or don't match their type are null.
    Also adds ``has_unfit_field``, which flags rows where a declared field has a type mismatch.
    """
    text = F.col("_text")
    has_parse_error = F.isnotnull("_frame.fault")
    is_well_formed = F.from_json(
        _wrap_json(text), build_struct(_closed=BOOLEAN), _STRICT_JSON_OPTIONS
    )["_closed"]
    is_fully_parsed = F.when(has_parse_error, is_well_formed).otherwise(
        F.col("_frame._closed")
    )
    is_single_value = (
        F.expr("size(_frame.items) = 1") & is_fully_parsed & _is_safely_wrapped(text)
    )
    return (
        df.withColumn("_text", decode_utf8(value))
        .withColumn("_frame", _parse_wrapped_json(text, schema))
        .withColumns(
            {
                "_doc": F.when(is_single_value, _preserve_number_text(schema)),
                "_has_fault": has_parse_error,
            }
        )
        # The generator blocks predicate pushdown, so downstream filters don't inline and repeat the parse.
        .withColumn("doc", F.explode(F.array("_doc")))
        .withColumn("has_unfit_field", F.expr("doc IS NOT NULL AND _has_fault"))
        .drop("_text", "_frame", "_doc", "_has_fault")
    )


def _wrap_json(text: Column) -> Column:
    """Wrap the text in a document whose ``_closed`` sentinel is parsed only if there is no trailing content."""
    return F.concat(F.lit('{"items":['), text, F.lit('],"_closed":true}'))


def _is_safely_wrapped(text: Column) -> Column:
    """Check that the text doesn't break out of the wrapper's array by reparsing it in a wrapper without one."""
    object_wrapper = F.concat(F.lit('{"item":'), text, F.lit(',"_closed":true}'))
    return (
        ~text.contains("]")
        | F.from_json(
            object_wrapper, build_struct(_closed=BOOLEAN), _STRICT_JSON_OPTIONS
        )["_closed"]
    )


def _parse_wrapped_json(text: Column, schema: DataType) -> Column:
    return F.from_json(
        _wrap_json(text),
        build_struct(items=ArrayType(schema), _closed=BOOLEAN, fault=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _preserve_number_text(schema: DataType) -> Column:
    """Return the parsed object, reparsing with numbers quoted if a string field may hold a reformatted number."""
    string_fields = dict(_iter_string_fields(_PARSED_OBJECT_SQL, schema))
    if not string_fields:
        return F.expr(_PARSED_OBJECT_SQL)
    name_pattern = "|".join(
        sorted({re.escape(name) for name in string_fields.values()})
    )
    has_lossy_number = F.expr(
        " OR ".join(
            _has_lossy_number_sql(path, name) for path, name in string_fields.items()
        )
    )
    quoted_text = F.regexp_replace(
        "_text", rf'("(?:{name_pattern})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])', '$1"$2"'
    )
    reparsed = F.get(_parse_wrapped_json(quoted_text, schema)["items"], 0)
    return F.when(has_lossy_number, reparsed).otherwise(F.expr(_PARSED_OBJECT_SQL))


def _has_lossy_number_sql(path: str, name: str) -> str:
    """Build a SQL predicate for lossy numbers. The expensive regex runs only if the parsed field looks numeric."""
    looks_numeric = f"contains({path}, '.') AND NOT contains({path}, ' ') OR {path} IN ({_SPECIAL_NUMBER_LITERALS})"
    return rf"""({looks_numeric}) AND _text RLIKE r'"{re.escape(name)}"\s*+:\s*+{_LOSSY_NUMBER}'"""


def _iter_string_fields(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    """Yield the SQL path and name of every string field nested under ``path``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            field_path = f"{path}.`{field.name}`"
            if field.dataType == STRING:
                yield field_path, field.name
            else:
                yield from _iter_string_fields(field_path, field.dataType)
