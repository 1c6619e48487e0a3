"""Serialise and parse individual records as CSV lines or JSON objects.

Both directions use the same options, so nulls, NaN, microseconds, leading and trailing spaces,
commas, quotes and line breaks all round-trip. The only loss is that CSV reads empty strings back
as null.
"""

import json
import sys
import urllib.parse
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    expr,
    from_csv,
    from_json,
    get,
    json_array_length,
    lit,
    make_valid_utf8,
    printf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    signum,
    struct,
    substring_index,
    to_csv,
    to_json,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from flowscope.functions.columns import column, quoted

FORMATS = ("csv", "json")

_TIME_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_OPTIONS = {
    **_TIME_OPTIONS,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_JSON_OPTIONS = {**_TIME_OPTIONS, "allowSingleQuotes": "false"}

# Spark's CSV parser applies its own rules to unescaped quotes. It also treats U+FFFF as a line
# terminator, leaking the remaining text into the next record, and can drop a NUL. These characters
# are therefore never passed to it unencoded.
_CSV_SPECIAL_CHARS = '"\uffff\0'

# A field ends at the next comma. In a quoted field, commas delimit only after the closing quote.
_CSV_FIELD = ',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED_CONTENT = r'^"((?:[^"]++|"")*+)"?\z'


def check_format(text_format: str) -> None:
    """Raise ``ValueError`` if the record format is not supported."""
    if text_format not in FORMATS:
        raise ValueError(f"Unknown record format {text_format!r}; use one of {FORMATS}")


def format_record(
    schema: StructType, text_format: str, *, json_nulls: bool = False
) -> Column:
    """Serialise the schema's columns as text, writing doubles in their shortest round-trip form.

    CSV writes an empty field for each null to preserve field positions. JSON omits null fields
    unless ``json_nulls`` is set.
    """
    check_format(text_format)
    fields = {name: column(name) for name in schema.names}
    double_columns = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    if text_format == "csv":
        fields |= {
            name: _format_shortest_double(fields[name]).alias(name)
            for name in double_columns
        }
        return to_csv(struct(*fields.values()), CSV_OPTIONS)

    options = {**_JSON_OPTIONS, "ignoreNullFields": str(not json_nulls).lower()}
    text = to_json(struct(*fields.values()), options)
    for name in double_columns:
        # Quotes inside JSON strings are escaped, so the key-value pair cannot match anywhere else.
        key = lit(f"{json.dumps(name, ensure_ascii=False)}:")
        default_repr = fields[name].cast("string")
        search_text = when(
            _may_have_excess_digits(fields[name]), concat(key, default_repr)
        ).otherwise("")
        text = replace(
            text, search_text, concat_ws("", key, _format_shortest_double(fields[name]))
        )
    return text


def parse_record(
    text: Column,
    schema: StructType,
    text_format: str,
    selected_fields: Sequence[str] = (),
) -> Column:
    """Parse text into a struct, matching CSV fields by position and JSON keys by exact name.

    Parsing is permissive and never fails: missing or mistyped values become null without affecting
    other fields. Null input, or JSON that is not exactly one complete object, yields a record with
    no values.

    If ``selected_fields`` is given, the struct contains only those fields, in that order. JSON
    parsing then skips all other keys, and CSV parsing stops at the last selected field.
    """
    check_format(text_format)
    schema = schema.toNullable()
    pruned_schema = (
        StructType([schema[name] for name in selected_fields])
        if selected_fields
        else schema
    )
    if text_format == "json":
        return _parse_json(text, pruned_schema)
    if not selected_fields:
        return _parse_csv(text, schema)

    def project_fields(record: Column) -> Column:
        return struct(*(record[name].alias(name) for name in selected_fields))

    prefix_schema = schema[: max(map(schema.names.index, selected_fields)) + 1]
    return transform(array(_parse_csv(text, prefix_schema)), project_fields)[0]


def parse_time(text: Column) -> Column:
    """Parse a timestamp in the record timestamp format, returning null if it is invalid."""
    return when(
        text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}\z"),
        text.try_cast("timestamp_ntz"),
    )


def _may_have_excess_digits(value: Column) -> Column:
    """Return whether Java 17 may format a double with excess digits, e.g. 17 digits for 2e23."""
    abs_value = F.abs(value)
    return abs_value.between(2.0**53, sys.float_info.max) | (
        (abs_value > 0) & (abs_value < 1e-3)
    )


def _format_shortest_double(value: Column) -> Column:
    """Format a double in Java notation, using the fewest digits that round-trip."""

    def format_scientific(precision: Column) -> Column:
        return printf(concat(lit("%."), precision.cast("string"), lit("E")), value)

    candidates = transform(sequence(lit(0), lit(16)), format_scientific)
    # Doubles are spaced wider above a power of two, so 16 digits may round-trip only if rounded up.
    mantissa, exponent = (
        substring_index(format_scientific(lit(15)), "E", side) for side in (1, -1)
    )
    rounded_up = mantissa.cast("decimal(16, 15)") + signum(value).cast("int") * expr(
        "1E-15BD"
    )
    candidates = array_insert(
        candidates, 17, concat_ws("E", rounded_up.cast("string"), exponent)
    )
    shortest = get(F.filter(candidates, lambda text: text.cast("double") == value), 0)
    # Normalise to Java notation, e.g. 2E+07 to 2.0E7.
    with_decimal_point = regexp_replace(shortest, r"^(-?\d)E", "$1.0E")
    normalized = regexp_replace(with_decimal_point, r"E\+?(-?)0*", "E$1")
    return coalesce(
        when(_may_have_excess_digits(value), normalized), value.cast("string")
    )


def _parse_csv(text: Column, schema: StructType) -> Column:
    """Parse a CSV record of any length, splitting fields as described by ``_CSV_FIELD``.

    Text without quotes is split at every comma.
    """
    has_special_chars = lit(False)
    for character in _CSV_SPECIAL_CHARS:
        has_special_chars |= contains(text.cast("binary"), lit(character.encode()))
    parsed = from_csv(
        substring_index(text, ",", len(schema)), schema.toDDL(), CSV_OPTIONS
    )
    return when(
        has_special_chars, _parse_csv_with_special_chars(text, schema)
    ).otherwise(parsed)


def _parse_csv_with_special_chars(text: Column, schema: StructType) -> Column:
    """Parse only the schema's fields, percent-encoding special characters for Spark's parser."""

    def encode_field(field: Column) -> Column:
        unquoted = regexp_replace(regexp_extract(field, _QUOTED_CONTENT, 1), '""', '"')
        value = when(field.rlike(_QUOTED_CONTENT), unquoted).otherwise(field)
        for character in "%," + _CSV_SPECIAL_CHARS:
            pattern = rf"\u{ord(character):04x}"
            value = regexp_replace(value, pattern, urllib.parse.quote(character))
        return when(field.rlike(f"[%{_CSV_SPECIAL_CHARS}]"), value).otherwise(field)

    def decode_record(record: Column) -> Column:
        decoded = record
        for name in (
            field.name for field in schema if isinstance(field.dataType, StringType)
        ):
            value = url_decode(regexp_replace(record[name], r"\+", "%2B"))
            decoded = decoded.withField(quoted(name), value)
        return decoded

    field_pattern = lit(',("(?:[^"]++|"")*+"|[^,]*+)')
    fields = F.slice(
        regexp_extract_all(concat(lit(","), text), field_pattern), 1, len(schema)
    )
    encoded = array_join(transform(fields, encode_field), ",")
    return transform(
        array(from_csv(encoded, schema.toDDL(), CSV_OPTIONS)), decode_record
    )[0]


def _parse_json(text: Column, schema: StructType) -> Column:
    # Spark stops parsing after the first value. To reject trailing content, require the text to
    # parse both as the only element of an array and as an object member before a sentinel field;
    # no trailing content can pass both checks. The array check also rejects a bare NaN or Infinity.
    as_array = concat(lit("["), make_valid_utf8(text), lit("]"))
    is_single_value = json_array_length(as_array) == 1
    wrapped = when(
        is_single_value, concat(lit('{"record":'), text, lit(',"whole":true}'))
    )
    wrapper_schema = StructType().add("record", schema).add("whole", "boolean")
    parsed = array(from_json(wrapped, wrapper_schema, _JSON_OPTIONS))
    return transform(parsed, lambda wrapper: when(wrapper["whole"], wrapper["record"]))[
        0
    ]
