"""Tests for message encoding and decoding. All payloads, valid or malformed, are synthetic."""

import itertools
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from flowscope.operators.messages import decode, encode
from flowscope.operators.validation import filter_required
from tests.comparing import assert_same_rows, get_physical_plan

COLUMNS = "a int, b string, c double"
SCHEMA = (
    StructType()
    .add("a", "integer", nullable=False)
    .add("b", "string")
    .add("c", "double")
)
NULL_ROW = (None, None, None)

MALFORMED_MESSAGES = {
    "csv": {
        "1,x,2.0": (1, "x", 2.0),
        "zz,x,2.0": (None, "x", 2.0),
        "1,x": (1, "x", None),
        "1,x,2.0,9": (1, "x", 2.0),
        "1.0,x,2": (None, "x", 2.0),
        "1,x,nan": (1, "x", None),
        '1,"",-Infinity': (1, None, -math.inf),
        " 1, x ,1e3": (None, " x ", 1000.0),
        "+1,x%2C+y,2e+0" + ",more" * 30_000: (1, "x%2C+y", 2.0),
        '1,"' + "," * 30_000 + '",2': (1, "," * 30_000, 2.0),
        "a,b,c": (None, "b", None),
        "": NULL_ROW,
        None: NULL_ROW,
    },
    "json": {
        '{"c":2,"a":1,"b":"x"}': (1, "x", 2.0),
        '{"a":"1","b":""}': (None, "", None),
        '{"a":1.0,"c":"Infinity"}': (None, None, math.inf),
        '{"A":1,"b":"x","z":{"a":1}}': (None, "x", None),
        '{"a":1,"b":"x"': NULL_ROW,
        '{"a":1}{"a":2}': NULL_ROW,
        '{"a":1}}': NULL_ROW,
        '[{"a":1}]': NULL_ROW,
        '{"a":1},"x":2': NULL_ROW,
        '{"a":1},"whole":true} junk': NULL_ROW,
        '{"a":1}] junk': NULL_ROW,
        '{"a":1}],"whole":true}': NULL_ROW,
        '{"a":1},{"a":2}': NULL_ROW,
        '{"a":1,"c":NaN}': NULL_ROW,
        '{"a":1,"z":[-Infinity]}': NULL_ROW,
        ' {"b":"NaN,]","c":"NaN","c":1}\n': (None, "NaN,]", 1.0),
        '{"a":1,"z":' + "[" * 5000: NULL_ROW,
        "": NULL_ROW,
        None: NULL_ROW,
    },
}


def round_trip(df, text_format):
    return decode(encode(df, text_format), df.schema, text_format).drop("payload")


@pytest.mark.parametrize("text_format", MALFORMED_MESSAGES)
def test_malformed_messages_retain_parseable_fields(table, text_format):
    cases = MALFORMED_MESSAGES[text_format]
    decoded_df = decode(
        table("payload string", [(text,) for text in cases]), SCHEMA, text_format
    )
    assert {text: tuple(fields) for text, *fields in decoded_df.collect()} == cases


def test_long_extra_field_does_not_affect_malformed_csv_parsing(table):
    prefixes = ["".join(chars) + ",2" for chars in itertools.product('1,"x', repeat=5)]
    rows = [
        (prefix, prefix + extra)
        for prefix in prefixes
        for extra in (",,", ",," + "y" * 21_000)
    ]
    decoded_df = decode(table("start string, payload string", rows), SCHEMA, "csv")
    # An unterminated quote consumes the extra field.
    distinct_df = decoded_df.selectExpr(
        "start", "a", "trim(TRAILING 'y' FROM b)", "c"
    ).distinct()
    assert distinct_df.count() == len(prefixes)


def test_doubles_encode_with_shortest_representation(table):
    cases = {
        2e23: "2.0E23",
        1e23: "1.0E23",
        -2.82879384806159e17: "-2.82879384806159E17",
        2.0**-25: "2.9802322387695312E-8",
        -(2.0**-1017): "-7.120236347223045E-307",
        1.7976931348623157e308: "1.7976931348623157E308",
        5e-324: "5.0E-324",
        1e-100: "1.0E-100",
        0.002: "0.002",
    }
    json_like_text = '"c":1.9999999999999998E23'
    df = table("b string, c double", [(json_like_text, value) for value in cases])
    csv_payloads, json_payloads = (
        [text for (text,) in encode(df, fmt).collect()] for fmt in MALFORMED_MESSAGES
    )
    assert csv_payloads == [
        f'"""c"":1.9999999999999998E23",{text}' for text in cases.values()
    ]
    prefix = r'{"b":"\"c\":1.9999999999999998E23","c":'
    assert json_payloads == [f"{prefix}{text}}}" for text in cases.values()]


def test_csv_preserves_null_positions_and_quotes_only_when_needed(table):
    df = table(
        COLUMNS,
        [(1, None, 2.0), (2, 'x,"y"', math.nan), (3, "", 1e7), (4, " \\ ", None)],
    )
    assert [text for (text,) in encode(df, "csv").collect()] == [
        "1,,2.0",
        '2,"x,""y""",NaN',
        '3,"",1.0E7',
        "4, \\ ,",
    ]


def test_json_includes_null_fields_only_when_requested(table):
    df = table(COLUMNS, [(1, None, math.nan)])
    assert encode(df, "json").first().payload == '{"a":1,"c":"NaN"}'
    assert (
        encode(df, "json", json_nulls=True).first().payload
        == '{"a":1,"b":null,"c":"NaN"}'
    )


@pytest.mark.parametrize("text_format", ["csv", "json"])
def test_special_character_combinations_round_trip(table, text_format):
    alphabet = 'a1%+ ",\n\r\t\\#\0\ufeff\uffff'
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=size)
    ]
    records = [(i, text, text) for i, text in enumerate(texts)]
    df = table("no int, middle string, last string", records)
    assert_same_rows(round_trip(df, text_format).collect(), records)


@pytest.mark.parametrize("text_format", ["csv", "json"])
def test_primitive_types_round_trip_with_special_column_names(table, text_format):
    columns = (
        "`in.bytes` bigint, `is ok` boolean, tiny tinyint, share float, rate double, "
        "price decimal(20, 4), day date, clock timestamp_ntz, instant timestamp, `app.info` string"
    )
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 123456)
    values = (
        -(2**63),
        True,
        7,
        0.5,
        1e-320,
        Decimal("1234567890123456.0001"),
        date(2025, 3, 9),
    )
    populated_row = (
        *values,
        dst_gap_time,
        dst_gap_time.replace(tzinfo=UTC),
        "a\uffffb",
    )
    df = table(columns, [populated_row, (None,) * len(populated_row)])
    assert round_trip(df, text_format).collect() == df.collect()


def test_nested_types_round_trip_in_json(table):
    df = table(
        "ports array<int>, peer struct<name: string>, tags map<string, int>",
        [([80, None], {"name": "x"}, {"vlan": 7})],
    )
    assert round_trip(df, "json").collect() == df.collect()


def test_rejects_unsupported_formats(table):
    with pytest.raises(ValueError, match="xml"):
        encode(table(COLUMNS, []), "xml")
    with pytest.raises(ValueError, match="xml"):
        decode(table("payload string", []), SCHEMA, "xml")


def test_filters_do_not_reparse_messages(spark):
    messages_df = spark.range(1).selectExpr("string(id) AS payload")
    valid_df = filter_required(decode(messages_df, SCHEMA, "json"), SCHEMA).filter(
        "c > 0"
    )
    assert get_physical_plan(valid_df).count("from_json") == 1


@pytest.mark.parametrize("only", [["a"], ["b"], ["c", "a"]])
def test_projected_fields_match_full_decode(table, only):
    rows = [
        (topic, text) for topic, texts in MALFORMED_MESSAGES.items() for text in texts
    ]
    formats = {topic: topic for topic in MALFORMED_MESSAGES}
    decoded_df = decode(
        table("topic string, payload string", rows), SCHEMA, formats, only
    )
    assert decoded_df.columns == ["topic", "payload", *only]
    indices = [SCHEMA.names.index(name) for name in only]
    expected = [
        (topic, text, *(MALFORMED_MESSAGES[topic][text][i] for i in indices))
        for topic, text in rows
    ]
    assert_same_rows(decoded_df.collect(), expected)


@pytest.mark.parametrize("text_format", MALFORMED_MESSAGES)
def test_projection_prunes_trailing_fields_from_parser_schema(spark, text_format):
    messages_df = spark.range(1).selectExpr("string(id) AS payload")
    assert "DoubleType" in get_physical_plan(decode(messages_df, SCHEMA, text_format))
    assert "DoubleType" not in get_physical_plan(
        decode(messages_df, SCHEMA, text_format, ["b"])
    )
