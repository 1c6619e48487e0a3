"""Serialize typed records to message payloads and parse them back."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, when
from pyspark.sql.types import StructType

from flowscope.functions.record_text import format_record, parse_record


def encode(
    records_df: DataFrame, text_format: str, *, json_nulls: bool = False
) -> DataFrame:
    """Serialize each row to a ``payload`` string with all columns in schema order."""
    payload = format_record(records_df.schema, text_format, json_nulls=json_nulls)
    return records_df.select(payload.alias("payload"))


def decode(
    messages_df: DataFrame,
    schema: StructType,
    formats: str | Mapping[str, str],
    fields: Sequence[str] = (),
) -> DataFrame:
    """Parse each ``payload`` and add the schema's fields as columns. No message is dropped.

    ``formats`` is a single format or a mapping from ``topic`` to format. Spark cannot push column
    pruning into the parser, so pass ``fields`` if only a subset is needed.
    """
    payload = col("payload").cast("string")
    if isinstance(formats, str):
        record = parse_record(payload, schema, formats, fields)
    else:
        record = coalesce(
            *(
                when(
                    col("topic") == topic,
                    parse_record(payload, schema, text_format, fields),
                )
                for topic, text_format in formats.items()
            )
        )
    # Unlike ``record.*``, a generator stops the optimizer from inlining the parser into every
    # downstream filter, so each message is parsed once.
    return messages_df.select("*", inline(array(record)))
