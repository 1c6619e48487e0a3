"""Decode flow records from message topics and score them with a deployed model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowscope.functions.record_text import check_format
from flowscope.models.classifier import Classifier
from flowscope.operators.messages import decode
from flowscope.operators.validation import filter_required
from flowscope.sources.schemas import load_schema
from flowscope.sources.topics import Broker, connect_broker


@dataclass(frozen=True)
class MessageFeed:
    """Topics that share a record schema. ``formats`` maps each topic to its message format."""

    broker: Broker
    formats: Mapping[str, str]
    schema: StructType

    @classmethod
    def of_topic(
        cls,
        spark: SparkSession,
        brokers: str | Sequence[str] | Broker,
        topic: str,
        schema: str | StructType,
        text_format: str = "csv",
    ) -> Self:
        """Create a single-topic feed from a broker location and a schema or schema file path."""
        check_format(text_format)
        return cls(
            connect_broker(spark, brokers),
            {topic: text_format},
            load_schema(spark, schema),
        )

    def read(self, only: Sequence[str] = ()) -> DataFrame:
        """Read the current messages as a batch, decoding all fields or those listed in ``only``."""
        return decode(self.broker.read(*self.formats), self.schema, self.formats, only)

    def stream(self, only: Sequence[str] = ()) -> DataFrame:
        """Stream messages from the earliest offset, decoded as in ``read``."""
        return decode(
            self.broker.stream(*self.formats), self.schema, self.formats, only
        )

    def scored_by(self, model: Classifier) -> DataFrame:
        """Return a stream of scored messages, dropping those that the model cannot score."""
        return score_valid_records(self.stream(), self.schema, model)


def score_valid_records(
    df: DataFrame, schema: StructType, model: Classifier
) -> DataFrame:
    """Score the records that have all required fields and valid model inputs; drop the others."""
    return model.score(filter_required(df, schema))
