"""Load Spark struct schemas stored as JSON.

``nullable: false`` in a schema file is a constraint that records must satisfy. Spark drops it when
reading or parsing data, so nullability always comes from the schema file, never from a DataFrame.
"""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def parse_schema(schema_json: str) -> StructType:
    """Parse a schema from a JSON string."""
    return StructType.fromJson(json.loads(schema_json))


def load_schema(
    spark: SparkSession, source: str | StructType | None
) -> StructType | None:
    """Load a single- or multiline JSON schema file. Return a ``StructType`` or ``None`` as is."""
    if not isinstance(source, str):
        return source
    documents = spark.read.text(source, wholetext=True).take(2)
    if len(documents) != 1:
        raise ValueError(f"{source} must hold exactly one schema document")
    return parse_schema(documents[0].value)


def get_required_fields(schema: StructType) -> list[str]:
    """Return the names of the non-nullable fields, in schema order."""
    return [field.name for field in schema if not field.nullable]
