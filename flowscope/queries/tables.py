"""Access to the input tables in a data directory, with one Parquet table per input type."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from flowscope.models.archives import restore_folder
from flowscope.models.trees import TreeModel, TreeStore
from flowscope.sources import csv_files
from flowscope.sources.datasets import read_parquet
from flowscope.sources.schemas import parse_schema
from flowscope.sources.scratch import new_scratch_path
from flowscope.sources.topics import FileBroker
from flowscope.streaming.feed import MessageFeed

TOPIC_FORMATS = {"flows_csv": "csv", "flows_json": "json"}


@dataclass(frozen=True)
class TableCatalog:
    """A directory of ``<name>.parquet`` tables, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def dataset(self) -> str:
        """The path of ``flow_records``, the labelled dataset."""
        return self.path("flow_records")

    def flows(self) -> DataFrame:
        return read_parquet(self.spark, self.dataset)

    def detector_log(self) -> DataFrame:
        """Read external detector output: ``label``, ``prediction`` and per-class score arrays."""
        return read_parquet(self.spark, self.path("detector_log"))

    def export_lines(self) -> DataFrame:
        """Read archived CSV exports as ``file_id``, ``line_no`` and ``line_text``."""
        return read_parquet(self.spark, self.path("export_lines"))

    def restore_exports(self) -> str:
        """Restore the archived exports as CSV files and return their directory."""
        path = new_scratch_path(self.spark, "exports.csv")
        csv_files.write_lines_to_files(self.export_lines(), path)
        return path

    def schema(self, name: str = "flow_full") -> StructType:
        """Load and parse the named schema from ``schema_docs``."""
        reader = self.spark.read.schema("schema_name string, schema_json string")
        documents = reader.parquet(self.path("schema_docs"))
        if (document := documents.filter(col("schema_name") == name).first()) is None:
            raise LookupError(f"There is no schema document named {name!r}")
        return parse_schema(document.schema_json)

    def models(self) -> TreeStore:
        """Open the tree model store backed by ``saved_models`` and ``model_nodes``."""
        return TreeStore.open(self.spark, self.folder)

    def model(self, name: str = "attack_tree") -> TreeModel:
        return self.models().model(name)

    def restore_pipeline(self, name: str) -> str:
        """Restore the named fitted pipeline from ``pipeline_files`` and return its directory."""
        path = new_scratch_path(self.spark, "pipeline")
        files = read_parquet(self.spark, self.path("pipeline_files"))
        restore_folder(files.filter(col("pipeline_name") == name), path)
        return path

    def broker(self) -> FileBroker:
        """Return a broker backed by the message log in ``topic_messages``."""
        return FileBroker(self.spark, self.path("topic_messages"))

    def feed(self) -> MessageFeed:
        """Return a message feed over the CSV and JSON flow topics."""
        return MessageFeed(self.broker(), TOPIC_FORMATS, self.schema())
