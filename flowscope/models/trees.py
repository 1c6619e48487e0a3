"""Decision trees and forests stored as tables, with one row per node.

A store is a directory with two Parquet tables:

* ``saved_models``: ``model_name``, ``label_col``, ``input_cols`` and ``class_names``.
* ``model_nodes``: ``model_name``, ``tree_no``, ``node_no`` (0 at the root), ``feature_no`` (an
  index into ``input_cols``, -1 at a leaf), ``threshold``, ``left_no``, ``right_no`` and the
  ``class_counts`` of the training rows that reached the node.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from flowscope.functions.columns import all_valid
from flowscope.models.classifier import SCORE_COLUMNS, Classifier
from flowscope.models.importances import tree_importances
from flowscope.models.tree_scoring import Node, Tree, with_raw_scores
from flowscope.operators.validation import (
    InvalidRowPolicy,
    feature_array,
    handle_invalid_inputs,
)
from flowscope.sources.filesystem import Folder

MODELS_SCHEMA = "model_name string, label_col string, input_cols array<string>, class_names array<string>"
NODES_SCHEMA = (
    "model_name string, tree_no bigint, node_no bigint, feature_no int, threshold double, "
    "left_no bigint, right_no bigint, class_counts array<bigint>"
)

# Every executor holds the full model in memory, which takes about 100 MB at this limit.
MAX_MODEL_NODES = 2_000_000


@dataclass(frozen=True)
class TreeStore:
    """The metadata and node tables of saved tree models."""

    models: DataFrame
    nodes: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TreeStore":
        return cls(
            spark.read.schema(MODELS_SCHEMA).parquet(f"{path}/saved_models.parquet"),
            spark.read.schema(NODES_SCHEMA).parquet(f"{path}/model_nodes.parquet"),
        )

    def save(self, path: str) -> None:
        """Write both tables under ``path``, overwriting existing ones."""
        spark = self.nodes.sparkSession
        with (
            Folder(spark, f"{path}/saved_models.parquet").writing(
                replace=True
            ) as models_tmp_path,
            Folder(spark, f"{path}/model_nodes.parquet").writing(
                replace=True
            ) as nodes_tmp_path,
        ):
            self.models.write.parquet(models_tmp_path)
            self.nodes.write.parquet(nodes_tmp_path)

    def model(self, name: str) -> "TreeModel":
        """Look up a model by name. Its nodes are loaded lazily."""
        matches_name = col("model_name") == name
        model_store = TreeStore(
            self.models.filter(matches_name), self.nodes.filter(matches_name)
        )
        if (metadata := model_store.models.first()) is None:
            raise LookupError(f"There is no saved model named {name!r}")
        return TreeModel(
            model_store, metadata.label_col, metadata.input_cols, metadata.class_names
        )

    def importances(self) -> DataFrame:
        """Return ``importance`` and ``n_splits`` for each feature of each model."""
        return tree_importances(self.models, self.nodes)


class TreeModel(Classifier):
    """A decision tree or forest classifier. Rows go left when ``feature <= threshold``.

    A single tree's raw scores are the class counts of the leaf reached. A forest's are the leaves'
    class probabilities, summed over the trees. The prediction is the highest-scoring class, with
    ties broken by the lowest class index.
    """

    def __init__(
        self,
        store: TreeStore,
        label_col: str,
        input_cols: Sequence[str],
        class_names: Sequence[str],
    ):
        self._store = store
        self.label_col = label_col
        self.input_cols = list(input_cols)
        self.class_names = list(class_names)

    @cached_property
    def trees(self) -> list[Tree]:
        nodes_df = self._store.nodes.select("tree_no", "node_no", *Node._fields)
        rows = sorted(nodes_df.take(MAX_MODEL_NODES + 1), key=lambda row: row[0])
        if not 0 < len(rows) <= MAX_MODEL_NODES:
            raise ValueError(f"A model must have between 1 and {MAX_MODEL_NODES} nodes")
        return [
            Tree({node_no: Node(*fields) for _, node_no, *fields in tree_rows})
            for _, tree_rows in itertools.groupby(rows, key=lambda row: row[0])
        ]

    def inputs(self, df: DataFrame) -> list[str]:
        return self.input_cols

    def importances(self, df: DataFrame) -> DataFrame:
        return self._store.importances().select("feature", "importance")

    def score(self, df: DataFrame, unusable: InvalidRowPolicy = "skip") -> DataFrame:
        df = handle_invalid_inputs(df.drop(*SCORE_COLUMNS), self.input_cols, unusable)
        scored_df = with_raw_scores(df, self.input_cols, self.trees)
        if unusable == "keep":
            raw_scores = when(all_valid(df, self.input_cols), col("raw_scores"))
            scored_df = scored_df.withColumn("raw_scores", raw_scores)
        return self._with_verdict(scored_df)

    def _with_verdict(self, scored_df: DataFrame) -> DataFrame:
        score_exprs = [f"raw_scores[{i}]" for i in range(len(self.class_names))]
        total = (
            f"({' + '.join(score_exprs)})" if len(self.trees) == 1 else len(self.trees)
        )
        probabilities_sql = ", ".join(f"{score} / {total}" for score in score_exprs)
        return scored_df.withColumns(
            {
                "features": feature_array(self.input_cols),
                "probability": expr(
                    f"if(raw_scores IS NULL, NULL, array({probabilities_sql}))"
                ),
                "prediction": expr(
                    "int(array_position(raw_scores, array_max(raw_scores)) - 1)"
                ),
            }
        )
