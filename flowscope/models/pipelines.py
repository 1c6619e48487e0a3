"""Fitted MLlib pipelines, persisted in MLlib's native format."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.feature import RFormulaModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from flowscope.functions.columns import column, quoted
from flowscope.models import stages
from flowscope.models.classifier import SCORE_COLUMNS, Classifier
from flowscope.operators.validation import InvalidRowPolicy, handle_invalid_rows
from flowscope.sources.filesystem import Folder
from flowscope.sources.reports import create_report_df


class PipelineClassifier(Classifier):
    """Any preprocessing stages followed by a classifier. All column names come from the stages.

    Each stage's input is validated after the preceding stages have run, so a pipeline that imputes
    missing values still scores the rows that contain them.

    ``path`` is the directory the model was loaded from, if any.
    """

    def __init__(
        self, spark: SparkSession, pipeline: PipelineModel, path: str | None = None
    ):
        self._spark = spark
        self.path = path
        self.pipeline = pipeline
        self.classifier = pipeline.stages[-1]
        self.label_col = stages.get_label_column(pipeline.stages)
        class_names = stages.get_fitted_class_names(pipeline.stages)
        self.class_names = class_names or [str(i) for i in range(self._n_classes)]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PipelineClassifier":
        return cls(spark, PipelineModel.load(path), path)

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing contents."""
        with Folder(self._spark, path).writing(replace=True) as staging_path:
            self.pipeline.save(staging_path)

    def inputs(self, df: DataFrame) -> list[str]:
        upstream_cols = stages.get_upstream_columns(
            lambda empty_df: self.score(empty_df).select("features"), df
        )
        return list(dict.fromkeys([*self.required_inputs(df), *upstream_cols]))

    def required_inputs(self, df: DataFrame) -> list[str]:
        return stages.get_strict_input_columns(self.pipeline.stages, df)

    def score(self, df: DataFrame, unusable: InvalidRowPolicy = "skip") -> DataFrame:
        scored_df, invalid_dfs = self._transform(df, unusable)

        def as_array(param: str) -> Column:
            cols = set(stages.get_param_values(self.classifier, param)) & set(
                scored_df.columns
            )
            if not cols:
                return lit(None).cast("array<double>")
            return vector_to_array(column(cols.pop()))

        def get_passthrough_cols(stage_df: DataFrame) -> list[str]:
            # A derived label is the only intermediate column needed downstream.
            passthrough_cols = {*df.columns, self.label_col} - set(SCORE_COLUMNS)
            return [
                quoted(name) for name in stage_df.columns if name in passthrough_cols
            ]

        result_df = scored_df.select(
            *get_passthrough_cols(scored_df),
            as_array("featuresCol").alias("features"),
            as_array("rawPredictionCol").alias("raw_scores"),
            as_array("probabilityCol").alias("probability"),
            column(self.classifier.getPredictionCol()).cast("int").alias("prediction"),
        )
        for invalid_df in invalid_dfs:
            result_df = result_df.unionByName(
                invalid_df.select(get_passthrough_cols(invalid_df)),
                allowMissingColumns=True,
            )
        return result_df

    def feature_names(self, df: DataFrame) -> list[str]:
        """Return a name for each element of the classifier's feature vector when scoring ``df``."""
        scored_df, _ = self._transform(df, "skip")
        vector_field = scored_df.schema[self.classifier.getFeaturesCol()]
        attr_groups = vector_field.metadata.get("ml_attr", {}).get("attrs", {}).values()
        names = {
            attr["idx"]: attr.get("name") for attrs in attr_groups for attr in attrs
        }
        indices = range(self.classifier.numFeatures)
        return [names.get(i) or f"{vector_field.name}[{i}]" for i in indices]

    def importances(self, df: DataFrame) -> DataFrame | None:
        if not hasattr(self.classifier, "featureImportances"):
            return None
        importance_rows = zip(
            self.feature_names(df), self.classifier.featureImportances.toArray()
        )
        return create_report_df(
            self._spark, importance_rows, "feature string, importance double"
        )

    def summary(self, df: DataFrame) -> dict[str, object]:
        """Return the model's columns, resolved against ``df``, and its classifier type and size."""
        size_attrs = {
            "depth": "depth",
            "n_nodes": "numNodes",
            "n_ensemble_nodes": "totalNumNodes",
        }
        return {
            "classifier": type(self.classifier).__name__,
            "input_cols": self.inputs(df),
            "label_col": self.label_col,
            "prediction_col": self.classifier.getPredictionCol(),
            "n_classes": len(self.class_names),
            **{
                name: getattr(self.classifier, attr)
                for name, attr in size_attrs.items()
                if hasattr(self.classifier, attr)
            },
        }

    @property
    def _n_classes(self) -> int:
        if isinstance(self.classifier, OneVsRestModel):
            return len(self.classifier.models)
        return self.classifier.numClasses

    def _transform(
        self, df: DataFrame, unusable: InvalidRowPolicy
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the pipeline output and, under the "keep" policy, each stage's invalid rows."""
        df, invalid_dfs = self._as_input(df), []
        # Skip the label indexer, since it would fail on null and unseen labels.
        indexer = stages.find_label_indexer(self.pipeline.stages)
        for stage in (stage for stage in self.pipeline.stages if stage is not indexer):
            is_valid = stages.valid_input_condition(stage, df)
            if is_valid is not None and unusable == "keep":
                invalid_dfs.append(df.filter(~is_valid))
                df = df.filter(is_valid)
            elif is_valid is not None:
                error_message = (
                    f"A row has a null, NaN, infinite or unknown input to {stage.uid}"
                )
                df = handle_invalid_rows(df, is_valid, unusable, error_message)
            df = self._apply(stage, df)
        return df, invalid_dfs

    def _as_input(self, df: DataFrame) -> DataFrame:
        """Drop an earlier model's conflicting outputs and convert array features to a vector."""
        output_cols = {
            name
            for stage in self.pipeline.stages
            for name in stages.declared_outputs(stage)
        }
        df = df.drop(*output_cols)
        features_col = self.classifier.getFeaturesCol()
        if dict(df.dtypes).get(features_col, "").startswith("array"):
            vector = when(
                column(features_col).isNotNull(), array_to_vector(column(features_col))
            )
            return df.withColumn(features_col, vector)
        return df

    def _apply(self, stage: Transformer, df: DataFrame) -> DataFrame:
        if not isinstance(stage, RFormulaModel):
            return stage.transform(df)
        unlabelled_df = df.withColumnRenamed(self.label_col, "_label")
        return stage.transform(unlabelled_df).withColumnRenamed(
            "_label", self.label_col
        )
