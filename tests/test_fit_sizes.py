"""Check that every training entry point keeps rows per task bounded as the dataset grows."""

from unittest import mock

import pytest

from flowscope.models import training
from flowscope.queries import training as queries

ROWS_PER_TASK = 40

QUERIES = [
    queries.train_boosted_trees,
    queries.train_cross_validated,
    queries.feature_importances,
    queries.model_summary,
    queries.score_saved_model,
    queries.train_model,
    queries.train_then_score_stream,
    queries.train_logistic,
]


class StopBeforeFit(Exception):
    """Raised to abort a query just before its training data is repartitioned."""


@pytest.mark.parametrize("query", QUERIES)
def test_training_partition_count_scales_with_row_count(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.setattr(training, "ROWS_PER_PARTITION", ROWS_PER_TASK)
    with (
        mock.patch.object(
            training, "laid_out", side_effect=StopBeforeFit
        ) as mock_repartition,
        pytest.raises(StopBeforeFit),
    ):
        query(spark, small_dir)
    train_df, n_partitions = mock_repartition.call_args.args
    assert n_partitions > training.DEFAULT_PARTITIONS
    assert n_partitions - 1 < train_df.count() / ROWS_PER_TASK <= n_partitions
