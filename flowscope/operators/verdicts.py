"""Analyst reports on scored flows: rows with a ``prediction`` and a ``probability`` array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    row_number,
    when,
)

from flowscope.flows import ATTACK, BENIGN
from flowscope.operators.confusion import alarm_rates, outcome_counts

# Clip probabilities this far from 0 and 1 so a fully confident misclassification has finite loss.
_PROBABILITY_EPSILON = 1e-15


def p_attack(probability_col: str = "probability") -> Column:
    """Return the attack probability from a binary model whose class indices match the labels."""
    return get(probability_col, ATTACK)


def is_alert(benign_class: int = BENIGN) -> Column:
    """Return true where the prediction is any class other than ``benign_class``."""
    return col("prediction") != benign_class


def confidence() -> Column:
    """Return the probability of the predicted class."""
    return get("probability", "prediction")


def compute_losses(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute log loss and Hamming loss per group, over rows labelled with a known class."""
    p_label = get("probability", "label")
    clipped = least(
        greatest(p_label, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    is_misclassified = col("prediction") != col("label")
    return (
        scored_df.filter(p_label.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            avg(-log(clipped)).alias("log_loss"),
            avg(is_misclassified.cast("double")).alias("hamming_loss"),
        )
    )


def compute_detection_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's row counts, and its detection and false-alarm rates on labelled rows."""
    return (
        scored_df.groupBy(*by)
        .agg(
            count("*").alias("n_scored"),
            count("label").alias("n_reviewed"),
            *outcome_counts(lit(1)),
        )
        .select(*by, "n_scored", "n_reviewed", *alarm_rates())
    )


def compute_calibration(
    scored_df: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare the predicted attack probability with the observed rate, in equal-width bins.

    Any non-benign class counts as an attack. Rows with a null or negative label are excluded.
    """
    attack_prob = 1 - get("probability", BENIGN)
    bin_idx = least(floor(attack_prob * n_bins), lit(n_bins - 1)).cast("int")
    return (
        scored_df.filter(col("label") >= 0)
        .groupBy(*by, bin_idx.alias("band_no"))
        .agg(
            count("*").alias("n_rows"),
            avg(attack_prob).alias("mean_p_attack"),
            avg((col("label") != BENIGN).cast("double")).alias("attack_share"),
        )
    )


def compute_alert_rates(
    scored_df: DataFrame, by: Sequence[str], benign_class: int = BENIGN
) -> DataFrame:
    """Compute the alert count, alert rate and mean attack probability per group."""
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_flows"),
        count_if(is_alert(benign_class)).alias("n_flagged"),
        (count_if(is_alert(benign_class)) / count("*")).alias("flagged_share"),
        avg(1 - get("probability", benign_class)).alias("mean_p_attack"),
    )


def aggregate_alerts_by_source(
    scored_df: DataFrame, benign_class: int = BENIGN
) -> DataFrame:
    """Aggregate alert count, distinct targets and time range per source address with alerts.

    The distinct count shuffles by source and target, so a busy gateway does not cause skew.
    """
    alert_time = when(is_alert(benign_class), col("started_at"))
    return (
        scored_df.filter(col("src_addr").isNotNull())
        .groupBy("src_addr")
        .agg(
            count("*").alias("n_flows"),
            count_if(is_alert(benign_class)).alias("n_alerts"),
            count_distinct(when(is_alert(benign_class), col("dst_addr"))).alias(
                "n_targets"
            ),
            F.min(alert_time).alias("first_at"),
            F.max(alert_time).alias("last_at"),
        )
        .filter(col("n_alerts") > 0)
    )


def get_top_misclassifications(
    scored_df: DataFrame, key: str, detail_cols: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` most confident misclassifications per label, after deduplication.

    Spark takes the top rows within each partition before shuffling by label.
    """
    window = Window.partitionBy("label").orderBy(desc("confidence"), key)
    return (
        scored_df.filter(col("prediction") != col("label"))
        .select("label", confidence().alias("confidence"), key, *detail_cols)
        .distinct()
        .select(
            "label",
            row_number().over(window).alias("rank_no"),
            "confidence",
            key,
            *detail_cols,
        )
        .filter(col("rank_no") <= top_n)
    )


def compute_model_agreement(
    scored_df: DataFrame, model_a: str, model_b: str
) -> DataFrame:
    """Count flows by label and by the predictions of two models that scored the same rows.

    ``mean_gap`` is the mean absolute difference between the two attack probabilities.
    """
    prob_diff = F.abs(
        p_attack(f"{model_a}_probability") - p_attack(f"{model_b}_probability")
    )
    return scored_df.groupBy(
        "label", f"{model_a}_prediction", f"{model_b}_prediction"
    ).agg(count("*").alias("n_flows"), avg(prob_diff).alias("mean_gap"))
