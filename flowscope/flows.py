"""Column definitions for network flow records, and filters for selecting training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowscope.functions.columns import all_valid

FLOW_KEY = "flow_id"
LABEL_COLUMNS = ("label", "attack")
BENIGN, ATTACK = 0, 1

# Numeric flow features, in dataset column order.
FEATURES = (
    "src_port",
    "dst_port",
    "protocol",
    "l7_proto",
    "in_bytes",
    "in_pkts",
    "out_bytes",
    "out_pkts",
    "tcp_flags",
    "duration_ms",
    "min_ttl",
    "max_ttl",
    "longest_pkt",
    "shortest_pkt",
    "in_rate",
    "out_rate",
    "retrans_pkts",
    "tcp_win_max",
    "dns_query_type",
    "icmp_type",
)


def filter_labelled(flows_df: DataFrame) -> DataFrame:
    """Keep flows labelled benign or attack, dropping disputed and unlabelled ones."""
    return flows_df.filter(col("label").isin(BENIGN, ATTACK))


def filter_valid_features(flows_df: DataFrame) -> DataFrame:
    """Keep flows whose features are all non-null and finite."""
    return flows_df.filter(all_valid(flows_df, FEATURES))


def filter_trainable(flows_df: DataFrame) -> DataFrame:
    """Keep flows that are valid for training or testing a binary classifier on all features."""
    return filter_valid_features(filter_labelled(flows_df))
