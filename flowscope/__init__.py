"""Train, evaluate and run network-flow attack classifiers on Spark, in batch and on streams."""

__version__ = "0.1.0"
