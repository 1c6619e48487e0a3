"""Classifier configuration, training, persistence, scoring and explanation."""
