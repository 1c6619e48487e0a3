"""Data sources and storage: datasets, schema documents, message topics and shared scratch space."""
