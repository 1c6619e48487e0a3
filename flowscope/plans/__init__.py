"""End-to-end jobs: ingest, train, evaluate, score, replay, detect and archive."""
