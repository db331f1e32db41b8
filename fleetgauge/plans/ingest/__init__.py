"""Ingest raw collector output into typed, flattened and current-state tables."""
