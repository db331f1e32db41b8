"""Readers for ingested tables, raw API responses and CSV files, all with explicit schemas."""
