"""Reusable column expressions for value-level and row-level logic."""
