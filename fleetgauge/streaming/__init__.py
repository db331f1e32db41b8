"""Structured Streaming jobs that update results incrementally as files land in a table.

By default, a job processes all available data, stops, and returns its result. Rerun with the same
``output_dir``, it resumes from its checkpoint; with ``poll_seconds`` it keeps running.
"""
