"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

Duplicates and late rows must be handled however late they arrive, so a watermark cannot expire state.
History is therefore kept in Parquet tables instead of the state store. Each micro-batch writes one
version, keyed by its batch ID, so replaying a batch is idempotent.
"""
