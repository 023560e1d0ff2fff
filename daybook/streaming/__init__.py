"""Structured Streaming jobs that can be stopped and resumed without losing or duplicating rows.

Arbitrarily late data is accepted, so watermarks can't be used to evict state. Spark's state store
therefore holds only small state (one row per file pair). State that grows with the row count lives
in append-only tables, from which each micro-batch reads only the daily batches it touches.

To resume a stream, run it again with the same ``output_dir``.
"""
