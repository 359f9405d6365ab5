"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory and returns the
running query. Functions that take ``(spark, data_dir)`` process all available data in a directory
of the standard input tables and return the job's output.

Late rows must never be dropped, so no job uses a watermark. Totals and previously seen stories are
kept in Spark's state store. Per-post and per-window results, whose state could never be evicted,
are kept in their output tables instead.
"""
