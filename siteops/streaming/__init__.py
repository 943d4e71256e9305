"""Structured Streaming jobs that keep tables up to date between nightly runs.

Corrections can arrive more than a year late and retract earlier rows, which watermarked
aggregation can't handle. Most jobs therefore keep their state in warehouse tables partitioned by
month. Each micro-batch appends to the row-level tables and rewrites only the affected partitions
of the aggregates.
"""
