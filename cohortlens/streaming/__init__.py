"""Structured Streaming jobs that keep stored tables up to date between daily refreshes.

Each job takes streaming DataFrames and a dedicated folder, and returns the running query. When
restarted with the same folder, it resumes from its checkpoint.

No job sets a watermark, because the daily marts count events however late they arrive and the
streaming results must match them. Without a watermark, per-row state would grow unbounded in
Spark's state store, so it is kept in tables partitioned by day, to which each micro-batch appends
only its own rows.
"""
