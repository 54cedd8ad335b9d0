"""Structured Streaming jobs that never drop late data and restart with exactly-once results.

Unbounded lateness rules out a watermark, so Spark's state store would grow with the full history.
Jobs with such unbounded state keep it in Parquet batch tables instead, and each micro-batch reads
back only the time ranges that its rows affect.
"""
