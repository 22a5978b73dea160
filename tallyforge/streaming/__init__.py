"""Structured Streaming jobs that incrementally update tables as new files arrive.

Rows may be late, out of order or duplicated, and all must be processed, so the jobs set no
watermark. State is stored in tables partitioned by time or ID, and each micro-batch reads and
writes only the partitions that it affects.
"""
