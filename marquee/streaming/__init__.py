"""Structured Streaming jobs that update tables incrementally as rows arrive.

Data can arrive months late and must not be dropped, so no watermark could ever evict entries from Spark's state
store. Its built-in deduplication and joins would also be skewed, sending all rows for a popular film to one task.
Jobs with unbounded state therefore pre-aggregate each micro-batch and keep their state in tables, reading only
the state that the batch affects.
"""
