"""Structured Streaming jobs that incrementally update tables as archive files arrive.

Files may arrive days late and must never be dropped, so a watermark cannot be used to evict keys from Spark's
state store. Each job therefore keeps its state in its target table and applies every micro-batch
idempotently. The result does not depend on batching, arrival order or restarts.
"""
