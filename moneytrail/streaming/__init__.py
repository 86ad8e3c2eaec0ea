"""Structured Streaming jobs that keep ledger tables current as rows arrive.

Every job writes through ``foreachBatch`` into tables whose updates are
idempotent per micro-batch (an epoch's output replaces that epoch's
partition, or an upsert rewrites only the affected key buckets), and Spark's
checkpoint records which input has been processed. A restart after a stop
therefore neither loses nor repeats rows.
"""
