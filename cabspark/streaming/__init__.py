"""Structured Streaming versions of the ingest and roll-up jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Sinks are either the exactly-once Parquet file
sink (appends) or ``foreachBatch`` into an idempotent keyed merge (upserts),
so a replayed micro-batch changes nothing.
"""
