"""Structured Streaming jobs that keep ingest and results current as batches land.

Each job takes a streaming DataFrame (or a landing folder), a sink location and
a checkpoint location.  Progress lives in the checkpoint, so a stopped job
restarts where it left off without losing or repeating a batch; sinks are
written either by Spark's exactly-once file sink or per micro-batch id, so a
replayed micro-batch rewrites the same files.
"""
