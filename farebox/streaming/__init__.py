"""Structured Streaming versions of the ingest, audit and load jobs.

Every job reads an append-only file source, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes a sink whose final
content does not depend on how the input was split into micro-batches or on
stops and restarts in between.
"""
