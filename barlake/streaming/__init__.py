"""Structured Streaming jobs: landed intake payloads, API responses and bar extractions.

Each job reads landed files as a stream and does its work in ``foreachBatch``, where windows and
joins are allowed.  Every micro-batch write is keyed by the batch id (a folder per batch, or a
new table version per batch), so a replayed batch overwrites its own output and adds nothing.
"""
