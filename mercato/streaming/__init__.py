"""Structured Streaming forms of the daily jobs.

Each job reads a landed table as a stream of files, applies every micro-batch
to its tables in ``foreachBatch`` (or appends to a file sink), and keeps its
progress in a checkpoint folder. Every micro-batch update is idempotent, so a
micro-batch that is replayed after a failure changes nothing a second time,
and the final tables do not depend on how rows were split into micro-batches.
"""
