"""Structured Streaming jobs over feeds that land as files.

Each job reads new files with a declared schema and applies every micro-batch
in ``foreachBatch``. Stored tables are written as generations named by the
batch id, and a generation counts only once its commit marker exists. A
restarted query replays an unfinished batch under the same id, which
rewrites the same generation from the same inputs, so no batch is lost or
applied twice.
"""
