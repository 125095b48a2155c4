"""Structured Streaming versions of the ingest and upsert jobs.

Landed files are read with Spark's file source, so each micro-batch is a
set of newly landed files. Outputs are written per batch id, which makes a
replayed batch (after a stop or a lost executor) overwrite its own earlier
attempt instead of adding rows twice; progress lives in the checkpoint
folder.
"""
