"""Structured Streaming jobs over the request log and blocklist updates.

Each stream runs ``foreachBatch`` with a checkpointed source. A micro-batch
writes only into folders named by its batch id and reads state only from
earlier batches' folders, so a replayed batch rewrites exactly what it wrote
before and a restart resumes without loss or duplicates.
"""
