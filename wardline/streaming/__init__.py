"""Structured Streaming versions of the loaders and marts.

Every stream keeps its progress in a checkpoint under ``spark.checkpoint.dir``
and writes either through the file sink (exactly once, via its commit log)
or through ``foreachBatch`` steps that are idempotent per micro-batch, so a
query stopped at any point and restarted neither loses nor repeats rows.
"""
