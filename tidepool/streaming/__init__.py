"""Structured Streaming forms of the pickup, feedback and log jobs.

Every stream reads files with a declared schema, records progress in a
checkpoint folder, and writes through a sink that is exactly-once on replay:
the file sink's commit log, or a ``foreachBatch`` that overwrites only what
its batch owns. ``trigger`` defaults to ``availableNow``: process what has
arrived, in bounded micro-batches, then stop; a later start resumes from the
checkpoint.
"""
