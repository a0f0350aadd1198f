"""Structured Streaming jobs: the same operators applied as data arrives.

Each job reads a table folder as a file stream with its declared schema,
keeps its progress in a checkpoint folder, and writes through a sink that is
safe to replay: either Spark's file sink (exactly-once through its metadata
log) or ``foreachBatch`` writes keyed by the micro-batch id and attempt, read
back as one complete attempt per batch, so a batch that is re-run after a
stop neither doubles rows nor removes earlier output.
"""
