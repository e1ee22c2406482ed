"""Structured Streaming jobs. Each reads a topic as a stream, checkpoints its progress and
writes an exactly-once sink: Spark's file sink (with its manifest) or a foreachBatch writer
that overwrites one folder per batch id, so a replayed batch replaces itself."""
