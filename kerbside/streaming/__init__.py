"""Structured Streaming jobs.

Spark checkpoints track the files in each micro-batch and every sink is idempotent, so a restart
causes no data loss or duplicates. No job uses a watermark: replies can arrive days late and must
still be processed, so deduplication keys are kept in date-partitioned tables instead of in memory.

Catalogue tables are passed as callables and reloaded for every micro-batch, because a stream
outlives the daily load. Streams that depend on the current time run a micro-batch on every trigger,
so staleness and alert expiry are updated even when no data arrives.
"""
