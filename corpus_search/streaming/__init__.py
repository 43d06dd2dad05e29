"""Structured Streaming jobs: request handling, term-frequency imports and index upkeep.

Each job takes a streaming DataFrame (any source: a folder that part files land in, a message
queue) plus folders for its output and checkpoint, and returns the started StreamingQuery.
Outputs are exactly-once: either Spark's file sink with its commit log, or a table that each
micro-batch adds its changed rows to (a replayed batch replaces its own rows).
"""
