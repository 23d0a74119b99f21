"""Structured Streaming jobs.

Each job reads new files from an input table and incrementally updates an output table. Offsets and
state are checkpointed, and writes are idempotent because a micro-batch only overwrites its own
output, so a job can be stopped at any point and resumed. Late rows are never dropped, so there are
no watermarks. RocksDB holds one state entry per key, and a micro-batch only accesses the keys it
contains.
"""
