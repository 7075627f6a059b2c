"""Structured Streaming jobs: continuous intake parsing, current check-ups, running counts,
scoring of arriving lines and per-run metrics.

Every stream writes through `foreachBatch` into tables made of one folder per micro-batch
(`batch_id=N`), each written with overwrite. Spark replays an unfinished micro-batch after a
restart with the same id and the same input, so a replay replaces that folder instead of
adding to it: output is exactly-once. Readers resolve the current state from the folders.
"""
