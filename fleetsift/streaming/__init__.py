"""Streaming jobs that incrementally update stored tables as data arrives.

Rows can arrive out of order and arbitrarily late, and none may be dropped, so a watermark could never evict state.
State is therefore kept in time-partitioned tables, and a micro-batch reads and rewrites only the periods it affects.

Each job consists of a class whose instances are `foreachBatch` handlers, and a function that runs it over the files
available so far. Full or partial replays of a micro-batch are idempotent, so a job can resume after any interruption.
"""
