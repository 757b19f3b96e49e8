"""Incremental versions of the register's jobs with Structured Streaming.

Sources are file streams of feed rows (Parquet files with the declared feed
schemas), read in arrival order.  Each query keeps its progress in a
checkpoint folder; results go to tables written once per micro-batch under
the batch id, so a batch replayed after a failure overwrites its own output
instead of adding to it.
"""
