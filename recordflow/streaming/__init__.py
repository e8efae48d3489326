"""Structured Streaming versions of the ingest and monitoring jobs.

Every stream writes through ``foreachBatch`` into one folder per micro-batch
(``epoch=<id>``), overwriting that folder when a batch is replayed after a
restart, so the sink is exactly-once together with the checkpoint.
"""
