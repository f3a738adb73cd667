"""Incremental refresh with Structured Streaming.

Landing folders are read as file streams; every micro-batch is processed in
``foreachBatch`` and written to a folder named after its batch id, so a batch
replayed after a failure overwrites its own output instead of duplicating it.
"""
