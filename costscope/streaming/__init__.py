"""Structured Streaming jobs that follow inputs as new files arrive.

Each stream keeps its aggregation state in a checkpoint and writes through
``foreachBatch`` into an upsert log partitioned by batch id.  A batch
re-executed after a failure or restart overwrites its own partition, so a
replay never counts a row twice; the final table is the latest value per key
across batches.
"""
