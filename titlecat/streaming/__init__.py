"""Structured Streaming jobs: landed rows are read as they arrive, progress is checkpointed.

Every job reads Parquet files landing in a folder, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes with an exactly-once
sink: Spark's file sink, or a `foreachBatch` writer whose writes are idempotent
per micro-batch id. Stopping a job and starting it again with the same
checkpoint resumes where it stopped, without losing or repeating rows.
"""
