"""Continuous ingestion of landed post files into the clean posts table.

Each micro-batch replaces its own partition of the quarantine table and merges its valid rows into the
stored posts table, which holds the earliest delivery of every post. Merging is repeatable, so a micro-batch
that runs again after a failure changes nothing, and a redelivery hours later adds no row. The stream
itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.feed import invalid_posts, stored_posts, valid_posts


class IngestBatchWriter:
    """``foreachBatch`` handler: quarantine invalid rows, merge the valid ones."""

    def __init__(self, posts_path: str, quarantine_path: str, buckets: int) -> None:
        self.posts_path, self.quarantine_path, self.buckets = posts_path, quarantine_path, buckets
        self.table = None

    def __call__(self, landed: DataFrame, batch_id: int) -> None:
        self.table = self.table or stored_posts(landed.sparkSession, self.posts_path, self.buckets)
        landed = landed.persist()
        try:
            (invalid_posts(landed).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.quarantine_path))
            self.table.merge(valid_posts(landed))
        finally:
            landed.unpersist()


def start_ingest(posts: DataFrame, posts_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None, buckets: int = 64):
    """Start ingestion of a posts stream; returns the ``StreamingQuery``."""
    return (posts.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .foreachBatch(IngestBatchWriter(posts_path, quarantine_path, buckets)).start())
