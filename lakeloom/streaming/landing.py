"""Continuous landing of new source files into bronze storage.

Each micro-batch is landed by the same set-based logic as the batch job
(digest, skip already-landed pairs, store bytes, verify, audit). A replayed
micro-batch finds its files already logged and lands nothing twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.ingest import land_files


def start_landing(
    files: DataFrame,
    log: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    clock=lambda: datetime.now(timezone.utc),
):
    """Start a query that lands every file record of the stream ``files``.

    ``trigger`` defaults to one micro-batch per minute, which keeps new
    files landed well within five minutes of arrival; pass
    ``{"availableNow": True}`` to drain what is there and stop.
    """
    spark = files.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        land_files(spark, batch, log, clock(), out, fail_on_error=False)

    writer = files.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()


def landed_audit(spark: SparkSession, out: str) -> DataFrame:
    """The audit rows written by the landing stream so far."""
    return spark.read.parquet(f"{out}/ingest_audit")
