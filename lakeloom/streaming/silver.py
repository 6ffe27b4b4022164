"""Streaming silver: new feed files change the published silver by their own rows only.

Each micro-batch keeps its latest valid line per order, compares it with the
published line of that order, and publishes a delta of the orders that it wins
(by ingest time, then source file, then line number). The stored
rows keep the lineage columns that this takes; the published view drops them.

A replayed micro-batch wins nothing, because its lines are there already. So the
result does not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import cleanse, dedup
from lakeloom.operators.ingest import file_lines, is_feed_file
from lakeloom.operators.joins import broadcast_if_bounded
from lakeloom.plans import sales
from lakeloom.sources.published import Layout, Warehouse
from lakeloom.sources.tables import append_run

STREAMED = "streamed_silver"


def streamed_tables(spark: SparkSession, out: str) -> Warehouse:
    return Warehouse(spark, out, {STREAMED: Layout(("order_id",))})


def latest_valid(lines: DataFrame) -> DataFrame:
    """The latest valid line per order, with the columns that rank it."""
    return dedup.latest_per_key(
        cleanse.classify(lines), ["order_id"], eligible=F.col("_reason").isNull(), payload=sales.SILVER_PAYLOAD
    )


def seed_state(bronze: DataFrame, out: str, run_ts: datetime = sales.RUN_TS) -> None:
    """Publish the silver state of the existing bronze lines."""
    home = streamed_tables(bronze.sparkSession, out)
    home.commit(run_ts, [home.stage(STREAMED, latest_valid(bronze))])


def upsert_batch(files: DataFrame, batch_id: int, out: str, run_ts: datetime) -> None:
    """Cleanse the feed files of one micro-batch and publish the orders that they bring or change."""
    spark = files.sparkSession
    home = streamed_tables(spark, out)
    lines = file_lines(files.where(is_feed_file(F.col("path"))), F.col("modification_time"))
    # The folder is the batch's own, so a replay replaces what its first try wrote.
    cleanse.rejected_rows(cleanse.classify(lines), run_ts).write.mode("overwrite").parquet(
        f"{out}/silver_rejection_log/batch_id={batch_id}"
    )
    incoming = append_run(latest_valid(lines), f"{out}/_staging/incoming")
    rank = F.struct(*dedup.LATEST_ORDER)
    published = home.read(STREAMED).select("order_id", rank.alias("_published"))
    published = published.join(broadcast_if_bounded(incoming.select("order_id")), "order_id", "left_semi")
    wins = F.col("_published").isNull() | (rank > F.col("_published"))
    won = home.stage(STREAMED, incoming.join(published, "order_id", "left").where(wins).drop("_published"))
    if not won.rows.isEmpty():
        home.commit(run_ts, deltas=[won])


def start_silver_stream(files: DataFrame, out: str, checkpoint: str, run_ts: datetime, trigger: dict | None = None):
    """Start the streaming upsert of feed files (``seed_state`` must have run for ``out``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, out, run_ts)

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def published_silver(spark: SparkSession, out: str, loaded_at: datetime) -> DataFrame:
    """The current silver state in the published layout."""
    return cleanse.silver_projection(streamed_tables(spark, out).read(STREAMED), loaded_at)
