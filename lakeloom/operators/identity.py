"""Dense, gap-free integer keys in a total order, without a global window.

Rows are range-partitioned on the order columns and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position).
Per-partition row counts (one row per partition) give each partition's
offset, which a broadcast join adds to the position. No step gathers all
rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def dense_keys(
    rows: DataFrame, order: list[str], key_col: str, start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Add ``key_col`` = start + 0-based position of the row in ``order``."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The ids must be identical for the count pass and the key pass.
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.select(
        "*",
        F.shiftright("_mid", _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One offset row per range partition: bounded by ``n``, which this function chose.
    keyed = ordered.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(key_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_mid", "_part", "_pos", "_offset"
    )
