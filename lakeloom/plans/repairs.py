"""Repairs of published sales tables: undo loads, close gaps, recall bad rows.

Each works on the tables as an earlier job published them, and publishes only what
it changes. Run a second time, it finds nothing to do.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import cleanse, dedup, dimensions, fact
from lakeloom.operators.joins import broadcast_if_bounded
from lakeloom.plans import sales
from lakeloom.plans.incremental import SALES_FEED, SERIES_RUNS, incremental_load_series
from lakeloom.sources.published import REMOVED, Staged, Warehouse
from lakeloom.sources.tables import append_run

GOOD_RUN = datetime(2025, 7, 1, 2, tzinfo=timezone.utc)


def load_rollback(spark: SparkSession, base: str, good_run: datetime = GOOD_RUN, out: str | None = None) -> DataFrame:
    """Load for ten quarters, then put silver, fact, dimensions and mark back to how ``good_run`` left them.

    Returns the published fact after that, with the mark on every row. The next
    incremental load starts from the restored state.
    """
    home = sales.warehouse(spark, out, "load_rollback")
    incremental_load_series(spark, base, out=home.root)
    restored = home.return_to(good_run)
    columns = [c for c in fact.FACT_COLUMNS if c != "_loaded_at"]
    mark = F.lit(restored.marks[SALES_FEED]).cast("timestamp").alias("watermark_ts")
    return home.read(sales.FACT, restored).select(*columns, mark)


def stage_corrections(home: Warehouse, rows: DataFrame, members: DataFrame) -> list[Staged]:
    """Silver rows to put in place (or take out, where ``_removed`` is true), staged for silver and the fact."""
    silver = home.stage(sales.SILVER, rows)
    gold = fact.build_fact(silver.rows, dimensions.name_lookup(members))
    if REMOVED in rows.columns:
        gold = gold.withColumn(REMOVED, F.col("order_date").isNull())  # every valid row has a date
    return [silver, sales.stage_fact(home, gold, members)]


def values_digest(columns: list[str]) -> F.Column:
    """128 bits of a SHA-256 over the columns' values, each with its length; NULL differs from every value."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def repair_gaps(home: Warehouse, lines: DataFrame, members: DataFrame, run_ts: datetime) -> DataFrame:
    """Bring published silver and fact in line with a full refresh over ``lines``; the mark stays.

    Returns one row per order that was missing or outdated, with the change in its revenue.
    """
    expected = sales.silver_from_bronze(lines, run_ts)
    values = [c for c in cleanse.SILVER_COLUMNS if c not in ("order_id", "_loaded_at")]

    def revenue(units: str, price: str) -> F.Column:
        return F.coalesce(F.col(units).cast("decimal(10,0)") * F.col(price), F.lit(0).cast("decimal(21,2)"))

    # A digest stands for the published values, since only the expected ones are written.
    published = home.read(sales.SILVER).select(
        "order_id", values_digest(values).alias("_published"), revenue("units_sold", "unit_price").alias("_revenue")
    )
    differs = F.col("_published").isNull() | (values_digest(values) != F.col("_published"))
    gaps = expected.join(published, "order_id", "left").where(differs).select(
        *cleanse.SILVER_COLUMNS,
        F.when(F.col("_published").isNull(), "missing").otherwise("outdated").alias("problem"),
        (revenue("units_sold", "unit_price") - F.coalesce("_revenue", F.lit(0).cast("decimal(21,2)"))).cast("decimal(24,2)").alias("revenue_gap"),
    )
    gaps = append_run(gaps, f"{home.root}/gap_repairs")
    if not gaps.isEmpty():
        home.commit(run_ts, deltas=stage_corrections(home, gaps.select(*cleanse.SILVER_COLUMNS), members))
    return gaps.select("order_id", "problem", "order_date", "revenue_gap")


def incremental_gap_repair(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load for ten quarters, then find and repair what those loads left out or left outdated."""
    home = sales.warehouse(spark, out, "incremental_gap_repair")
    incremental_load_series(spark, base, out=home.root)
    run_ts = SERIES_RUNS[-1]
    lines = sales.bronze(spark, base).where(F.col("_ingested_at") < F.lit(run_ts).cast("timestamp"))
    return repair_gaps(home, lines, sales.members(spark, base), run_ts)


def recall_rows(home: Warehouse, lines: DataFrame, members: DataFrame, run_ts: datetime) -> DataFrame:
    """Take bad published orders out of silver and the fact, and put each order's next good line in place.

    Published silver says which orders are bad, so only their bronze lines are ranked again. The lines
    above the one that takes over move to the rejection log, each with its own reason. Returns one row
    per bad order; its source file and row number are null if no good line was left.
    """
    bad = home.read(sales.SILVER).where(cleanse.published_row_fault().isNotNull()).select("order_id")
    bad = append_run(bad, f"{home.root}/_staging/recalled")
    classified = cleanse.classify(lines).where(F.col("_reason").isNull()).join(broadcast_if_bounded(bad), "order_id", "left_semi")
    judged = append_run(classified.withColumn("_reason", cleanse.published_row_fault()), f"{home.root}/_staging/judged")

    rank = F.struct(*dedup.LATEST_ORDER)
    is_good = F.col("_reason").isNull()
    orders = judged.groupBy("order_id").agg(
        F.max_by(F.struct("_reason"), rank)["_reason"].alias("reason"), F.max(F.when(is_good, rank)).alias("next")
    )
    above = rank > F.col("next")
    moved = judged.join(broadcast_if_bounded(orders.select("order_id", "next")), "order_id").where(
        ~is_good & (F.col("next").isNull() | above)
    )
    moved = append_run(moved.dropDuplicates(dedup.LATEST_ORDER), f"{home.root}/_staging/moved")

    kept = dedup.latest_per_key(judged, ["order_id"], eligible=is_good, payload=sales.SILVER_PAYLOAD)
    kept = cleanse.silver_projection(kept, run_ts).withColumn(REMOVED, F.lit(False))
    gone = orders.where("next is null").select("order_id", F.lit(True).alias(REMOVED))
    if not bad.isEmpty():
        log = home.stage(sales.REJECTIONS, cleanse.rejected_rows(moved, run_ts))
        corrections = stage_corrections(home, kept.unionByName(gone, allowMissingColumns=True), members)
        home.commit(run_ts, deltas=[log, *corrections])
    counts = moved.groupBy("order_id").agg(F.count("*").alias("moved_lines"))
    return orders.join(counts, "order_id").select(
        "order_id", "reason", "moved_lines", F.col("next._source_file").alias("source_file"), F.col("next._row_number").alias("row_number")
    )


def published_row_recall(spark: SparkSession, base: str, run_ts: datetime = sales.RUN_TS, out: str | None = None) -> DataFrame:
    """Publish silver, its rejection log and the fact, then recall the orders that break a strict rule."""
    home = sales.warehouse(spark, out, "published_row_recall")
    sales.silver_sales_build(spark, base, run_ts, home.root)
    members = sales.members(spark, base)
    gold = fact.build_fact(home.read(sales.SILVER), dimensions.name_lookup(members))
    home.commit(run_ts, [sales.stage_fact(home, gold, members)])
    return recall_rows(home, sales.bronze(spark, base), members, run_ts)
