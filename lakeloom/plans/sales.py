"""Medallion jobs for the daily sales feed: bronze lines to silver to gold.

Silver holds one typed, validated row per order id (the latest valid copy);
the rejection log holds every invalid bronze line with its first broken
rule; gold is a star of six type-1 dimensions around a sales fact.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import session
from lakeloom.functions.keys import surrogate_key
from lakeloom.operators import cleanse, dedup, dimensions, fact
from lakeloom.operators.identity import dense_keys
from lakeloom.operators.joins import broadcast_if_bounded
from lakeloom.operators.quality import (
    SILVER_CONTRACT,
    assert_schema,
    orphan_keys,
)
from lakeloom.sources.published import Layout, Staged, Warehouse
from lakeloom.sources.tables import FEED_LINES, LIST_LINES, append_run, read_table, spread

RUN_TS = datetime(2026, 3, 15, 2, 0, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

SILVER = "silver_sales_records"
REJECTIONS = "silver_rejection_log"
FACT = "fact_sales"
MEMBERS = "dimension_members"
#: Published tables that loads change by order id; the fact is kept by order month.
LAYOUTS = {SILVER: Layout(("order_id",)), FACT: Layout(("order_id",), "order_date")}


def warehouse(spark: SparkSession, out: str | None, job: str) -> Warehouse:
    """The published sales tables below ``out``, or below a new folder of the job's own."""
    return Warehouse(spark, out or session.new_run_dir(spark, job), LAYOUTS)


# ---------------------------------------------------------------- building blocks


def bronze(spark: SparkSession, base: str) -> DataFrame:
    """The bronze feed lines, spread over the cores when they arrive in few partitions."""
    return spread(read_table(spark, base, FEED_LINES).select(*cleanse.BRONZE_COLUMNS))


SILVER_PAYLOAD = [
    "order_date", "ship_date", "country_txt", "region_txt", "item_type_txt", "sales_channel_txt",
    "branch_txt", "category_txt", "units_sold", "unit_price", "unit_cost", "_source_file",
    "_ingested_at", "_row_number",
]


def silver_from_bronze(rows: DataFrame, loaded_at: datetime = RUN_TS, strict: bool = False) -> DataFrame:
    """Silver rows from bronze rows: classify, then keep the latest valid row per order id."""
    return silver_from_classified(cleanse.classify(rows, strict=strict), loaded_at)


def silver_from_classified(classified: DataFrame, loaded_at: datetime = RUN_TS) -> DataFrame:
    """Latest valid row per order id. Invalid rows enter the aggregate with no
    ranking instead of being filtered first, so rule expressions run once."""
    latest = dedup.latest_per_key(
        classified, ["order_id"], eligible=F.col("_reason").isNull(), payload=SILVER_PAYLOAD
    )
    return cleanse.silver_projection(latest, loaded_at)


def silver_from_valid(valid: DataFrame, loaded_at: datetime = RUN_TS) -> DataFrame:
    """Latest row per order id of rows already known to be valid."""
    latest = dedup.latest_per_key(valid.select("order_id", *SILVER_PAYLOAD), ["order_id"])
    return cleanse.silver_projection(latest, loaded_at)


def silver(spark: SparkSession, base: str, loaded_at: datetime = RUN_TS) -> DataFrame:
    """Silver computed from all bronze lines (not published)."""
    return silver_from_bronze(bronze(spark, base), loaded_at)


def members(spark: SparkSession, base: str) -> DataFrame:
    """Members of the six dimensions from the reference lists."""
    return dimensions.dimension_members(read_table(spark, base, LIST_LINES))


def gold_fact(
    spark: SparkSession, base: str, loaded_at: datetime = RUN_TS, dimensions_wanted: tuple[str, ...] | None = None
) -> DataFrame:
    """The sales fact computed from bronze and the reference lists (not published).
    Only the keys of ``dimensions_wanted`` are looked up (None: all six)."""
    rows = silver(spark, base, loaded_at)
    return fact.build_fact(rows, dimensions.name_lookup(members(spark, base)), dimensions_wanted)


def with_member_name(rows: DataFrame, members: DataFrame, dimension: str, key: str) -> DataFrame:
    """Fact rows with ``display_name``, the name of one dimension's member."""
    names = dimensions.member_display_names(members).where(F.col("dimension") == dimension)
    names = broadcast_if_bounded(names.select(F.col("member_key").alias(key), "display_name"))
    # '-1' always resolves, even when a list lacks its Unknown row.
    return rows.join(names, key, "left").withColumn(
        "display_name",
        F.when(F.col(key) == F.lit("-1"), F.lit("Unknown")).otherwise(F.col("display_name")),
    )


def fact_with_names(spark: SparkSession, base: str, dimension: str, key: str) -> DataFrame:
    """Fact rows with the display name of one dimension's member."""
    return with_member_name(gold_fact(spark, base, dimensions_wanted=(dimension,)), members(spark, base), dimension, key)


# ---------------------------------------------------------------- staged views


def feed_field_split(spark: SparkSession, base: str) -> DataFrame:
    """Each bronze line with its twelve positional text fields."""
    return cleanse.stage_fields(bronze(spark, base))


def typed_feed_fields(spark: SparkSession, base: str) -> DataFrame:
    """Each bronze line trimmed and parsed; NULL where a value does not parse."""
    return cleanse.typed_fields(bronze(spark, base))


def valid_sales_rows(spark: SparkSession, base: str) -> DataFrame:
    """Bronze lines passing the coded rules, before deduplication."""
    classified = cleanse.classify(bronze(spark, base))
    return cleanse.valid_rows(classified).select(*cleanse.TYPED_COLUMNS)


def latest_per_order(spark: SparkSession, base: str) -> DataFrame:
    """Winning bronze line per order id and the number of its valid copies."""
    classified = cleanse.classify(bronze(spark, base))
    return dedup.latest_per_key(
        classified,
        ["order_id"],
        count_col="valid_copies",
        eligible=F.col("_reason").isNull(),
        payload=["_source_file", "_ingested_at", "_row_number"],
    ).select("order_id", "_source_file", "_ingested_at", "_row_number", "valid_copies")


# ---------------------------------------------------------------- silver jobs


def silver_sales_build(
    spark: SparkSession, base: str, run_ts: datetime = RUN_TS, out: str | None = None
) -> DataFrame:
    """Full refresh of silver and the rejection log from all bronze lines.

    Each output scans bronze for the columns it needs, which is cheaper at scale
    than keeping every parsed line on the executors. Silver's column contract is
    checked before anything is written, and both tables are published together.
    """
    home = warehouse(spark, out, "silver_sales_build")
    classified = cleanse.classify(bronze(spark, base))
    built = silver_from_classified(classified, run_ts)
    assert_schema(built, SILVER_CONTRACT, SILVER)
    rejected = home.stage(REJECTIONS, cleanse.rejected_rows(classified, run_ts))
    home.commit(run_ts, [home.stage(SILVER, built), rejected])
    return home.read(SILVER)


def silver_rejection_build(
    spark: SparkSession, base: str, run_ts: datetime = RUN_TS, out: str | None = None
) -> DataFrame:
    """Replace the rejection log: every invalid bronze line with its reason."""
    home = warehouse(spark, out, "silver_rejection_build")
    rejects = cleanse.rejected_rows(cleanse.classify(bronze(spark, base)), run_ts)
    home.commit(run_ts, [home.stage(REJECTIONS, rejects)])
    return home.read(REJECTIONS)


def silver_strict_validation(
    spark: SparkSession, base: str, run_ts: datetime = RUN_TS, out: str | None = None
) -> DataFrame:
    """Strict cleansing: coded rules plus price, cost and date order; rejected
    lines are appended to the rejection log."""
    out = out or session.new_run_dir(spark, "silver_strict_validation")
    rejects = cleanse.rejected_rows(cleanse.classify(bronze(spark, base), strict=True), run_ts)
    return append_run(rejects, f"{out}/silver_rejection_log")


# ---------------------------------------------------------------- gold jobs


def stage_dimensions(home: Warehouse, members: DataFrame) -> list[Staged]:
    """The six dimension tables and the list of all members, staged after a check of their keys."""
    from lakeloom.operators.quality import assert_dimension_keys

    built = members.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_dimension_keys(built)
        tables = {f"dim_{dim}": dimensions.dimension_table(built, dim).coalesce(1) for dim in dimensions.DIMENSION_FILES}
        return [home.stage(name, rows) for name, rows in {**tables, MEMBERS: built}.items()]
    finally:
        built.unpersist()


def stage_fact(home: Warehouse, rows: DataFrame, members: DataFrame, few_months: bool = False) -> Staged:
    """Fact rows, staged and then checked: every key must exist in its dimension."""
    staged = home.stage(FACT, rows, few_months)
    if not orphan_keys(staged.rows, members).isEmpty():
        raise ValueError("fact_sales has keys without a dimension row; not published")
    return staged


def gold_dimension_build(spark: SparkSession, base: str, run_ts: datetime = RUN_TS, out: str | None = None) -> DataFrame:
    """Six keyed dimensions, each with one Unknown member, published together."""
    home = warehouse(spark, out, "gold_dimension_build")
    home.commit(run_ts, stage_dimensions(home, members(spark, base)))
    return home.read(MEMBERS).select(*dimensions.MEMBER_COLUMNS)


def gold_fact_build(
    spark: SparkSession, base: str, run_ts: datetime = RUN_TS, out: str | None = None
) -> DataFrame:
    """Replace the sales fact, partitioned by order month, once its keys are checked."""
    home = warehouse(spark, out, "gold_fact_build")
    mem = members(spark, base)
    home.commit(run_ts, [stage_fact(home, fact.build_fact(silver(spark, base, run_ts), dimensions.name_lookup(mem)), mem)])
    return home.read(FACT).select(*fact.FACT_COLUMNS)


def monthly_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and order count per country, from raw bronze lines."""
    rows = fact_with_names(spark, base, "country", "country_key")
    return (
        rows.groupBy(
            F.col("display_name").alias("country_name"),
            F.trunc("order_date", "month").alias("order_month"),
        )
        .agg(F.sum("total_revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


# ---------------------------------------------------------------- keys


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Single- and two-column surrogate keys over distinct (country, ship date)."""
    pairs = silver(spark, base).select("country_raw", "ship_date").distinct()
    ship_text = F.date_format("ship_date", "yyyy-MM-dd")
    return pairs.select(
        "country_raw",
        "ship_date",
        surrogate_key(F.col("country_raw")).alias("key_country"),
        surrogate_key(F.col("country_raw"), ship_text).alias("key_country_ship"),
    )


def identity_keys(spark: SparkSession, base: str, start: int = 1) -> DataFrame:
    """Dense integer keys over silver orders by (order_date, order_id)."""
    rows = silver(spark, base).select("order_id", "order_date")
    return dense_keys(rows, ["order_date", "order_id"], "sales_key", start).select(
        "order_id", "order_date", "sales_key"
    )


