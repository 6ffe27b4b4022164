"""Data-quality jobs over silver, gold, the cube and the control tables.

Each returns the violations it finds (zero rows is a pass) or a fixed set of
report lines. ``gated_gold_publish`` runs them all before writing gold.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.keys import UNKNOWN_KEY
from lakeloom.functions.paths import path_segment
from lakeloom.functions.text import strip_spaces
from lakeloom.operators import cleanse, dimensions, fact, quality
from lakeloom.operators.joins import broadcast_if_bounded
from lakeloom.plans import sales
from lakeloom.sources.tables import (
    BRONZE_FILES,
    CHECK_RESULTS,
    CUBE_CUSTOMERS,
    CUBE_PRODUCTS,
    INGEST_LOG,
    INTERNET_SALES,
    LIST_LINES,
    TERRITORIES,
    WATERMARKS,
    append_run,
    read_table,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Accepted status values of the control tables.
INGEST_STATUSES = ["success", "failed"]
CHECK_STATUSES = ["pass", "fail", "error"]

# Expected header line of each reference list.
LIST_HEADERS = {
    "branch.csv": "B_ID,B_Name",
    "category.csv": "C_ID,C_Name",
    "channel.csv": "S_ID,S_Channel",
    "country.csv": "C_ID,Country",
    "product.csv": "I_ID,I_Type",
    "region.csv": "R_ID,Region",
}


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Repeated non-NULL keys: silver order id, product name, cube sales line."""
    silver = sales.silver(spark, base)
    members = sales.members(spark, base).where(F.col("dimension") == "product")
    product = members.select(strip_spaces(F.col("member_name")).alias("name"))
    lines = read_table(spark, base, INTERNET_SALES).select("SalesOrderNumber", "SalesOrderLineNumber")
    return (
        quality.duplicate_values(silver, ["order_id"], "silver_order_id")
        .unionByName(quality.duplicate_values(product, ["name"], "product_name"))
        .unionByName(
            quality.duplicate_values(lines, ["SalesOrderNumber", "SalesOrderLineNumber"], "sales_line")
        )
    )


SILVER_REQUIRED = ["order_id", "order_date", "units_sold", "unit_price", "unit_cost"]


def silver_null_check(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of the five required silver columns, one row each."""
    counts = quality.null_counts(sales.silver(spark, base), SILVER_REQUIRED)
    return counts.select("column_name", F.col("null_rows").cast("bigint"), (F.col("null_rows") == 0).alias("passed"))


def units_range_check(spark: SparkSession, base: str, lo: int = 1, hi: int = 10000) -> DataFrame:
    """Silver rows with units sold outside [lo, hi]."""
    return quality.out_of_range(sales.silver(spark, base), "units_sold", lo, hi, ["order_id", "units_sold"])


def price_cost_check(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows breaking units > 0, price >= 0 or cost >= 0."""
    return quality.predicate_violations(
        sales.silver(spark, base), quality.silver_row_rules(), ["order_id", "units_sold", "unit_price", "unit_cost"]
    )


def contract_null_check(spark: SparkSession, base: str) -> DataFrame:
    """Not-null contract violations on silver, the fact and the six dimensions.
    Raises first when a table's column names or types differ from its contract."""
    silver = sales.silver(spark, base)
    members = sales.members(spark, base)
    gold = fact.build_fact(silver, dimensions.name_lookup(members))
    quality.assert_schema(silver, quality.SILVER_CONTRACT, "silver_sales_records")
    quality.assert_schema(gold, quality.FACT_CONTRACT, "fact_sales")
    out = quality.contract_nulls(silver, "silver_sales_records", quality.SILVER_CONTRACT).unionByName(
        quality.contract_nulls(gold, "fact_sales", quality.FACT_CONTRACT)
    )
    for dim, contract in quality.DIMENSION_CONTRACTS.items():
        table = dimensions.dimension_table(members, dim)
        quality.assert_schema(table, contract, f"dim_{dim}")
        out = out.unionByName(quality.contract_nulls(table, f"dim_{dim}", contract))
    return out


def orphan_fact_keys(spark: SparkSession, base: str) -> DataFrame:
    """Fact keys without a row in their dimension."""
    members = sales.members(spark, base)
    gold = fact.build_fact(sales.silver(spark, base), dimensions.name_lookup(members))
    return quality.orphan_keys(gold, members)


def ship_before_order(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows shipped before they were ordered."""
    return quality.ship_before_order(sales.gold_fact(spark, base))


def amount_mismatch(spark: SparkSession, base: str, tolerance: str = "0.01") -> DataFrame:
    """Stored amounts a cent or more away from quantity × rate (sales fact and cube)."""
    gold = sales.gold_fact(spark, base, dimensions_wanted=())
    cube_sales = read_table(spark, base, INTERNET_SALES)
    return quality.fact_amount_mismatches(gold, tolerance).unionByName(
        quality.cube_amount_mismatches(cube_sales, tolerance)
    )


def silver_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The seven-line PASS/FAIL report over silver and the rejection log."""
    from lakeloom.plans.sales import RUN_TS

    classified = cleanse.classify(sales.bronze(spark, base))
    silver = sales.silver_from_classified(classified, RUN_TS)
    rejects = cleanse.rejected_rows(classified, RUN_TS)
    return quality.silver_quality_report(silver, rejects)


def dimension_key_check(spark: SparkSession, base: str) -> DataFrame:
    """NULL, duplicate and conflicting keys across gold and cube dimensions."""
    members = sales.members(spark, base)
    out = None
    for dim in dimensions.DIMENSION_FILES:
        one = quality.dimension_problems(members.where(F.col("dimension") == dim), dim, "member_key", "member_name")
        out = one if out is None else out.unionByName(one)
    cube_dims = [
        (CUBE_PRODUCTS, "ProductKey", "EnglishProductName"),
        (CUBE_CUSTOMERS, "CustomerKey", "EmailAddress"),
        (TERRITORIES, "SalesTerritoryKey", "SalesTerritoryCountry"),
    ]
    for table, key, attr in cube_dims:
        df = read_table(spark, base, table).select(key, attr)
        out = out.unionByName(quality.dimension_problems(df, table, key, attr))
    return out


def watermark_stuck(spark: SparkSession, base: str) -> DataFrame:
    """Sources whose mark has not left the 1970 epoch."""
    marks = read_table(spark, base, WATERMARKS)
    return marks.where(F.col("watermark_ts") <= F.lit(EPOCH)).select("source_name", "watermark_ts")


def accepted_status_check(spark: SparkSession, base: str) -> DataFrame:
    """Status values outside the accepted sets of the ingest and check logs."""
    ingest = quality.accepted_value_violations(read_table(spark, base, INGEST_LOG), "ingest_log", "status", INGEST_STATUSES)
    checks = quality.accepted_value_violations(read_table(spark, base, CHECK_RESULTS), "check_results", "status", CHECK_STATUSES)
    return ingest.unionByName(checks)


def reference_list_audit(spark: SparkSession, base: str) -> DataFrame:
    """Header, data rows and Unknown row of every reference list."""
    return quality.reference_list_audit(read_table(spark, base, LIST_LINES), LIST_HEADERS)


def lookup_miss_report(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows that fell back to the Unknown member, per dimension."""
    return quality.lookup_misses(sales.gold_fact(spark, base))


def unmatched_name_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Names that fell back to Unknown in the fact, each with the member that was probably meant
    and the revenue at stake."""
    members = sales.members(spark, base)
    silver = sales.silver(spark, base).withColumn("_revenue", fact.derived_amount("units_sold", "unit_price"))
    names = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(c).alias("raw_name")) for dim, c, _ in fact.FACT_LOOKUPS])
    # Rows are reduced to distinct names before these are looked up.
    per_name = silver.select("_revenue", F.inline(names)).groupBy("dimension", "raw_name").agg(
        F.count("*").alias("fact_rows"), F.sum("_revenue").cast("decimal(24,2)").alias("revenue")
    )
    matched = dimensions.name_lookup(members).where(F.col("member_key") != UNKNOWN_KEY).select("dimension", "match_name")
    missed = per_name.withColumn("match_name", strip_spaces(F.col("raw_name"))).join(
        broadcast_if_bounded(matched), ["dimension", "match_name"], "left_anti"
    )
    return quality.name_suggestions(missed.drop("match_name"), members)


def gate_checks(silver: DataFrame, members: DataFrame, gold: DataFrame) -> DataFrame:
    """(check_name, failures) for every check that gates the gold write.

    Row-level checks share one aggregate per table; uniqueness and orphan
    keys aggregate per key first. Seven numbers come out of four jobs.
    """
    units = F.col("units_sold")
    row_rule_broken = F.coalesce(
        (units <= 0) | (F.col("unit_price") < 0) | (F.col("unit_cost") < 0), F.lit(False)
    )
    on_silver = silver.agg(
        sum(F.count_if(F.col(c).isNull()) for c in SILVER_REQUIRED).alias("silver_not_null"),
        F.count_if(~units.between(1, 10000)).alias("units_range"),
        F.count_if(row_rule_broken).alias("price_cost"),
    )
    exact = F.col("units_sold").cast("decimal(10,0)")
    on_gold = gold.agg(
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("ship_before_order"),
        (
            F.count_if(F.abs(F.col("total_revenue") - exact * F.col("unit_price")) >= F.lit(0.01))
            + F.count_if(F.abs(F.col("total_cost") - exact * F.col("unit_cost")) >= F.lit(0.01))
        ).alias("amounts"),
    )
    unique = quality.duplicate_values(silver, ["order_id"], "silver_order_id").agg(
        F.count(F.lit(1)).alias("silver_unique")
    )
    orphans = quality.orphan_keys(gold, members).agg(F.sum("fact_rows").alias("orphan_keys"))

    def lines(df: DataFrame, names: list[str]) -> DataFrame:
        return df.unpivot([], names, "check_name", "failures").select(
            "check_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")
        )

    return (
        lines(on_silver, ["silver_not_null", "units_range", "price_cost"])
        .unionByName(lines(unique, ["silver_unique"]))
        .unionByName(lines(orphans, ["orphan_keys"]))
        .unionByName(lines(on_gold, ["ship_before_order", "amounts"]))
    )


def gated_gold_publish(
    spark: SparkSession, base: str, run_ts: datetime = sales.RUN_TS, out: str | None = None
) -> DataFrame:
    """Run every gating check; publish silver and gold only when all pass.

    Check results are written (with the run time) before anything else; only this
    run's results count, so a repaired run publishes again after a failed one. Silver, the
    dimensions and the fact become visible together, or not at all.
    """
    home = sales.warehouse(spark, out, "gated_gold_publish")
    silver = home.stage(sales.SILVER, sales.silver(spark, base, run_ts))
    members = sales.members(spark, base)
    gold = home.stage(sales.FACT, fact.build_fact(silver.rows, dimensions.name_lookup(members)))
    results = gate_checks(silver.rows, members, gold.rows)
    logged = append_run(results.withColumn("checked_at", F.lit(run_ts).cast("timestamp")), f"{home.root}/gate_results")
    published = logged.where(F.col("failures") > 0).isEmpty()
    if published:
        home.commit(run_ts, [silver, gold, *sales.stage_dimensions(home, members)])
    return logged.select(
        "check_name", "failures", (F.col("failures") == 0).alias("passed"), F.lit(published).alias("published")
    )


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected bronze lines per rejection reason and ingest day, with the
    number of distinct files they came from: feed quality over time."""
    rows = cleanse.classify(sales.bronze(spark, base)).where(F.col("_reason").isNotNull())
    return rows.groupBy(
        F.col("_reason").alias("rejection_reason"), F.to_date("_ingested_at").alias("ingest_day")
    ).agg(F.count(F.lit(1)).alias("rejected_lines"), F.count_distinct("_source_file").alias("source_files"))


def rejection_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """Rejected and all bronze lines per feed and ingest day. A file's feed is the
    store folder it was copied from; unregistered files have none."""
    source = F.col("source_filename")
    in_feed = source.startswith("source/") & (F.size(F.split(source, "/", -1)) >= 3)
    feeds = read_table(spark, base, BRONZE_FILES).select(
        F.col("bronze_path").alias("_source_file"), F.when(in_feed, path_segment(source, 2)).alias("feed")
    )
    # Lines are counted per file first, so only files meet the register.
    per_file = cleanse.classify(sales.bronze(spark, base)).groupBy(
        "_source_file", F.to_date("_ingested_at").alias("ingest_day")
    ).agg(F.count_if(F.col("_reason").isNotNull()).alias("rejected"), F.count("*").alias("lines"))
    return (
        per_file.join(feeds, "_source_file", "left")
        .groupBy("feed", "ingest_day")
        .agg(F.sum("rejected").alias("rejected_lines"), F.sum("lines").alias("total_lines"))
        .where("rejected_lines > 0")
    )


def feed_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per bronze source file: loads, lines, valid and rejected lines,
    distinct valid orders and their order-date range."""
    rows = cleanse.classify(sales.bronze(spark, base))
    valid = F.col("_reason").isNull()
    return rows.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.min("_ingested_at").alias("first_ingested_at"),
        F.count_distinct("_ingested_at").alias("loads"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("rejected_lines"),
        F.count_distinct(F.when(valid, F.col("order_id"))).alias("distinct_orders"),
        F.min(F.when(valid, F.col("order_date"))).alias("min_order_date"),
        F.max(F.when(valid, F.col("order_date"))).alias("max_order_date"),
    )


RESENT_FIELDS = ["order_date", "ship_date", "country_txt", "region_txt", "item_type_txt", "sales_channel_txt",
                 "branch_txt", "category_txt", "units_sold", "unit_price", "unit_cost"]


def resent_order_changes(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose valid copies disagree: re-sent lines that changed any
    field, with the number of copies and of distinct versions."""
    rows = cleanse.valid_rows(cleanse.classify(sales.bronze(spark, base)))
    per_order = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("valid_copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in RESENT_FIELDS])).alias("versions"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    return per_order.where(F.col("versions") > 1)
