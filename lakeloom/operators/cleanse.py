"""Bronze-to-silver cleansing: stage, trim, type, validate and reject.

A bronze line holds twelve comma-separated fields. Staging splits it by
position; typing strips U+0020 from each field and parses dates, units,
price and cost strictly (NULL when a value does not parse). Validation and
rejection share one ordered rule chain, so valid rows and rejected rows
are exact complements of the input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.parse import parse_date, parse_decimal, parse_int
from lakeloom.functions.text import positional_fields, strip_spaces

BRONZE_COLUMNS = ["_source_file", "_ingested_at", "_row_number", "raw_line"]

STAGED_FIELDS = [
    "region_raw",
    "country_raw",
    "item_type_raw",
    "sales_channel_raw",
    "order_date_raw",
    "order_id_raw",
    "ship_date_raw",
    "units_sold_raw",
    "unit_price_raw",
    "unit_cost_raw",
    "branch_raw",
    "category_raw",
]

TYPED_COLUMNS = [
    "_source_file",
    "_ingested_at",
    "_row_number",
    "order_id",
    "order_date",
    "ship_date",
    "units_sold",
    "unit_price",
    "unit_cost",
]

SILVER_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "country_raw",
    "region_raw",
    "item_type_raw",
    "sales_channel",
    "branch_raw",
    "category_raw",
    "units_sold",
    "unit_price",
    "unit_cost",
    "_source_file",
    "_loaded_at",
]

# Rejection reasons of the coded rules, in priority order.
REASON_EMPTY_ID = "NULL or empty order_id"
REASON_BAD_DATE = "Invalid order_date format (expected DATE)"
REASON_BAD_UNITS = "Invalid units_sold format (not parseable to INTEGER)"
REASON_UNITS_NOT_POSITIVE = "units_sold must be greater than 0"
# Extra reasons of the opt-in strict rules, checked after the coded ones.
REASON_BAD_PRICE = "Invalid unit_price (NULL or negative)"
REASON_BAD_COST = "Invalid unit_cost (NULL or negative)"
REASON_SHIP_BEFORE_ORDER = "ship_date before order_date"
# Greatest plausible number of units in one order.
MOST_UNITS = 10000


def stage_fields(bronze: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Bronze columns plus the twelve positional text fields, untrimmed."""
    return bronze.select(*BRONZE_COLUMNS, *positional_fields(F.col(line_col), STAGED_FIELDS))


def parse_staged(staged: DataFrame) -> DataFrame:
    """Trim every staged field and add parsed dates, units, price and cost.

    Keeps the trimmed text of all twelve fields (``*_txt``) next to the
    parsed values so later steps can both validate and publish.
    """
    trimmed = [strip_spaces(F.col(c)).alias(c[: -len("_raw")] + "_txt") for c in STAGED_FIELDS]
    base = staged.select(*BRONZE_COLUMNS, *trimmed)
    return base.select(
        "*",
        F.col("order_id_txt").alias("order_id"),
        parse_date(F.col("order_date_txt")).alias("order_date"),
        parse_date(F.col("ship_date_txt")).alias("ship_date"),
        parse_int(F.col("units_sold_txt")).alias("units_sold"),
        parse_decimal(F.col("unit_price_txt")).alias("unit_price"),
        parse_decimal(F.col("unit_cost_txt")).alias("unit_cost"),
    )


def rejection_reason(strict: bool = False) -> Column:
    """The reason of the first rule a parsed row breaks, NULL for a valid row."""
    chain = (
        F.when(F.col("order_id") == F.lit(""), F.lit(REASON_EMPTY_ID))
        .when(F.col("order_date").isNull(), F.lit(REASON_BAD_DATE))
        .when(F.col("units_sold").isNull(), F.lit(REASON_BAD_UNITS))
        .when(F.col("units_sold") <= 0, F.lit(REASON_UNITS_NOT_POSITIVE))
    )
    if strict:
        chain = (
            chain.when(F.col("unit_price").isNull() | (F.col("unit_price") < 0), F.lit(REASON_BAD_PRICE))
            .when(F.col("unit_cost").isNull() | (F.col("unit_cost") < 0), F.lit(REASON_BAD_COST))
            .when(
                F.col("ship_date").isNotNull() & (F.col("ship_date") < F.col("order_date")),
                F.lit(REASON_SHIP_BEFORE_ORDER),
            )
        )
    return chain.otherwise(F.lit(None).cast("string"))


def published_row_fault() -> Column:
    """Why a valid row should not have been published: too many units, or the first strict rule it breaks."""
    too_many = F.col("units_sold") > MOST_UNITS
    return F.when(too_many, F.lit(f"units_sold above {MOST_UNITS}")).otherwise(rejection_reason(strict=True))


def materialize_rows(df: DataFrame) -> DataFrame:
    """Make each row of ``df`` a real intermediate value.

    A filter on a derived column is normally pushed below the projection
    that defines it by substituting the definition, so the line parser would
    run again inside the filter (and before any repartition, in the scan
    task). Passing rows through a generator stops that: predicates on
    generated columns stay above it, and the parser runs once per line.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def classify(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Parsed bronze rows with a ``_reason`` column (NULL when valid)."""
    parsed = materialize_rows(parse_staged(stage_fields(bronze)))
    return parsed.withColumn("_reason", rejection_reason(strict))


def typed_fields(bronze: DataFrame) -> DataFrame:
    """One typed row per bronze row: lineage, order id, dates, units, price, cost."""
    return parse_staged(stage_fields(bronze)).select(*TYPED_COLUMNS)


def valid_rows(classified: DataFrame) -> DataFrame:
    """Rows that pass the rules, with every column of the classification."""
    return classified.where(F.col("_reason").isNull())


def rejected_rows(classified: DataFrame, rejected_at: datetime) -> DataFrame:
    """The rejection log: one row per bronze row that has a reason (its first broken rule)."""
    return classified.where(F.col("_reason").isNotNull()).select(
        F.col("_source_file").alias("source_file"),
        F.col("_row_number").alias("row_number"),
        F.col("raw_line").alias("raw_data"),
        F.col("_reason").alias("rejection_reason"),
        F.lit(rejected_at).cast("timestamp").alias("rejected_at"),
    )


def silver_projection(rows: DataFrame, loaded_at: datetime) -> DataFrame:
    """Rename parsed rows into the silver layout and stamp the load time."""
    return rows.select(
        "order_id",
        "order_date",
        "ship_date",
        F.col("country_txt").alias("country_raw"),
        F.col("region_txt").alias("region_raw"),
        F.col("item_type_txt").alias("item_type_raw"),
        F.col("sales_channel_txt").alias("sales_channel"),
        F.col("branch_txt").alias("branch_raw"),
        F.col("category_txt").alias("category_raw"),
        "units_sold",
        "unit_price",
        "unit_cost",
        "_source_file",
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
    )
