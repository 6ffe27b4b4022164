"""The sales fact: silver orders resolved to dimension keys, plus amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.keys import UNKNOWN_KEY
from lakeloom.functions.text import strip_spaces
from lakeloom.operators.joins import is_bounded

# Silver column looked up in each dimension, and the fact's key column.
FACT_LOOKUPS = [
    ("country", "country_raw", "country_key"),
    ("region", "region_raw", "region_key"),
    ("product", "item_type_raw", "product_key"),
    ("channel", "sales_channel", "channel_key"),
    ("branch", "branch_raw", "branch_key"),
    ("category", "category_raw", "category_key"),
]

FACT_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "country_key",
    "region_key",
    "product_key",
    "channel_key",
    "branch_key",
    "category_key",
    "units_sold",
    "unit_price",
    "unit_cost",
    "total_revenue",
    "total_cost",
    "_loaded_at",
]

AMOUNT_TYPE = "decimal(14,2)"


def derived_amount(units: str, rate: str) -> F.Column:
    """units × rate computed exactly, then narrowed to decimal(14,2); NULL when
    a factor is NULL or the product does not fit."""
    return (F.col(units).cast("decimal(10,0)") * F.col(rate)).try_cast(AMOUNT_TYPE)


def build_fact(silver: DataFrame, lookup: DataFrame, wanted: tuple[str, ...] | None = None) -> DataFrame:
    """One fact row per silver row. Each of the six names is matched, after
    stripping U+0020, case-sensitively against its dimension; a miss gets the
    Unknown key '-1'. Lookups are small and broadcast after a size check. A report
    that needs some keys only names their dimensions in ``wanted``; the fact then
    has no other keys."""
    lookups = [x for x in FACT_LOOKUPS if wanted is None or x[0] in wanted]
    bounded = bool(lookups) and is_bounded(lookup)
    fact = silver
    for dim, col, key in lookups:
        side = lookup.where(F.col("dimension") == dim).select(
            F.col("match_name").alias(f"_m_{dim}"), F.col("member_key").alias(key)
        )
        side = F.broadcast(side) if bounded else side
        fact = fact.withColumn(f"_n_{dim}", strip_spaces(F.col(col))).join(
            side, F.col(f"_n_{dim}") == F.col(f"_m_{dim}"), "left"
        )
    return fact.select(
        "order_id",
        "order_date",
        "ship_date",
        *[F.coalesce(F.col(key), F.lit(UNKNOWN_KEY)).alias(key) for _, _, key in lookups],
        "units_sold",
        "unit_price",
        "unit_cost",
        derived_amount("units_sold", "unit_price").alias("total_revenue"),
        derived_amount("units_sold", "unit_cost").alias("total_cost"),
        "_loaded_at",
    )

