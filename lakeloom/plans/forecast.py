"""Monthly sales forecasts over the cube's sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators.joins import broadcast_if_bounded
from lakeloom.session import ensure_checkpoint_dir
from lakeloom.sources.tables import CUBE_PRODUCTS, INTERNET_SALES, TERRITORIES, read_table

SERIES = ("territory_group", "category")


def monthly_forecasts(totals: DataFrame, ahead: int = 3, backtest: int = 12, level_months: int = 6, trend_months: int = 24) -> DataFrame:
    """Forecasts of every series for its last ``backtest`` months and the ``ahead`` months after them.

    ``totals`` has the columns of SERIES (null is a member of its own), ``month`` and ``amount``, with one row
    at most per series and month. Each forecast is halfway between the mean of the last months, which
    follows a change of level, and the straight line through the last two years, which follows growth. It uses
    only months before its own, and is never below zero.
    """
    first, last = totals.agg(F.min("month"), F.max("month")).first()
    last = F.lit(last).cast("date")
    calendar = F.sequence(F.lit(first).cast("date"), F.add_months(last, ahead), F.expr("interval 1 month"))
    grid = totals.select(*SERIES).distinct().select(*SERIES, F.posexplode(calendar).alias("n", "month"))
    same_series = [F.col(f"g.{c}").eqNullSafe(F.col(f"t.{c}")) for c in SERIES]
    sales = grid.alias("g").join(totals.alias("t"), [*same_series, F.col("g.month") == F.col("t.month")], "left").select(
        "g.*", F.when(F.col("g.month") <= last, F.coalesce("t.amount", F.lit(0))).alias("actual")
    )
    by_month = Window.partitionBy(*SERIES).orderBy("n")
    recent, long = by_month.rangeBetween(-level_months, -1), by_month.rangeBetween(-trend_months, -1)
    level = F.avg("actual").over(recent).cast("double")
    amount = F.col("actual").cast("double")
    line = F.regr_intercept(amount, F.col("n")).over(long) + F.regr_slope(amount, F.col("n")).over(long) * F.col("n")
    forecast = F.greatest(F.lit(0.0), (level + F.coalesce(F.nanvl(line, level), level)) / 2)
    return sales.withColumn("forecast_amount", F.coalesce(forecast, F.lit(0.0))).where(
        F.col("month") > F.add_months(last, -backtest)
    ).select(
        *SERIES,
        "month",
        F.when(F.col("month") > last, "forecast").otherwise("backtest").alias("kind"),
        F.col("actual").cast("decimal(29,4)").alias("actual_amount"),
        "forecast_amount",
    )


def sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Sales per territory group and product category: the next three months, and the last twelve as they would have been forecast."""
    # The fact is reduced to keys and months before it meets the dimensions.
    per_key = read_table(spark, base, INTERNET_SALES).groupBy(
        "SalesTerritoryKey", "ProductKey", F.to_date(F.trunc("OrderDate", "month")).alias("month")
    ).agg(F.sum("SalesAmount").alias("amount"))
    groups = read_table(spark, base, TERRITORIES).select("SalesTerritoryKey", F.col("SalesTerritoryGroup").alias("territory_group"))
    categories = read_table(spark, base, CUBE_PRODUCTS).select("ProductKey", F.col("ProductCategoryName").alias("category"))
    named = per_key.join(broadcast_if_bounded(groups), "SalesTerritoryKey", "left").join(broadcast_if_bounded(categories), "ProductKey", "left")
    totals = named.groupBy(*SERIES, "month").agg(F.sum("amount").cast("decimal(29,4)").alias("amount"))
    ensure_checkpoint_dir(spark)
    return monthly_forecasts(totals.checkpoint())  # a row per series and month, read twice
