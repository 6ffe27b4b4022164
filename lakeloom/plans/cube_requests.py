"""Any mix of cube measures, attributes and filters, and questions about buyers.

A request names columns; the dimensions it needs follow from them. The fact is
summed to the keys of those dimensions before it meets them, so a dimension as
large as customers joins one row per key instead of one per sales line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.joins import broadcast_if_bounded
from lakeloom.sources.tables import (
    CUBE_CUSTOMERS,
    CUBE_PRODUCTS,
    CURRENCIES,
    INTERNET_SALES,
    PROMOTIONS,
    TERRITORIES,
    read_table,
)

VALUE = "decimal(29,4)"
ROW_COUNT = "Lines"
ORDER_YEAR = "OrderYear"

# Key of the sales fact that each dimension table resolves.
DIMENSION_KEYS = {
    CUBE_CUSTOMERS: "CustomerKey",
    CUBE_PRODUCTS: "ProductKey",
    TERRITORIES: "SalesTerritoryKey",
    PROMOTIONS: "PromotionKey",
    CURRENCIES: "CurrencyKey",
}

# Requests that the standing report answers: measures, attributes, filters.
STANDING_REQUESTS = [
    (["TaxAmt", "Freight"], ["Gender", "CurrencyName"], {}),
    (
        ["SalesAmount", ROW_COUNT],
        ["EnglishPromotionName", "ProductCategoryName"],
        {"SalesTerritoryGroup": ["North Realm", "Old Continent"]},
    ),
    (["OrderQuantity", "SalesAmount"], [ORDER_YEAR, "Color"], {"Gender": ["F"]}),
]


def query_cube(
    spark: SparkSession,
    base: str,
    measures: list[str],
    attributes: list[str],
    filters: dict[str, list] | None = None,
) -> DataFrame:
    """``measures`` summed by ``attributes``, over the sales that pass all ``filters``.

    Measures are numeric columns of the fact, or ``Lines`` for the number of rows.
    Attributes and filters are columns of any dimension, written ``table.Column``
    where several have the name, or ``OrderYear``. Filters map an attribute to its
    accepted members. A sale without a row in a dimension has NULL members there;
    NULL is a member of its own and passes no filter.
    """
    filters = filters or {}
    sales = read_table(spark, base, INTERNET_SALES)
    tables = {name: read_table(spark, base, name) for name in DIMENSION_KEYS}
    wanted: dict[str, dict[str, str]] = {}
    for name in dict.fromkeys([*attributes, *filters]):
        if name == ORDER_YEAR:
            continue
        table, _, column = name.rpartition(".")
        owners = [t for t, df in tables.items() if column in df.columns and column not in DIMENSION_KEYS.values()]
        owners = [table] if table in owners else owners
        if len(owners) != 1:
            raise ValueError(f"{name} is a column of {owners or 'no dimension'}; name one as table.Column")
        wanted.setdefault(owners[0], {})[name] = column
    for name in measures:
        if name != ROW_COUNT and name not in sales.columns:
            raise ValueError(f"{name} is no measure of the sales fact")

    keys = [DIMENSION_KEYS[t] for t in wanted]
    year = F.year("OrderDate").cast("string").alias(ORDER_YEAR)
    by_year = [year] if ORDER_YEAR in [*attributes, *filters] else []
    sums = [(F.count("*") if m == ROW_COUNT else F.sum(m)).cast(VALUE).alias(m) for m in measures]
    rows = sales.groupBy(*keys, *by_year).agg(*sums)
    for table, columns in wanted.items():
        side = tables[table].select(DIMENSION_KEYS[table], *[F.col(c).alias(n) for n, c in columns.items()])
        rows = rows.join(broadcast_if_bounded(side), DIMENSION_KEYS[table], "left")
    rows = reduce(lambda df, f: df.where(F.col(f"`{f[0]}`").isin(f[1])), filters.items(), rows)
    return rows.groupBy(*[F.col(f"`{a}`") for a in attributes]).agg(*[F.sum(m).cast(VALUE).alias(m) for m in measures])


def cube_query(spark: SparkSession, base: str, requests: list[tuple] | None = None) -> DataFrame:
    """Each request's cells as rows: request, its two members, measure and value."""
    answers = []
    for number, (measures, attributes, filters) in enumerate(requests or STANDING_REQUESTS, 1):
        cells = query_cube(spark, base, measures, attributes, filters)
        members = [F.col(f"`{a}`").cast("string").alias(f"member_{i}") for i, a in enumerate(attributes, 1)]
        named = cells.select(F.lit(number).alias("request"), *members, *measures)
        answers.append(named.unpivot(["request", "member_1", "member_2"], measures, "measure", "value"))
    return reduce(DataFrame.unionByName, answers)


def sales_by_promotion(spark: SparkSession, base: str) -> DataFrame:
    """Sales, discounts and lines per promotion and calendar year; an unknown promotion has no name."""
    cells = (
        read_table(spark, base, INTERNET_SALES)
        .groupBy(F.col("PromotionKey").alias("promotion_key"), F.year("OrderDate").alias("calendar_year"))
        .agg(
            F.sum("SalesAmount").cast(VALUE).alias("sales_amount"),
            F.sum("DiscountAmount").alias("discount_amount"),
            F.count("*").alias("order_lines"),
        )
    )
    names = read_table(spark, base, PROMOTIONS).select(
        F.col("PromotionKey").alias("promotion_key"), F.col("EnglishPromotionName").alias("promotion_name")
    )
    return cells.join(broadcast_if_bounded(names), "promotion_key", "left").select(
        "promotion_key", "promotion_name", "calendar_year", "sales_amount", "discount_amount", "order_lines"
    )


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs that share an order, and how much more often than chance.

    Lift is the pair's share of orders over the product of the two shares. An
    order's pairs stay few: it has one row per product, and orders are short.
    """
    held = read_table(spark, base, INTERNET_SALES).select("SalesOrderNumber", F.col("ProductKey").alias("key")).distinct()
    orders = held.groupBy("key").agg(F.count("*").alias("orders"))
    every = held.agg(F.count_distinct("SalesOrderNumber")).first()[0]
    baskets = held.groupBy("SalesOrderNumber").agg(F.sort_array(F.collect_list("key")).alias("keys")).where(F.size("keys") > 1)
    later = F.transform("keys", lambda a, i: F.transform(F.slice("keys", i + 2, F.size("keys")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = baskets.select(F.inline(F.flatten(later))).groupBy("a", "b").agg(F.count("*").alias("orders_both"))
    names = read_table(spark, base, CUBE_PRODUCTS).select(F.col("ProductKey").alias("key"), F.col("EnglishProductName").alias("name"))
    known = broadcast_if_bounded(orders.join(names, "key", "left"))
    first = known.select(F.col("key").alias("a"), F.col("name").alias("product_a"), F.col("orders").alias("orders_a"))
    second = known.select(F.col("key").alias("b"), F.col("name").alias("product_b"), F.col("orders").alias("orders_b"))
    lift = F.col("orders_both") * F.lit(every) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(first, "a").join(second, "b").select(
        F.col("a").alias("product_key_a"),
        F.col("b").alias("product_key_b"),
        "product_a",
        "product_b",
        "orders_a",
        "orders_b",
        "orders_both",
        lift.alias("lift"),
    )


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per first-purchase month, the customers who buy again each later month, and what they spend."""
    monthly = (
        read_table(spark, base, INTERNET_SALES)
        .groupBy("CustomerKey", F.trunc("OrderDate", "month").alias("month"))
        .agg(F.sum("SalesAmount").cast(VALUE).alias("amount"))
    )
    cohorts = monthly.groupBy("CustomerKey").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        monthly.join(cohorts, "CustomerKey")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("amount").cast(VALUE).alias("sales_amount"))
    )
    return active.join(broadcast_if_bounded(sizes), "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", "sales_amount"
    )
