"""Sales-cube questions over internet sales and its dimensions.

Each job joins only the dimensions its question names. Small dimensions
are broadcast after a row-count check; the fact is pre-aggregated to the
join key before it meets a dimension that may be large (customers), so the
shuffle carries one row per key instead of one per sales line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.calendar import date_dimension, month_name
from lakeloom.operators.joins import broadcast_if_bounded
from lakeloom.operators.olap import (
    calculated_ratio,
    members_with_empty,
    non_empty,
    order_members,
    rollup_members,
    top_count,
)
from lakeloom.sources.tables import (
    CUBE_CUSTOMERS,
    CUBE_PRODUCTS,
    INTERNET_SALES,
    SALES_REASONS,
    TERRITORIES,
    read_table,
)

MONEY_SUM = "decimal(29,4)"
LINE_KEY = ["SalesOrderNumber", "SalesOrderLineNumber"]


def _sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, INTERNET_SALES)


def _year(col: str = "OrderDate") -> F.Column:
    return F.year(F.col(col)).cast("int")


def cube_measure_totals(spark: SparkSession, base: str) -> DataFrame:
    """Eleven additive measures per territory group and product category."""
    sales = _sales(spark, base)
    terr = broadcast_if_bounded(read_table(spark, base, TERRITORIES).select("SalesTerritoryKey", "SalesTerritoryGroup"))
    prod = broadcast_if_bounded(read_table(spark, base, CUBE_PRODUCTS).select("ProductKey", "ProductCategoryName"))
    rows = sales.join(terr, "SalesTerritoryKey", "left").join(prod, "ProductKey", "left")
    return rows.groupBy(
        F.col("SalesTerritoryGroup").alias("territory_group"),
        F.col("ProductCategoryName").alias("product_category"),
    ).agg(
        F.sum(F.col("RevisionNumber").cast("bigint")).alias("revision_number"),
        F.sum(F.col("OrderQuantity").cast("bigint")).alias("order_quantity"),
        F.sum("UnitPrice").alias("unit_price"),
        F.sum("ExtendedAmount").alias("extended_amount"),
        F.sum("UnitPriceDiscountPct").alias("discount_pct"),
        F.sum("DiscountAmount").alias("discount_amount"),
        F.sum("ProductStandardCost").alias("standard_cost"),
        F.sum("TotalProductCost").alias("total_product_cost"),
        F.sum("SalesAmount").alias("sales_amount"),
        F.sum("TaxAmt").alias("tax_amt"),
        F.sum("Freight").alias("freight"),
    )


def measure_group_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of both measure groups per order year, each at its own grain."""
    sales = _sales(spark, base)
    sales_counts = sales.groupBy(_year().alias("calendar_year")).agg(
        F.count(F.lit(1)).alias("internet_sales_count")
    )
    lines = sales.select(*LINE_KEY, _year().alias("calendar_year"))
    reasons = read_table(spark, base, SALES_REASONS).select(*LINE_KEY)
    reason_counts = reasons.join(lines, LINE_KEY, "inner").groupBy("calendar_year").agg(
        F.count(F.lit(1)).alias("sales_reason_count")
    )
    return sales_counts.join(reason_counts, "calendar_year", "full_outer").select(
        "calendar_year", "internet_sales_count", "sales_reason_count"
    )


def sales_cube(spark: SparkSession, base: str) -> DataFrame:
    """Sales and line count over the full cube of year, territory group and category."""
    sales = _sales(spark, base)
    terr = broadcast_if_bounded(read_table(spark, base, TERRITORIES).select("SalesTerritoryKey", "SalesTerritoryGroup"))
    prod = broadcast_if_bounded(read_table(spark, base, CUBE_PRODUCTS).select("ProductKey", "ProductCategoryName"))
    rows = sales.join(terr, "SalesTerritoryKey", "left").join(prod, "ProductKey", "left").select(
        _year().alias("calendar_year"),
        F.col("SalesTerritoryGroup").alias("territory_group"),
        F.col("ProductCategoryName").alias("product_category"),
        "SalesAmount",
    )
    return rows.cube("calendar_year", "territory_group", "product_category").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("SalesAmount").alias("sales_amount"),
        F.count(F.lit(1)).alias("order_lines"),
    ).select("calendar_year", "territory_group", "product_category", "grouping_id", "sales_amount", "order_lines")


def attribute_members(spark: SparkSession, base: str, attribute: str = "Gender", include_all: bool = True) -> DataFrame:
    """Distinct members of a customer attribute with customer counts, plus All."""
    customers = read_table(spark, base, CUBE_CUSTOMERS).select(attribute)
    out = rollup_members(customers, attribute, counts={"customers": F.count(F.lit(1))}, include_all=include_all)
    return out.select(F.col(attribute).alias("member"), "is_all", "customers")


def _yearly(spark: SparkSession, base: str, measures: list) -> DataFrame:
    years = date_dimension(spark).select(F.col("CalendarYear").alias("calendar_year")).distinct()
    cells = _sales(spark, base).groupBy(_year().alias("calendar_year")).agg(*measures)
    return members_with_empty(years, cells, "calendar_year")


def yearly_sales_all_years(spark: SparkSession, base: str) -> DataFrame:
    """Sales for every calendar year of the date dimension; NULL for empty years."""
    return _yearly(spark, base, [F.sum("SalesAmount").alias("sales_amount")]).select(
        "calendar_year", "sales_amount"
    )


def yearly_sales_non_empty(spark: SparkSession, base: str) -> DataFrame:
    """Sales and quantity per calendar year, years with no measures dropped."""
    cells = _yearly(
        spark,
        base,
        [F.sum("SalesAmount").alias("sales_amount"), F.sum(F.col("OrderQuantity").cast("bigint")).alias("order_quantity")],
    )
    return non_empty(cells, ["sales_amount", "order_quantity"]).select("calendar_year", "sales_amount", "order_quantity")


def first_names_over_threshold(spark: SparkSession, base: str, threshold: int = 130000) -> DataFrame:
    """First-name members (and All) whose total sales exceed ``threshold``."""
    per_customer = _sales(spark, base).groupBy("CustomerKey").agg(F.sum("SalesAmount").alias("_sales"))
    customers = read_table(spark, base, CUBE_CUSTOMERS).select("CustomerKey", "FirstName")
    rows = per_customer.join(customers, "CustomerKey", "left")
    members = rollup_members(rows, "FirstName", sums={"sales_amount": F.sum("_sales").cast(MONEY_SUM)})
    return members.where(F.col("sales_amount") > threshold).select(
        F.col("FirstName").alias("first_name"), "is_all", "sales_amount"
    )


def year_product_cells(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty (year, product) cells plus each year's All-products row."""
    rows = _sales(spark, base).select(_year().alias("calendar_year"), "ProductKey", "SalesAmount")
    cells = rows.groupingSets(
        [["calendar_year", "ProductKey"], ["calendar_year"]], "calendar_year", "ProductKey"
    ).agg(F.sum("SalesAmount").alias("sales_amount"), F.grouping("ProductKey").alias("_g"))
    names = broadcast_if_bounded(read_table(spark, base, CUBE_PRODUCTS).select("ProductKey", "EnglishProductName"))
    return cells.join(names, "ProductKey", "left").select(
        "calendar_year",
        F.col("ProductKey").alias("product_key"),
        F.when(F.col("_g") == 1, F.lit(None)).otherwise(F.col("EnglishProductName")).alias("product_name"),
        (F.col("_g") == 1).alias("is_all_products"),
        "sales_amount",
    )


def profit_margin_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Profit margin per year from summed sales and cost (not averaged per row)."""
    cells = _sales(spark, base).groupBy(_year().alias("calendar_year")).agg(
        F.sum("SalesAmount").alias("sales_amount"), F.sum("TotalProductCost").alias("total_product_cost")
    )
    return cells.withColumn(
        "profit_margin",
        calculated_ratio(F.col("sales_amount") - F.col("total_product_cost"), F.col("sales_amount")),
    )


def customer_emails_in_country(spark: SparkSession, base: str, country: str = "Norvania") -> DataFrame:
    """E-mail members of customers with sales in ``country``, with unsliced sales."""
    sales = _sales(spark, base).select("CustomerKey", "SalesTerritoryKey", "SalesAmount")
    terr = read_table(spark, base, TERRITORIES).where(F.col("SalesTerritoryCountry") == country)
    in_country = sales.join(broadcast_if_bounded(terr.select("SalesTerritoryKey")), "SalesTerritoryKey", "left_semi")
    qualifying = in_country.select("CustomerKey").distinct()
    customers = read_table(spark, base, CUBE_CUSTOMERS).select("CustomerKey", "EmailAddress")
    emails = customers.join(qualifying, "CustomerKey", "left_semi").select("EmailAddress").distinct()
    per_customer = sales.groupBy("CustomerKey").agg(F.sum("SalesAmount").alias("_sales"))
    per_email = customers.join(per_customer, "CustomerKey", "left").groupBy("EmailAddress").agg(
        F.sum("_sales").cast(MONEY_SUM).alias("sales_amount")
    )
    joined = emails.join(per_email, emails["EmailAddress"].eqNullSafe(per_email["EmailAddress"]), "left")
    return joined.select(emails["EmailAddress"].alias("email_address"), "sales_amount")


def quarter_month_sales(spark: SparkSession, base: str, quarter: int = 1) -> DataFrame:
    """Children of a calendar quarter (its months), summed across all years."""
    rows = _sales(spark, base).where(F.quarter("OrderDate") == quarter)
    cells = rows.groupBy(F.month("OrderDate").cast("int").alias("month_number")).agg(
        F.sum("SalesAmount").alias("sales_amount")
    )
    return cells.select("month_number", month_name(F.col("month_number")).alias("month_name"), "sales_amount")


def _product_members(spark: SparkSession, base: str, all_products: bool) -> DataFrame:
    sales = _sales(spark, base).select("ProductKey", "SalesAmount")
    members = rollup_members(sales, "ProductKey", sums={"sales_amount": F.sum("SalesAmount")})
    names = read_table(spark, base, CUBE_PRODUCTS).select("ProductKey", "EnglishProductName")
    if all_products:
        products = names.select("ProductKey", "EnglishProductName", F.lit(False).alias("is_all"))
        totals = members.where("is_all").select(
            F.lit(None).cast("bigint").alias("ProductKey"),
            F.lit(None).cast("string").alias("EnglishProductName"),
            "is_all",
            "sales_amount",
        )
        sold = members.where(~F.col("is_all")).select("ProductKey", "sales_amount")
        return products.join(sold, "ProductKey", "left").unionByName(totals)
    return members.join(broadcast_if_bounded(names), "ProductKey", "left")


def top_product_members(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    """The ``n`` product members with the highest sales; All takes one place."""
    members = _product_members(spark, base, all_products=False)
    order = [F.col("sales_amount").desc(), F.col("EnglishProductName").asc(), F.col("ProductKey").asc()]
    ranked = top_count(members, n, order, "rank")
    return ranked.select(
        "rank",
        F.col("ProductKey").alias("product_key"),
        F.col("EnglishProductName").alias("product_name"),
        "is_all",
        "sales_amount",
    )


def products_by_sales_order(spark: SparkSession, base: str) -> DataFrame:
    """All product members by sales descending: All first, unsold products last."""
    members = _product_members(spark, base, all_products=True)
    order = [
        F.col("is_all").desc(),
        F.col("sales_amount").desc_nulls_last(),
        F.col("EnglishProductName").asc(),
        F.col("ProductKey").asc(),
    ]
    ranked = order_members(members, order, "pos")
    return ranked.select(
        "pos",
        F.col("ProductKey").alias("product_key"),
        F.col("EnglishProductName").alias("product_name"),
        "is_all",
        "sales_amount",
    )


def date_role_sales(spark: SparkSession, base: str, fiscal_start_month: int = 7) -> DataFrame:
    """Sales by fiscal year in the order, ship and due date roles at once.

    The fact is first reduced to one row per distinct (order, ship, due) key
    triple; the date dimension is then joined once per role.
    """
    triples = _sales(spark, base).groupBy("OrderDateKey", "ShipDateKey", "DueDateKey").agg(
        F.sum("SalesAmount").alias("_sales"), F.count(F.lit(1)).alias("_lines")
    )
    dates = broadcast_if_bounded(
        date_dimension(spark, fiscal_start_month=fiscal_start_month).select("DateKey", "FiscalYear")
    )
    out = triples
    for role in ("Order", "Ship", "Due"):
        side = dates.select(
            F.col("DateKey").alias(f"{role}DateKey"), F.col("FiscalYear").alias(f"{role.lower()}_fiscal_year")
        )
        out = out.join(side, f"{role}DateKey", "left")
    return out.groupBy("order_fiscal_year", "ship_fiscal_year", "due_fiscal_year").agg(
        F.sum("_sales").cast(MONEY_SUM).alias("sales_amount"), F.sum("_lines").cast("bigint").alias("order_lines")
    )


def order_line_attributes(spark: SparkSession, base: str) -> DataFrame:
    """The fact as its own dimension: one row per sales order with line attributes."""
    return _sales(spark, base).groupBy(F.col("SalesOrderNumber").alias("sales_order_number")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum(F.col("OrderQuantity").cast("bigint")).alias("order_quantity"),
        F.sum("SalesAmount").alias("sales_amount"),
        F.max("CustomerKey").alias("customer_key"),
        F.to_date(F.max("OrderDate")).alias("order_date"),
        F.count_distinct("CarrierTrackingNumber").alias("carrier_tracking_numbers"),
        F.max("SalesOrderLineNumber").cast("int").alias("max_line_number"),
    )


def sales_reason_by_territory(spark: SparkSession, base: str) -> DataFrame:
    """Reason rows per reason and territory country, reached through the sales lines."""
    reasons = read_table(spark, base, SALES_REASONS).select(*LINE_KEY, "SalesReasonKey")
    lines = _sales(spark, base).select(*LINE_KEY, "SalesTerritoryKey")
    terr = broadcast_if_bounded(read_table(spark, base, TERRITORIES).select("SalesTerritoryKey", "SalesTerritoryCountry"))
    rows = reasons.join(lines, LINE_KEY, "inner").join(terr, "SalesTerritoryKey", "left")
    return rows.groupBy(
        F.col("SalesReasonKey").alias("sales_reason_key"), F.col("SalesTerritoryCountry").alias("territory_country")
    ).agg(
        F.count(F.lit(1)).alias("reason_rows"),
        F.count_distinct("SalesOrderNumber", "SalesOrderLineNumber").alias("order_lines"),
    )


def sales_star_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each sales line with product, customer and territory attributes."""
    sales = _sales(spark, base).select(
        *LINE_KEY, "ProductKey", "CustomerKey", "SalesTerritoryKey", "OrderDate", "SalesAmount"
    )
    prod = broadcast_if_bounded(read_table(spark, base, CUBE_PRODUCTS).select("ProductKey", "EnglishProductName", "ProductCategoryName"))
    cust = broadcast_if_bounded(read_table(spark, base, CUBE_CUSTOMERS).select("CustomerKey", "FirstName", "LastName", "EmailAddress"))
    terr = broadcast_if_bounded(read_table(spark, base, TERRITORIES).select("SalesTerritoryKey", "SalesTerritoryCountry", "SalesTerritoryGroup"))
    rows = sales.join(prod, "ProductKey", "left").join(cust, "CustomerKey", "left").join(terr, "SalesTerritoryKey", "left")
    return rows.select(
        F.col("SalesOrderNumber").alias("sales_order_number"),
        F.col("SalesOrderLineNumber").alias("sales_order_line_number"),
        F.col("EnglishProductName").alias("product_name"),
        F.col("ProductCategoryName").alias("product_category"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("EmailAddress").alias("email_address"),
        F.col("SalesTerritoryCountry").alias("territory_country"),
        F.col("SalesTerritoryGroup").alias("territory_group"),
        F.to_date("OrderDate").alias("order_date"),
        F.col("SalesAmount").alias("sales_amount"),
    )
