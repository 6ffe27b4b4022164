"""Data-quality checks. Each check returns its violating rows (or one row
per violated rule); an empty result is a pass. Checks over the same table
are folded into one aggregate so a table is scanned once, and group-level
checks aggregate before they join, so hot keys are reduced map-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.functions.keys import UNKNOWN_KEY, UNKNOWN_NAME
from lakeloom.functions.parse import is_digits
from lakeloom.functions.text import strip_spaces
from lakeloom.operators.joins import broadcast_if_bounded

# Published column contracts: (name, Spark type, required not-null).
SILVER_CONTRACT = [
    ("order_id", "string", True),
    ("order_date", "date", True),
    ("ship_date", "date", False),
    ("country_raw", "string", False),
    ("region_raw", "string", False),
    ("item_type_raw", "string", False),
    ("sales_channel", "string", False),
    ("branch_raw", "string", False),
    ("category_raw", "string", False),
    ("units_sold", "int", True),
    ("unit_price", "decimal(10,2)", True),
    ("unit_cost", "decimal(10,2)", True),
    ("_source_file", "string", False),
    ("_loaded_at", "timestamp", False),
]

FACT_CONTRACT = [
    ("order_id", "string", True),
    ("order_date", "date", True),
    ("ship_date", "date", False),
    ("country_key", "string", True),
    ("region_key", "string", True),
    ("product_key", "string", True),
    ("channel_key", "string", True),
    ("branch_key", "string", True),
    ("category_key", "string", True),
    ("units_sold", "int", True),
    ("unit_price", "decimal(10,2)", True),
    ("unit_cost", "decimal(10,2)", True),
    ("total_revenue", "decimal(14,2)", False),
    ("total_cost", "decimal(14,2)", False),
    ("_loaded_at", "timestamp", False),
]

DIMENSION_CONTRACTS = {
    "country": [("country_key", "string", True), ("c_id", "string", False), ("country_name", "string", True)],
    "region": [("region_key", "string", True), ("region_id", "string", False), ("region_name", "string", False)],
    "branch": [("branch_key", "string", True), ("b_id", "string", False), ("b_name", "string", False)],
    "product": [("product_key", "string", True), ("item_type", "string", True)],
    "category": [("category_key", "string", True), ("c_id", "string", False), ("c_name", "string", True)],
    "channel": [("channel_key", "string", True), ("sales_channel", "string", True)],
}


class ContractViolation(ValueError):
    """A table does not match its published column contract."""


def schema_differences(schema: StructType, contract: list[tuple[str, str, bool]]) -> list[str]:
    """Human-readable differences between a schema and a contract (names and types)."""
    actual = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    expected = [(n, t) for n, t, _ in contract]
    if actual == expected:
        return []
    diffs = []
    a, e = dict(actual), dict(expected)
    diffs += [f"missing column {n}" for n in e if n not in a]
    diffs += [f"unexpected column {n}" for n in a if n not in e]
    diffs += [f"column {n} is {a[n]}, expected {e[n]}" for n in e if n in a and a[n] != e[n]]
    if not diffs:
        diffs.append("column order differs")
    return diffs


def assert_schema(df: DataFrame, contract: list[tuple[str, str, bool]], table: str) -> None:
    """Raise before publishing when ``df`` differs from its contract."""
    diffs = schema_differences(df.schema, contract)
    if diffs:
        raise ContractViolation(f"{table}: " + "; ".join(diffs))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, null_rows) for ``columns`` from one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = agg.unpivot([], columns, "column_name", "null_rows")
    return rows


def duplicate_values(df: DataFrame, keys: list[str], check_name: str, render: Column | None = None) -> DataFrame:
    """(check_name, key_value, occurrences) for non-NULL keys seen more than once."""
    present = df.where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)) if len(keys) > 1 else df.where(F.col(keys[0]).isNotNull())
    counted = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    text = render if render is not None else F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return counted.select(F.lit(check_name).alias("check_name"), text.alias("key_value"), "occurrences")


def out_of_range(df: DataFrame, column: str, lo, hi, keep: list[str]) -> DataFrame:
    """Rows whose ``column`` lies outside [lo, hi]; NULL passes."""
    return df.where(~F.col(column).between(lo, hi)).select(*keep)


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is false (NULL passes, as SQL CHECK)."""
    chain = None
    for name, predicate in rules:
        broken = F.coalesce(~predicate, F.lit(False))
        chain = F.when(broken, F.lit(name)) if chain is None else chain.when(broken, F.lit(name))
    return chain.otherwise(F.lit(None).cast("string"))


def silver_row_rules() -> list[tuple[str, Column]]:
    """Row constraints of silver: units above zero, price and cost not negative."""
    return [
        ("units_sold > 0", F.col("units_sold") > 0),
        ("unit_price >= 0", F.col("unit_price") >= 0),
        ("unit_cost >= 0", F.col("unit_cost") >= 0),
    ]


def predicate_violations(df: DataFrame, rules: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """Rows breaking any rule, with ``rule`` = the first one broken."""
    return df.select(*keep, first_broken_rule(rules).alias("rule")).where(F.col("rule").isNotNull())


def accepted_value_violations(df: DataFrame, table: str, column: str, accepted: list[str]) -> DataFrame:
    """(table_name, column_name, value, row_count) per distinct value outside ``accepted``.
    Comparison is exact; NULL passes."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count"
    )


FACT_KEY_COLUMNS = [
    ("country", "country_key"),
    ("region", "region_key"),
    ("product", "product_key"),
    ("channel", "channel_key"),
    ("branch", "branch_key"),
    ("category", "category_key"),
]


def fact_keys_long(fact: DataFrame) -> DataFrame:
    """(dimension, key_value) per fact row and key, via one unpivot."""
    wide = fact.select(*[F.col(k).alias(d) for d, k in FACT_KEY_COLUMNS])
    return wide.unpivot([], [d for d, _ in FACT_KEY_COLUMNS], "dimension", "key_value")


def orphan_keys(fact: DataFrame, members: DataFrame) -> DataFrame:
    """(dimension, key_value, fact_rows) for fact keys absent from their dimension.
    Keys are counted first, so only distinct keys meet the dimension."""
    counted = fact_keys_long(fact).groupBy("dimension", "key_value").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    known = members.select("dimension", F.col("member_key").alias("key_value"))
    return counted.where(F.col("key_value") != F.lit(UNKNOWN_KEY)).join(
        broadcast_if_bounded(known), ["dimension", "key_value"], "left_anti"
    )


def ship_before_order(fact: DataFrame) -> DataFrame:
    """Fact rows shipped strictly before they were ordered."""
    return fact.where(F.col("ship_date") < F.col("order_date")).select(
        "order_id", "order_date", "ship_date", F.datediff("order_date", "ship_date").alias("days_early")
    )


def _mismatch(df: DataFrame, check: str, key: Column, stored: Column, computed: Column, tolerance: str) -> DataFrame:
    rows = df.select(
        F.lit(check).alias("check_name"),
        key.alias("row_key"),
        stored.alias("_stored"),
        computed.alias("_computed"),
    )
    bad = rows.where(F.abs(F.col("_stored") - F.col("_computed")) >= F.lit(tolerance).cast("decimal(10,4)"))
    return bad.select(
        "check_name",
        "row_key",
        F.col("_stored").try_cast("decimal(19,4)").alias("stored"),
        F.col("_computed").try_cast("decimal(19,4)").alias("computed"),
    )


def fact_amount_mismatches(fact: DataFrame, tolerance: str = "0.01") -> DataFrame:
    units = F.col("units_sold").cast("decimal(10,0)")
    return _mismatch(fact, "revenue", F.col("order_id"), F.col("total_revenue"), units * F.col("unit_price"), tolerance).unionByName(
        _mismatch(fact, "cost", F.col("order_id"), F.col("total_cost"), units * F.col("unit_cost"), tolerance)
    )


def cube_amount_mismatches(sales: DataFrame, tolerance: str = "0.01") -> DataFrame:
    key = F.concat(F.col("SalesOrderNumber"), F.lit("|"), F.col("SalesOrderLineNumber").cast("string"))
    qty = F.col("OrderQuantity").cast("decimal(5,0)")
    return _mismatch(sales, "extended_amount", key, F.col("ExtendedAmount"), qty * F.col("UnitPrice"), tolerance).unionByName(
        _mismatch(sales, "total_product_cost", key, F.col("TotalProductCost"), qty * F.col("ProductStandardCost"), tolerance)
    )


# Names of the seven lines of the silver quality report, in order.
REPORT_HAS_ROWS = "Test: silver_sales_records has records"
REPORT_ID_NOT_NULL = "Test: all order_ids are NOT NULL"
REPORT_DATE_NOT_NULL = "Test: all order_dates are NOT NULL"
REPORT_UNITS_POSITIVE = "Test: all units_sold are > 0"
REPORT_COUNTRY_TRIMMED = "Test: no leading/trailing whitespace in country_raw"
REPORT_UNITS_INTEGER = "Test: units_sold is of INTEGER type"
REPORT_REJECTS_EXIST = "Test: rejection_log contains rejected records"


def _report_lines(agg: DataFrame, lines: list[tuple[str, str, bool]]) -> DataFrame:
    """Turn a one-row aggregate into report lines; ``want_rows`` lines pass when
    their count is positive, the others when it is zero."""
    packed = F.array(
        *[
            F.struct(
                F.lit(name).alias("test_name"),
                F.when((F.col(c) > 0) if want_rows else (F.col(c) == 0), F.lit("PASS"))
                .otherwise(F.lit("FAIL"))
                .alias("result"),
                F.col(c).cast("bigint").alias("record_count"),
            )
            for name, c, want_rows in lines
        ]
    )
    return agg.select(F.inline(packed))


def silver_quality_report(silver: DataFrame, rejects: DataFrame) -> DataFrame:
    """Seven report lines (test_name, result, record_count): one aggregate per table."""
    s = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_ids"),
        F.count_if(F.col("order_date").isNull()).alias("null_dates"),
        F.count_if(F.col("units_sold") <= 0).alias("units_not_positive"),
        F.count_if(F.col("country_raw") != strip_spaces(F.col("country_raw"))).alias("untrimmed"),
        F.count_if(~is_digits(F.col("units_sold").cast("string"))).alias("not_integer"),
    )
    r = rejects.agg(F.count(F.lit(1)).alias("rejects"))
    silver_lines = [
        (REPORT_HAS_ROWS, "rows", True),
        (REPORT_ID_NOT_NULL, "null_ids", False),
        (REPORT_DATE_NOT_NULL, "null_dates", False),
        (REPORT_UNITS_POSITIVE, "units_not_positive", False),
        (REPORT_COUNTRY_TRIMMED, "untrimmed", False),
        (REPORT_UNITS_INTEGER, "not_integer", False),
    ]
    return _report_lines(s, silver_lines).unionByName(_report_lines(r, [(REPORT_REJECTS_EXIST, "rejects", True)]))


def dimension_problems(df: DataFrame, name: str, key: str, attribute: str) -> DataFrame:
    """(dimension, problem, count) for NULL keys, duplicate keys and keys whose
    non-NULL attribute takes more than one value; one row per problem found.
    Rows are first reduced to one row per key (NULL keys form one group)."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.col(attribute)).alias("_attrs")
    )
    present = F.col(key).isNotNull()
    summary = per_key.agg(
        F.coalesce(F.sum(F.when(~present, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_key"),
        F.count_if(present & (F.col("_rows") > 1)).cast("bigint").alias("duplicate_key"),
        F.count_if(present & (F.col("_attrs") > 1)).cast("bigint").alias("conflicting_attribute"),
    )
    long = summary.unpivot([], ["null_key", "duplicate_key", "conflicting_attribute"], "problem", "count")
    return long.where(F.col("count") > 0).select(F.lit(name).alias("dimension"), "problem", F.col("count").cast("bigint"))


def assert_dimension_keys(members: DataFrame) -> None:
    """Stop publishing dimensions with NULL or duplicate keys or without exactly one Unknown row."""
    stats = members.groupBy("dimension").agg(
        F.count_if(F.col("member_key").isNull()).alias("null_keys"),
        (F.count(F.lit(1)) - F.count_distinct("member_key") - F.count_if(F.col("member_key").isNull())).alias("dupes"),
        F.count_if(F.col("member_key") == F.lit(UNKNOWN_KEY)).alias("unknown_rows"),
    )
    bad = stats.where("null_keys > 0 OR dupes > 0 OR unknown_rows <> 1").collect()
    if bad:
        raise ContractViolation("dimension key check failed: " + ", ".join(r["dimension"] for r in bad))


def lookup_misses(fact: DataFrame) -> DataFrame:
    """(dimension, misses, fact_rows, miss_rate): facts that fell back to Unknown."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(k) == F.lit(UNKNOWN_KEY)).alias(d) for d, k in FACT_KEY_COLUMNS],
    )
    long = agg.unpivot(["_rows"], [d for d, _ in FACT_KEY_COLUMNS], "dimension", "misses")
    return long.select(
        "dimension",
        F.col("misses").cast("bigint").alias("misses"),
        F.col("_rows").cast("bigint").alias("fact_rows"),
        F.try_divide(F.col("misses").cast("double"), F.col("_rows").cast("double")).alias("miss_rate"),
    )


def plain_name(name: Column) -> Column:
    """A name without any Unicode white space, in lower case."""
    return F.lower(F.regexp_replace(name, r"\p{IsWhite_Space}+", ""))


def name_suggestions(missed: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``suggested_name`` and ``edits``, the member nearest to each missed name, to (dimension, raw_name, ...).

    Names are compared by edit distance without white space and case; of equally near members
    the first by name is taken. An empty name gets no suggestion. ``missed`` holds each name once.
    """
    known = members.where(F.col("member_id") != UNKNOWN_KEY).select("dimension", "member_name").distinct()
    edits = F.levenshtein(plain_name(F.col("raw_name")), plain_name(F.col("member_name")))
    named = missed.select("dimension", "raw_name").where(plain_name(F.col("raw_name")) != "")
    nearest = (
        named.join(broadcast_if_bounded(known), "dimension")
        .groupBy("dimension", "raw_name")
        .agg(F.min(F.struct(edits.alias("edits"), F.col("member_name").alias("suggested_name"))).alias("nearest"))
        .select("dimension", "raw_name", "nearest.suggested_name", "nearest.edits")
    )
    same = F.col("m.raw_name").eqNullSafe(F.col("n.raw_name")) & (F.col("m.dimension") == F.col("n.dimension"))
    return missed.alias("m").join(nearest.alias("n"), same, "left").select("m.*", "n.suggested_name", "n.edits")


def contract_nulls(df: DataFrame, table: str, contract: list[tuple[str, str, bool]]) -> DataFrame:
    """(table_name, column_name, null_rows) for required columns holding NULLs."""
    required = [n for n, _, req in contract if req]
    return null_counts(df, required).where(F.col("null_rows") > 0).select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def reference_list_audit(list_lines: DataFrame, expected_headers: dict[str, str]) -> DataFrame:
    """One row per list file: exact header, data rows present, Unknown row present."""
    from lakeloom.functions.text import split_first_comma

    ident, name = split_first_comma(F.col("line"))
    expected = F.create_map(*[x for k, v in expected_headers.items() for x in (F.lit(k), F.lit(v))])
    lines = list_lines.select("list_file", "line_no", "line", ident.alias("_id"), name.alias("_name"))
    data = F.col("line_no") > 1
    per_file = lines.groupBy("list_file").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line") == expected[F.col("list_file")])).alias("_hdr"),
        F.count_if(data).alias("_data"),
        F.max(F.when(data, (F.col("_id") == F.lit(UNKNOWN_KEY)) | (F.col("_name") == F.lit(UNKNOWN_NAME)))).alias("_unk"),
        F.count_if(data & ~F.coalesce(F.col("_name") == F.lit(UNKNOWN_NAME), F.lit(False))).alias("member_rows"),
    )
    header_ok = F.coalesce(F.col("_hdr"), F.lit(False))
    has_unknown = F.coalesce(F.col("_unk"), F.lit(False))
    return per_file.select(
        "list_file",
        header_ok.alias("header_ok"),
        has_unknown.alias("has_unknown"),
        F.col("member_rows").cast("bigint").alias("member_rows"),
        (header_ok & (F.col("_data") > 0) & has_unknown).alias("ok"),
        F.when(~header_ok, F.lit("Headers mismatch"))
        .when(F.col("_data") == 0, F.lit("File is empty"))
        .when(~has_unknown, F.lit("Missing Unknown sentinel row"))
        .otherwise(F.format_string("OK - %d data rows + 1 Unknown sentinel row", F.col("member_rows")))
        .alias("message"),
    )
