"""Plan shape: no Python UDFs, no cartesian products, partial aggregation
before shuffles, and pushed-down scans."""

import pytest

from lakeloom.plans import checks, cube, sales


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [sales.monthly_revenue_by_country, cube.sales_cube, cube.first_names_over_threshold,
     cube.customer_emails_in_country, checks.orphan_fact_keys, checks.silver_quality_report],
)
def test_no_python_or_cartesian(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_dedup_aggregates_partially_before_the_shuffle(spark, sf0001):
    df = sales.silver(spark, sf0001)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max_by" in text


def test_scan_prunes_columns(spark, sf0001):
    import re

    text = plan_text(cube.quarter_month_sales(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == ["OrderDate", "SalesAmount"]


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from tests.compare import spark_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(sales.monthly_revenue_by_country(spark, sf0001))
        silver_one = spark_rows(sales.silver(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = spark_rows(sales.monthly_revenue_by_country(spark, sf0001))
        silver_seven = spark_rows(sales.silver(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven and silver_one == silver_seven
