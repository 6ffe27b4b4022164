"""Jobs run again into the same place, and days on which nothing is new."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.parse import parse_decimal, parse_int
from lakeloom.plans import checks, cube_requests, daily, ingest, sales
from lakeloom.plans.legacy import legacy_history_migration, legacy_union_load

FUTURE = datetime(2030, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("text", ["5\r", "5\n", "1.5\r", "1.5\n"])
def test_a_line_break_is_no_part_of_a_number(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(parse_int(F.col("t")), parse_decimal(F.col("t"))).first()
    assert tuple(row) == (None, None)


@pytest.mark.parametrize(
    "job",
    [ sales.silver_strict_validation,
     ingest.bronze_line_load, legacy_union_load, checks.gated_gold_publish],
)
def test_second_run_returns_the_same_number_of_rows(spark, odd, tmp_path, job):
    first = job(spark, odd, out=str(tmp_path)).count()
    assert job(spark, odd, out=str(tmp_path)).count() == first > 0


def test_ingest_without_new_files_gives_a_zero_row(spark, odd, tmp_path):
    row = ingest.ingest_summary(spark, odd, logical_ts=FUTURE, out=str(tmp_path)).collect()
    assert [tuple(r) for r in row] == [(0, 0, [])]


def test_failed_files_raise_with_their_number(spark):
    audit = spark.createDataFrame([("a", "failed"), ("b", "success"), ("c", "failed")], "source_filename string, status string")
    with pytest.raises(ingest.IngestFailed, match="2 files failed to land; audit"):
        ingest.raise_if_failed(audit, "audit")


def test_daily_run_goes_on_without_new_files(spark, odd, tmp_path):
    log = {r["task_id"]: r["status"] for r in daily.daily_batch_run(spark, odd, logical_ts=FUTURE, out=str(tmp_path)).collect()}
    assert log["bronze_ingest"] == log["silver_build"] == "success"


def test_gate_opens_again_after_a_repair(spark, odd, tmp_path, monkeypatch):
    clean = sales.silver(spark, odd).where("unit_price >= 0 and unit_cost >= 0 and units_sold <= 10000 and ship_date >= order_date")
    broken = clean.withColumn("units_sold", F.lit(20000))
    for silver, published in ((broken, False), (clean, True)):
        monkeypatch.setattr(sales, "silver", lambda *_, rows=silver: rows)
        results = checks.gated_gold_publish(spark, odd, out=str(tmp_path)).collect()
        assert len(results) == 7 and {r["published"] for r in results} == {published}


def test_all_jobs_publish_one_fact(spark, odd, tmp_path):
    home = sales.warehouse(spark, str(tmp_path), "x")
    jobs = (sales.gold_fact_build, legacy_history_migration, sales.gold_fact_build)
    counts = []
    for job in jobs:
        built = job(spark, odd, out=home.root).count()
        assert home.read(sales.FACT).count() == built
        counts.append(built)
    assert counts[0] == counts[2] < counts[1]


def test_migrated_history_keeps_daily_orders(spark, odd):
    merged = legacy_history_migration(spark, odd)
    assert merged.count() == merged.select("order_id").distinct().count()
    daily_rows = merged.where("origin = 'daily'").drop("origin")
    assert daily_rows.exceptAll(sales.gold_fact(spark, odd)).count() == 0


def test_cube_answers_other_mixes(spark, odd):
    cells = cube_requests.query_cube(spark, odd, ["TaxAmt", "Lines"], ["SalesTerritoryCountry"], {"OrderYear": ["2022", "2023"]})
    sales_rows = spark.read.parquet(f"{odd}/internet_sales.parquet").where("year(OrderDate) in (2022, 2023)")
    assert cells.agg(F.sum("Lines")).first()[0] == sales_rows.count()
    with pytest.raises(ValueError, match="StartDate"):
        cube_requests.query_cube(spark, odd, ["TaxAmt"], ["StartDate"])
