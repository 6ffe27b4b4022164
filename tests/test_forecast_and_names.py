"""Sales forecasts and suggestions for unmatched names."""

from datetime import date

from pyspark.sql import functions as F

from lakeloom.plans import checks, forecast
from lakeloom.operators import quality


def test_forecasts_beat_the_last_month_and_use_only_the_past(spark, odd):
    rows = forecast.sales_forecast(spark, odd).collect()
    series = {(r["territory_group"], r["category"]) for r in rows}
    months = sorted({r["month"] for r in rows})
    assert len(rows) == 15 * len(series) and len(months) == 15
    amount = {(r["territory_group"], r["category"], r["month"]): float(r["actual_amount"]) for r in rows if r["kind"] == "backtest"}
    assert {r["month"] for r in rows if r["kind"] == "forecast"} == set(months[12:])
    assert all(r["actual_amount"] is None for r in rows if r["kind"] == "forecast") and all(r["forecast_amount"] >= 0 for r in rows)
    error = naive = 0.0
    for r in rows:
        if r["kind"] == "backtest" and r["month"] > months[0]:
            before = months[months.index(r["month"]) - 1]
            key = (r["territory_group"], r["category"])
            error += abs(r["forecast_amount"] - amount[*key, r["month"]])
            naive += abs(amount[*key, before] - amount[*key, r["month"]])
    assert error < 0.9 * naive


def test_later_sales_change_no_earlier_forecast(spark):
    def run(last):
        rows = [("a", None, date(2023, 1 + i, 1), float(100 + 7 * i % 5)) for i in range(11)] + [("a", None, date(2023, 12, 1), last), (None, "b", date(2023, 1, 1), 5.0)]
        totals = spark.createDataFrame(rows, "territory_group string, category string, month date, amount double")
        return {(r["category"], r["month"]): r["forecast_amount"] for r in forecast.monthly_forecasts(totals).collect()}

    low, high = run(1.0), run(9999.0)
    changed = {month for (category, month) in low if low[category, month] != high[category, month]}
    assert changed == {date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)} and low["b", date(2023, 1, 1)] == 0


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names(spark):
    members = [("country", "1", "Norvania"), ("country", "2", "Élo ria"), ("country", "3", "Ba"), ("country", "4", "Ab"), ("country", "-1", "Unknown")]
    raw = ["NOR VANIA", "Eloria ", " ", "", None, "a", "Unknown", "Norvannia", "\t𝒳b"]
    missed = spark.createDataFrame([("country", r, 1) for r in raw], "dimension string, raw_name string, fact_rows int")
    found = quality.name_suggestions(missed, spark.createDataFrame(members, "dimension string, member_id string, member_name string")).collect()
    assert len(found) == len(raw)
    for r in found:
        name = "".join((r["raw_name"] or "").split()).lower()
        near = min((plain_distance(name, "".join(m.split()).lower()), m) for _, i, m in members if i != "-1")
        assert (r["edits"], r["suggested_name"]) == (near if name else (None, None)), r


def test_missed_names_add_up(spark, odd):
    per_dimension = {r["dimension"]: r["misses"] for r in checks.lookup_miss_report(spark, odd).collect() if r["misses"]}
    found = checks.unmatched_name_suggestions(spark, odd).persist()
    assert {r[0]: r[1] for r in found.groupBy("dimension").agg(F.sum("fact_rows")).collect()} == per_dimension
    assert found.select("dimension", "raw_name").distinct().count() == found.count()
