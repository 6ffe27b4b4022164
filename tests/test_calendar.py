"""The derived date dimension against Python's own calendar."""

from datetime import date, timedelta

from lakeloom.operators.calendar import MONTH_NAMES, date_dimension


def test_date_dimension_matches_python(spark):
    first, last = date(2019, 12, 25), date(2021, 1, 10)
    rows = {r["FullDateAlternateKey"]: r for r in date_dimension(spark, first, last).collect()}
    assert len(rows) == (last - first).days + 1
    d = first
    while d <= last:
        r = rows[d]
        assert r["DateKey"] == d.year * 10000 + d.month * 100 + d.day
        assert r["DayNumberOfWeek"] == d.isoweekday() % 7 + 1  # Sunday is day 1
        assert r["WeekNumberOfYear"] == d.isocalendar()[1]
        assert r["EnglishMonthName"] == MONTH_NAMES["English"][d.month - 1]
        assert r["CalendarQuarter"] == (d.month - 1) // 3 + 1
        assert r["CalendarSemester"] == (1 if d.month <= 6 else 2)
        fiscal_month = (d.month - 7) % 12 + 1
        assert r["FiscalYear"] == d.year + (1 if d.month >= 7 else 0)
        assert r["FiscalQuarter"] == (fiscal_month - 1) // 3 + 1
        assert r["FiscalSemester"] == (1 if fiscal_month <= 6 else 2)
        d += timedelta(days=1)
