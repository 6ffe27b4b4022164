"""A date dimension derived from a date range instead of a stored table.

Day 1 of the week is Sunday, week numbers are ISO weeks, and the fiscal
year starts in a configurable month (July by default) and is named for
the calendar year in which it ends.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Day names, Sunday first, in English, Spanish and French.
DAY_NAMES = {
    "English": ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"],
    "Spanish": ["Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado"],
    "French": ["Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi"],
}

# Month names, January first, in English, Spanish and French.
MONTH_NAMES = {
    "English": ["January", "February", "March", "April", "May", "June", "July", "August",
                "September", "October", "November", "December"],
    "Spanish": ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
                "Septiembre", "Octubre", "Noviembre", "Diciembre"],
    "French": ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin", "Juillet", "Août",
               "Septembre", "Octobre", "Novembre", "Décembre"],
}

DEFAULT_FIRST = date(2017, 1, 1)
DEFAULT_LAST = date(2025, 12, 31)


def _name(names: list[str], index_1based: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index_1based)


def month_name(month: Column, language: str = "English") -> Column:
    return _name(MONTH_NAMES[language], month)


def fiscal_year(d: Column, fiscal_start_month: int = 7) -> Column:
    """Fiscal year named for the calendar year in which it ends."""
    if fiscal_start_month == 1:
        return F.year(d)
    return F.when(F.month(d) >= fiscal_start_month, F.year(d) + 1).otherwise(F.year(d))


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_dimension(
    spark: SparkSession,
    first: date = DEFAULT_FIRST,
    last: date = DEFAULT_LAST,
    fiscal_start_month: int = 7,
) -> DataFrame:
    """One row per day of [first, last] with calendar and fiscal attributes.

    Days are produced from a range of day offsets, so the work is spread
    over tasks rather than built as one array.
    """
    days = (last - first).days + 1
    offsets = spark.range(0, days, numPartitions=max(1, min(64, days // 4096 + 1)))
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    base = offsets.select(d.alias("FullDateAlternateKey"))
    dt = F.col("FullDateAlternateKey")
    fmonth = ((F.month(dt) - fiscal_start_month + 12) % 12) + 1  # 1..12 within fiscal year
    return base.select(
        date_key(dt).alias("DateKey"),
        dt,
        F.dayofweek(dt).alias("DayNumberOfWeek"),
        _name(DAY_NAMES["English"], F.dayofweek(dt)).alias("EnglishDayNameOfWeek"),
        _name(DAY_NAMES["Spanish"], F.dayofweek(dt)).alias("SpanishDayNameOfWeek"),
        _name(DAY_NAMES["French"], F.dayofweek(dt)).alias("FrenchDayNameOfWeek"),
        F.dayofmonth(dt).alias("DayNumberOfMonth"),
        F.dayofyear(dt).alias("DayNumberOfYear"),
        F.weekofyear(dt).alias("WeekNumberOfYear"),
        month_name(F.month(dt), "English").alias("EnglishMonthName"),
        month_name(F.month(dt), "Spanish").alias("SpanishMonthName"),
        month_name(F.month(dt), "French").alias("FrenchMonthName"),
        F.month(dt).alias("MonthNumberOfYear"),
        F.quarter(dt).alias("CalendarQuarter"),
        F.year(dt).alias("CalendarYear"),
        F.when(F.month(dt) <= 6, F.lit(1)).otherwise(F.lit(2)).alias("CalendarSemester"),
        (((fmonth - 1) / 3).cast("int") + 1).alias("FiscalQuarter"),
        fiscal_year(dt, fiscal_start_month).cast("int").alias("FiscalYear"),
        F.when(fmonth <= 6, F.lit(1)).otherwise(F.lit(2)).alias("FiscalSemester"),
    )
