"""Strict text-to-type parsers that give NULL instead of failing.

Spark's own casts are lenient in ways the feed must not be: ``try_cast``
trims whitespace and accepts '2016' as a date, so every parser first checks
the whole field against a pattern and only then casts. Patterns end in ``\\z``,
the very end of the text: ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted calendar layouts: ISO year-month-day and US month/day/year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Legacy strict decimals carry at most two fraction digits.
CENTS_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def parse_date(col: Column) -> Column:
    """A real calendar date written as yyyy-MM-dd or M/d/yyyy, else NULL."""
    return (
        F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))
        .when(col.rlike(US_DATE_PATTERN), F.try_to_date(col, "M/d/yyyy"))
        .otherwise(F.lit(None).cast("date"))
    )


def parse_us_date(col: Column) -> Column:
    """A real calendar date written as M/d/yyyy, else NULL."""
    return F.when(col.rlike(US_DATE_PATTERN), F.try_to_date(col, "M/d/yyyy")).otherwise(
        F.lit(None).cast("date")
    )


def parse_int(col: Column, type_name: str = "int") -> Column:
    """Optional sign and digits within the type's range, else NULL."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(type_name)).otherwise(
        F.lit(None).cast(type_name)
    )


def parse_decimal(col: Column, type_name: str = "decimal(10,2)") -> Column:
    """A plain decimal number rounded half-up to the type's scale, NULL if it does not fit."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast(type_name)).otherwise(
        F.lit(None).cast(type_name)
    )


def parse_cents(col: Column, type_name: str = "decimal(10,2)") -> Column:
    """A plain decimal with at most two fraction digits that fits the type, else NULL."""
    return F.when(col.rlike(CENTS_PATTERN), col.try_cast(type_name)).otherwise(
        F.lit(None).cast(type_name)
    )


def is_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return col.rlike(r"^[0-9]+\z")
