"""Text helpers for delimited lines and reference lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs, CR and no-break spaces stay."""
    return F.trim(col)


def positional_fields(line: Column, names: list[str]) -> list[Column]:
    """Split ``line`` at every comma into ``len(names)`` text columns.

    Quotes carry no meaning, a field past the end of the line is '' and text
    after the last named field is ignored. The line is split once and each
    field read by position, so long lines are scanned a single time.
    """
    parts = F.split(line, ",", -1)
    return [F.coalesce(F.get(parts, i), F.lit("")).alias(n) for i, n in enumerate(names)]


def split_first_comma(line: Column) -> tuple[Column, Column]:
    """(id, name) of a reference-list line split at its first comma, kept as written."""
    pos = F.instr(line, ",")
    ident = F.when(pos > 0, F.substring_index(line, ",", 1)).otherwise(line)
    name = F.when(pos > 0, F.substr(line, pos + 1)).otherwise(F.lit(None).cast("string"))
    return ident, name
