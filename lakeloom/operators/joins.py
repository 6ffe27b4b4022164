"""Join helpers with an explicit, checked broadcast decision."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side shipped to every task: rows, and estimated bytes.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the column types (strings count 20)."""
    return int(df._jdf.schema().defaultSize()) + 8


def most_rows(small: DataFrame, max_rows: int, max_bytes: int) -> int:
    """How many rows of the side may be shipped to every task."""
    return min(max_rows, max_bytes // row_width(small))


def is_bounded(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Count the side (stopping past the bound) and check rows and bytes."""
    limit = most_rows(small, max_rows, max_bytes)
    return small.limit(limit + 1).count() <= limit


def broadcast_if_bounded(
    small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast only after counting the side; beyond the bound, let the
    planner choose a shuffle join (AQE may still convert it at runtime)."""
    return F.broadcast(small) if is_bounded(small, max_rows, max_bytes) else small


def join_in_place(
    rows: DataFrame, keys: DataFrame, on: list[str], how: str = "inner", max_rows: int | None = None, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Join ``rows`` to ``keys`` without ever moving ``rows``, such as files with their contents.

    The keys are broadcast in slices, as many as their number takes to keep each within the bound; more slices
    mean more scans of ``rows``, which costs less than shuffling large values. ``how`` is ``inner`` or ``left_semi``.
    """
    limit = most_rows(keys, max_rows or DEFAULT_BROADCAST_ROWS, max_bytes)
    slices = max(1, -(-keys.count() // limit))
    number = F.pmod(F.xxhash64(*on), F.lit(slices))
    return reduce(DataFrame.unionByName, [rows.join(F.broadcast(keys.where(number == i)), on, how) for i in range(slices)])
