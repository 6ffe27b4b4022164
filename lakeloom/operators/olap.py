"""OLAP operators over a star: members, All rows, ordering and ranking.

An attribute hierarchy has two levels, All and the attribute's values. The
All member is the ``grouping(attr) = 1`` row of a rollup, so a NULL value
stays a member distinct from All. Positions in a member order are computed
with range-partitioned dense keys, never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators.identity import dense_keys


def rollup_members(
    df: DataFrame,
    attr: str,
    sums: dict[str, Column] | None = None,
    counts: dict[str, Column] | None = None,
    include_all: bool = True,
) -> DataFrame:
    """Members of ``attr`` with additive measures, plus the All row.

    ``sums`` and ``counts`` map output names to aggregate expressions. The
    All row (``attr`` NULL, ``is_all`` true) re-aggregates the member rows,
    so it exists even when ``df`` is empty (NULL sums, zero counts) and the
    members' shuffle is planned once and reused. A NULL value of ``attr`` is
    an ordinary member, distinct from All.
    """
    sums, counts = sums or {}, counts or {}
    aggs = [c.alias(n) for n, c in {**sums, **counts}.items()]
    members = df.groupBy(attr).agg(*aggs).withColumn("is_all", F.lit(False))
    if not include_all:
        return members
    types = {f.name: f.dataType for f in members.schema.fields}
    total = members.agg(
        *[F.sum(n).cast(types[n]).alias(n) for n in sums],
        *[F.coalesce(F.sum(n), F.lit(0)).cast(types[n]).alias(n) for n in counts],
    ).select(F.lit(None).cast(types[attr]).alias(attr), *sums, *counts, F.lit(True).alias("is_all"))
    return members.unionByName(total)


def members_with_empty(members: DataFrame, cells: DataFrame, key: str) -> DataFrame:
    """Every member of a level, left-joined to its aggregated cells, so members
    without facts show NULL measures."""
    return members.join(cells, key, "left")


def non_empty(cells: DataFrame, measures: list[str]) -> DataFrame:
    """Drop cells whose measures are all NULL."""
    return cells.dropna(how="all", subset=measures)


def top_count(members: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` members in ``order`` with a 1-based rank. The limit runs
    as a distributed top-k; only the ``n`` survivors are ranked."""
    top = members.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_members(members: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """All members with their 1-based position in ``order``."""
    return dense_keys(members, order, pos_col, start=1)


def calculated_ratio(numerator: Column, denominator: Column, scale: float = 100.0) -> Column:
    """``numerator / denominator * scale`` computed after aggregation, as double;
    NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(scale)
