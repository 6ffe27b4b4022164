"""Keep the latest row per key.

Implemented as a grouped maximum rather than a ranking window: the
aggregate runs a partial (map-side) step before the shuffle, so a key that
holds a large share of all rows collapses to one row per input partition
and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST_ORDER = ["_ingested_at", "_source_file", "_row_number"]


def latest_per_key(
    rows: DataFrame,
    keys: list[str],
    order: list[str] | None = None,
    count_col: str | None = None,
    eligible: Column | None = None,
    payload: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (compared left to right).

    Rows equal in all ``order`` columns must be copies; any of them wins.
    With ``eligible`` only rows where it is true compete (their ranking is
    NULL otherwise, which ``max_by`` skips) and keys without an eligible row
    are dropped; this avoids a separate filter that would evaluate the
    eligibility expressions a second time. With ``count_col`` the number of
    eligible rows of the key is added. Without ``eligible`` the winner is the greatest
    struct of the ``order`` columns followed by the others, so each is shuffled once.
    """
    order = order or LATEST_ORDER
    payload = payload or [c for c in rows.columns if c not in keys]
    if eligible is None:
        winner = F.max(F.struct(*[F.col(c) for c in dict.fromkeys([*order, *payload])]))
    else:
        ranking = F.when(eligible, F.struct(*[F.col(c) for c in order]))
        winner = F.max_by(F.struct(*[F.col(c) for c in payload]), ranking)
    aggs = [winner.alias("_winner")]
    if count_col:
        counted = F.count(F.lit(1)) if eligible is None else F.count_if(eligible)
        aggs.append(counted.alias(count_col))
    grouped = rows.groupBy(*keys).agg(*aggs)
    if eligible is not None:
        grouped = grouped.where(F.col("_winner").isNotNull())
    extra = [count_col] if count_col else []
    return grouped.select(*keys, *[F.col("_winner")[c].alias(c) for c in payload], *extra)
