"""Builders for small hand-written inputs."""

from __future__ import annotations

from datetime import datetime, timezone

BRONZE_SCHEMA = "_source_file string, _ingested_at timestamp, _row_number long, raw_line string"


def ts(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def utc(value: datetime) -> datetime:
    """A collected instant (naive, in the process's zone) as an aware UTC datetime."""
    return value.astimezone(timezone.utc)


def bronze(spark, lines):
    """Bronze rows from (file, ingested_at, row_number, raw_line) tuples."""
    return spark.createDataFrame(lines, BRONZE_SCHEMA)


def feed_line(region="North", country="Norvania", item="Desk Lamps", channel="Online", order_date="2025-01-05",
              order_id="1", ship_date="2025-01-07", units="10", price="5.00", cost="3.00", branch="Riverside",
              category="Home") -> str:
    return ",".join([region, country, item, channel, order_date, order_id, ship_date, units, price, cost, branch, category])


def list_lines(spark, lists: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, lines in lists.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "list_file string, line_no int, line string")
