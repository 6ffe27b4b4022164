"""Published tables: commits, deltas, loads on top of each other, repairs and standing tables."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from lakeloom.plans import repairs, sales
from lakeloom.sources import published
from lakeloom.sources.published import REMOVED, Layout, Warehouse
from tests.helpers import bronze, feed_line, ts, utc


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def home(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), {"t": Layout(("k",), "day"), "u": Layout(("k",))})


def rows(spark, *items, schema="k string, v int, day date"):
    return spark.createDataFrame([(k, v, date(2025, 1 + v % 3, 1)) for k, v in items], schema)


def content(home, name="t"):
    return sorted((r["k"], r["v"]) for r in home.read(name).collect())


def test_tables_appear_and_go_back_together(spark, home):
    assert home.read("t") is None
    staged = [home.stage("t", rows(spark, ("a", 1))), home.stage("u", rows(spark, ("b", 2)))]
    assert home.read("t") is None and home.read("u") is None  # staged rows are not visible
    home.commit(ts(2025, 1, 1), staged, marks={"m": ts(2024, 12, 1)})
    home.commit(ts(2025, 1, 2), [home.stage("t", rows(spark))], [home.stage("u", rows(spark, ("b", 3), ("c", 4)))], {"m": ts(2025, 1, 1)})
    assert content(home) == [] and content(home, "u") == [("b", 3), ("c", 4)]
    for _ in range(2):
        assert home.return_to(ts(2025, 1, 1)).position == 3  # the second time changes nothing
        assert content(home) == [("a", 1)] and content(home, "u") == [("b", 2)]
        assert home.current().marks == {"m": ts(2024, 12, 1)}
    with pytest.raises(ValueError, match="no run at"):
        home.return_to(ts(2020, 1, 1))


def test_deltas_replace_and_remove_by_key_and_are_merged_now_and_then(spark, home, monkeypatch):
    monkeypatch.setattr(published, "MOST_DELTAS", 4)
    expected = {}
    for i in range(11):
        gone = f"k{i - 2}"
        change = rows(spark, (f"k{i}", i), ("same", i)).withColumn(REMOVED, F.lit(False))
        change = change.unionByName(spark.createDataFrame([(gone, True)], f"k string, {REMOVED} boolean"), allowMissingColumns=True)
        home.commit(ts(2025, 1, 1 + i), deltas=[home.stage("t", change), home.stage("log", rows(spark, ("x", i)))])
        expected |= {f"k{i}": i, "same": i}
        expected.pop(gone, None)
        assert content(home) == sorted(expected.items())
        assert content(home, "log") == [("x", n) for n in range(i + 1)]  # no key: rows are added
        assert all(len(parts) <= 4 for parts in home.current().folders.values())


# ---------------------------------------------------------------- loads


def plain_series(spark, base, runs):
    """The six figures of every run, and the orders left out or outdated at the end, worked out in Python."""
    typed = sales.valid_sales_rows(spark, base).collect()
    silver, mark, before, found = {}, date(1970, 1, 1), ts(1970, 1, 1), []
    for run in runs:
        latest = {}
        for r in typed:
            at = utc(r["_ingested_at"])
            if at < run:
                rank = (at, r["_source_file"].encode(), r["_row_number"])
                if r["order_id"] not in latest or latest[r["order_id"]][0] < rank:
                    latest[r["order_id"]] = (rank, r)
        batch = {k: r for k, (_, r) in latest.items() if r["order_date"] > mark}
        late = sum(rank[0] >= before for k, (rank, _) in latest.items() if k not in batch)
        silver |= batch
        mark = max([mark, *(r["order_date"] for r in batch.values())])
        revenue = [r["units_sold"] * r["unit_price"] for r in silver.values() if r["unit_price"] is not None]
        found.append((run, len(batch), late, len(silver), sum(revenue) if revenue else None, mark))
        before = run
    gaps = {k: "outdated" if k in silver else "missing" for k, (_, r) in latest.items() if silver.get(k) != r}
    return found, gaps


# ---------------------------------------------------------------- recall


def test_recall_puts_the_next_good_line_in_place(spark, odd, tmp_path):
    day = [ts(2025, 1, 6) + timedelta(days=i) for i in range(5)]
    # Lines made up for the test; several are too good or too bad to be true.
    lines = bronze(spark, [
        ("a.csv", day[0], 1, feed_line(order_id="1")),
        ("a.csv", day[1], 1, feed_line(order_id="1", price="-5")),
        ("a.csv", day[2], 1, feed_line(order_id="1", units="20000", price="-5")),
        ("a.csv", day[2], 1, feed_line(order_id="1", units="20000", price="-5")),  # one line, stored twice
        ("a.csv", day[0], 2, feed_line(order_id="2", ship_date="2024-01-01")),
        ("a.csv", day[0], 3, feed_line(order_id="3")),
        ("a.csv", day[0], 4, feed_line(order_id="4", cost="x")),
        ("b.csv", day[1], 9, feed_line(order_id="4", units="7")),
        ("b.csv", day[0], 5, feed_line(order_id="5", units="-1")),
    ])
    base = str(tmp_path / "in")
    lines.write.parquet(f"{base}/feed_lines.parquet")
    spark.read.parquet(f"{odd}/list_lines.parquet").write.parquet(f"{base}/list_lines.parquet")
    out = str(tmp_path / "out")
    found = {r["order_id"]: tuple(r)[1:] for r in repairs.published_row_recall(spark, base, out=out).collect()}
    assert found == {
        "1": ("units_sold above 10000", 2, "a.csv", 1),
        "2": ("ship_date before order_date", 1, None, None),
    }
    home = sales.warehouse(spark, out, "x")
    for table in (sales.SILVER, sales.FACT):
        assert sorted((r["order_id"], r["units_sold"]) for r in home.read(table).collect()) == [("1", 10), ("3", 10), ("4", 7)]
    log = sorted((r["source_file"], r["row_number"], r["rejection_reason"]) for r in home.read(sales.REJECTIONS).collect())
    assert log == [
        ("a.csv", 1, "Invalid unit_price (NULL or negative)"), ("a.csv", 1, "units_sold above 10000"),
        ("a.csv", 2, "ship_date before order_date"), ("b.csv", 5, "units_sold must be greater than 0"),
    ]
    position = home.current().position
    assert repairs.recall_rows(home, lines, sales.members(spark, base), ts(2025, 3, 1)).isEmpty()
    assert home.current().position == position


# ---------------------------------------------------------------- standing tables


def test_digests_tell_values_apart(spark):
    # Values made up for the test: joined without care, several of these would read the same.
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a1:b", "c"), ("a", "1:bc"), ("-", None), (None, "-"), (None, None), ("a ", None)]
    found = spark.createDataFrame(rows, "x string, y string").select(repairs.values_digest(["x", "y"]).alias("d")).collect()
    assert len({bytes(r["d"]) for r in found}) == len(rows) and {len(r["d"]) for r in found} == {16}
