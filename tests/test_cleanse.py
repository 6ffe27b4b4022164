"""Cleansing rules on hand-written bronze lines, including odd ones.

All feed lines here are made up for the tests, many of them deliberately
malformed.
"""

from decimal import Decimal


from lakeloom.operators import cleanse
from lakeloom.plans.sales import silver_from_bronze
from tests.helpers import bronze, feed_line, ts

T0 = ts(2025, 1, 6)
T1 = ts(2025, 1, 7)


def reasons(spark, raw_lines):
    rows = [("f.csv", T0, i + 1, line) for i, line in enumerate(raw_lines)]
    classified = cleanse.classify(bronze(spark, rows))
    return [r["_reason"] for r in classified.orderBy("_row_number").select("_reason").collect()]


def test_rule_order_and_reasons(spark):
    got = reasons(
        spark,
        [
            feed_line(order_id="  ", order_date="bad"),  # blank id and bad date: id rule wins
            "Region,Country,Item Type,Sales Channel,Order Date,Order ID,Ship Date,Units Sold,Unit Price,Unit Cost,Branch,Category",
            feed_line(order_date="2/30/2015"),
            feed_line(order_date="20250105"),
            feed_line(units="abc"),
            feed_line(units="1.5"),
            feed_line(units=""),
            feed_line(units="3000000000"),
            feed_line(units="1e2"),
            feed_line(units="0"),
            feed_line(units="-5"),
            feed_line(units="10001"),
            feed_line(price="abc"),
            "",
        ],
    )
    assert got == [
        cleanse.REASON_EMPTY_ID,
        cleanse.REASON_BAD_DATE,
        cleanse.REASON_BAD_DATE,
        cleanse.REASON_BAD_DATE,
        cleanse.REASON_BAD_UNITS,
        cleanse.REASON_BAD_UNITS,
        cleanse.REASON_BAD_UNITS,
        cleanse.REASON_BAD_UNITS,
        cleanse.REASON_BAD_UNITS,
        cleanse.REASON_UNITS_NOT_POSITIVE,
        cleanse.REASON_UNITS_NOT_POSITIVE,
        None,
        None,
        cleanse.REASON_EMPTY_ID,
    ]


def test_split_keeps_text_and_pads_missing_fields(spark):
    ten = ",".join(feed_line().split(",")[:10])
    quoted = feed_line(item='"Lamps, Desk"')
    rows = [("f.csv", T0, 1, ten), ("f.csv", T0, 2, quoted), ("f.csv", T0, 3, feed_line(country=" \tNorvania\r ") + ",extra")]
    staged = {r["_row_number"]: r for r in cleanse.stage_fields(bronze(spark, rows)).collect()}
    assert staged[1]["branch_raw"] == "" and staged[1]["category_raw"] == ""
    assert staged[2]["item_type_raw"] == '"Lamps' and staged[2]["sales_channel_raw"] == ' Desk"'
    assert staged[3]["country_raw"] == " \tNorvania\r "
    typed = {r["_row_number"]: r for r in cleanse.parse_staged(cleanse.stage_fields(bronze(spark, rows))).collect()}
    assert typed[3]["country_txt"] == "\tNorvania\r"  # only U+0020 is stripped


def test_number_and_date_parsing(spark):
    rows = [
        ("f.csv", T0, 1, feed_line(units="00", price="1.005", cost="+2.5", order_date="3/5/2025", ship_date="2025-02-29")),
        ("f.csv", T0, 2, feed_line(units="+7", price="99999999.995", cost="-0.01", ship_date="12/31/2024")),
    ]
    typed = {r["_row_number"]: r for r in cleanse.typed_fields(bronze(spark, rows)).collect()}
    assert typed[1]["units_sold"] == 0
    assert typed[1]["unit_price"] == Decimal("1.01") and typed[1]["unit_cost"] == Decimal("2.50")
    assert str(typed[1]["order_date"]) == "2025-03-05" and typed[1]["ship_date"] is None
    assert typed[2]["units_sold"] == 7 and typed[2]["unit_price"] is None and typed[2]["unit_cost"] == Decimal("-0.01")
    assert str(typed[2]["ship_date"]) == "2024-12-31"


def test_latest_valid_copy_wins(spark):
    rows = [
        ("a.csv", T0, 1, feed_line(order_id="7", units="1")),
        ("b.csv", T1, 4, feed_line(order_id="7", units="0")),  # newest copy is invalid
        ("a.csv", T0, 2, feed_line(order_id="8", units="2")),
        ("b.csv", T0, 1, feed_line(order_id="8", units="3")),  # same time: greater file wins
        ("b.csv", T0, 9, feed_line(order_id="9", units="4")),
        ("b.csv", T0, 10, feed_line(order_id="9", units="5")),  # same file: greater row wins
        ("b.csv", T0, 10, feed_line(order_id="9", units="5")),  # an exact copy
    ]
    silver = {r["order_id"]: r for r in silver_from_bronze(bronze(spark, rows)).collect()}
    assert silver["7"]["units_sold"] == 1
    assert silver["8"]["units_sold"] == 3 and silver["8"]["_source_file"] == "b.csv"
    assert silver["9"]["units_sold"] == 5
    assert len(silver) == 3


def test_valid_and_rejected_partition_the_input(spark, odd):
    from lakeloom.plans import sales

    lines = sales.bronze(spark, odd)
    classified = cleanse.classify(lines)
    total = lines.count()
    valid = cleanse.valid_rows(classified).count()
    rejected = cleanse.rejected_rows(classified, T0).count()
    assert valid + rejected == total


def test_strict_rules_follow_coded_rules(spark):
    rows = [
        ("f.csv", T0, 1, feed_line(price="-1")),
        ("f.csv", T0, 2, feed_line(cost="x")),
        ("f.csv", T0, 3, feed_line(order_date="2025-01-05", ship_date="2025-01-01")),
        ("f.csv", T0, 4, feed_line(ship_date="")),
        ("f.csv", T0, 5, feed_line(units="0", price="-1")),
    ]
    got = [r["_reason"] for r in cleanse.classify(bronze(spark, rows), strict=True).orderBy("_row_number").collect()]
    assert got == [
        cleanse.REASON_BAD_PRICE,
        cleanse.REASON_BAD_COST,
        cleanse.REASON_SHIP_BEFORE_ORDER,
        None,
        cleanse.REASON_UNITS_NOT_POSITIVE,
    ]
