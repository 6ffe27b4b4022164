"""Surrogate keys, dimensions, lookups and the fact.

The reference lists and feed lines are made up for the tests.
"""

from pyspark.sql import functions as F

from lakeloom.functions.keys import surrogate_key
from lakeloom.operators import dimensions, fact
from lakeloom.plans.sales import silver_from_bronze
from tests.helpers import bronze, feed_line, list_lines, ts


def test_surrogate_key_goldens(spark):
    df = spark.createDataFrame([("1", None), (None, None), ("Unknown", None), ("-1", None)], "a string, b string")
    rows = df.select(surrogate_key(F.col("a")).alias("k1"), surrogate_key(F.col("a"), F.col("b")).alias("k2")).collect()
    assert rows[0]["k1"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert rows[1]["k1"] == "-1" and rows[2]["k1"] == "-1"
    assert rows[3]["k1"] == "6bb61e3b7bce0931da574d19d1d82c88"
    import hashlib

    assert rows[1]["k2"] == hashlib.md5(b"Unknown-Unknown").hexdigest()


LISTS = {
    "country.csv": ["C_ID,Country", "1,Norvania", "2,Belland ", "3,Éloria", "-1,Unknown"],
    "product.csv": ["I_ID,I_Type", "10,Desk Lamps", "2,Desk Lamps", "3,Tea Kettles", "-1,Unknown"],
    "region.csv": ["R_ID,Region", "1,North", "-1,Unknown"],
    "channel.csv": ["S_ID,S_Channel", "1,Offline", "2,Online", "-1,Unknown"],
    "branch.csv": ["B_ID,B_Name", "1,Riverside", "-1,Unknown"],
    "category.csv": ["C_ID,C_Name", "1,Home", "-1,Unknown"],
}


def test_members_keys_and_unknown(spark):
    members = dimensions.dimension_members(list_lines(spark, LISTS))
    rows = members.collect()
    assert len(rows) == sum(len(v) - 1 for v in LISTS.values())
    unknown = [r for r in rows if r["member_key"] == "-1"]
    assert sorted(r["dimension"] for r in unknown) == sorted(dimensions.DIMENSION_FILES)
    belland = [r for r in rows if r["member_id"] == "2" and r["dimension"] == "country"][0]
    assert belland["member_name"] == "Belland "


def test_fact_lookup_trims_and_takes_lowest_id(spark):
    members = dimensions.dimension_members(list_lines(spark, LISTS))
    rows = [
        ("f.csv", ts(2025, 1, 6), 1, feed_line(order_id="1", country=" Belland", item="Desk Lamps")),
        ("f.csv", ts(2025, 1, 6), 2, feed_line(order_id="2", country="NORVANIA", channel="online")),
        ("f.csv", ts(2025, 1, 6), 3, feed_line(order_id="3", units="3", price="0.10", cost="")),
    ]
    silver = silver_from_bronze(bronze(spark, rows))
    out = {r["order_id"]: r for r in fact.build_fact(silver, dimensions.name_lookup(members)).collect()}
    import hashlib

    md5 = lambda s: hashlib.md5(s.encode()).hexdigest()
    assert out["1"]["country_key"] == md5("2")
    assert out["1"]["product_key"] == md5("2")  # lowest numeric id of a repeated name
    assert out["2"]["country_key"] == "-1" and out["2"]["channel_key"] == "-1"  # case-sensitive
    assert str(out["3"]["total_revenue"]) == "0.30" and out["3"]["total_cost"] is None
    assert len(out) == 3


def test_fact_has_one_row_per_silver_row(spark, sf001):
    from lakeloom.plans import sales

    silver = sales.silver(spark, sf001)
    assert sales.gold_fact(spark, sf001).count() == silver.count()


def test_single_unknown_member_per_dimension(spark):
    rows = [("country", "k1", "1", "Norvania"), ("country", "-1", "-1", "N/A"), ("region", "k2", "1", "North")]
    members = spark.createDataFrame(rows, "dimension string, member_key string, member_id string, member_name string")
    out = dimensions.with_single_unknown(members).collect()
    unknown = [r for r in out if r["member_key"] == "-1"]
    assert sorted(r["dimension"] for r in unknown) == sorted(dimensions.DIMENSION_FILES)
    assert all(r["member_name"] == "Unknown" for r in unknown)
    assert len(out) == 2 + len(dimensions.DIMENSION_FILES)
