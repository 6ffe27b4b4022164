"""Type-1 dimensions from the reference lists, and name lookups for the fact.

A reference list is a two-column ``id,name`` file whose first line is a
header and which ends with the Unknown member ``-1,Unknown``. Each data
line becomes one member keyed by the MD5 of its id; the Unknown member gets
the sentinel key '-1' that unmatched facts also receive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.keys import UNKNOWN_KEY, UNKNOWN_NAME, member_key
from lakeloom.functions.text import split_first_comma, strip_spaces

# Reference list file of each dimension.
DIMENSION_FILES = {
    "branch": "branch.csv",
    "category": "category.csv",
    "channel": "channel.csv",
    "country": "country.csv",
    "product": "product.csv",
    "region": "region.csv",
}

# Published layout of each dimension table: (key, id or None, name).
DIMENSION_LAYOUT = {
    "country": ("country_key", "c_id", "country_name"),
    "region": ("region_key", "region_id", "region_name"),
    "branch": ("branch_key", "b_id", "b_name"),
    "product": ("product_key", None, "item_type"),
    "category": ("category_key", "c_id", "c_name"),
    "channel": ("channel_key", None, "sales_channel"),
}

MEMBER_COLUMNS = ["dimension", "member_key", "member_id", "member_name"]


def list_data_lines(list_lines: DataFrame) -> DataFrame:
    """Data lines of every list (line 1, the header, skipped) split into id and name."""
    ident, name = split_first_comma(F.col("line"))
    return list_lines.where(F.col("line_no") > 1).select(
        "list_file", "line_no", ident.alias("member_id"), name.alias("member_name")
    )


def dimension_members(list_lines: DataFrame) -> DataFrame:
    """All members of the six dimensions, one row per list data line."""
    known = F.create_map(*[x for d, f in DIMENSION_FILES.items() for x in (F.lit(f), F.lit(d))])
    lines = list_data_lines(list_lines)
    return lines.select(
        known[F.col("list_file")].alias("dimension"),
        member_key(F.col("member_id")).alias("member_key"),
        "member_id",
        "member_name",
    ).where(F.col("dimension").isNotNull())


def with_single_unknown(members: DataFrame) -> DataFrame:
    """Guarantee exactly one Unknown member per dimension: drop any row already
    keyed '-1' and add one ``('-1', '-1', 'Unknown')`` row for each dimension."""
    dims = members.sparkSession.createDataFrame(
        [(d,) for d in DIMENSION_FILES], "dimension string"
    )
    unknown = dims.select(
        "dimension",
        F.lit(UNKNOWN_KEY).alias("member_key"),
        F.lit(UNKNOWN_KEY).alias("member_id"),
        F.lit(UNKNOWN_NAME).alias("member_name"),
    )
    return members.where(F.col("member_key") != F.lit(UNKNOWN_KEY)).unionByName(unknown)


def dimension_table(members: DataFrame, dimension: str) -> DataFrame:
    """One published dimension table in its own column layout."""
    key, ident, name = DIMENSION_LAYOUT[dimension]
    cols = [F.col("member_key").alias(key)]
    if ident:
        cols.append(F.col("member_id").alias(ident))
    cols.append(F.col("member_name").alias(name))
    return members.where(F.col("dimension") == dimension).select(*cols)


def name_lookup(members: DataFrame) -> DataFrame:
    """(dimension, match_name, member_key): one key per name stripped of U+0020.

    A name on several members resolves to the one with the lowest numeric
    id (then the lowest id text), so lookups never fan out.
    """
    ranked = members.select(
        "dimension",
        strip_spaces(F.col("member_name")).alias("match_name"),
        "member_key",
        F.struct(
            F.col("member_id").try_cast("bigint").isNull(),
            F.col("member_id").try_cast("bigint"),
            F.col("member_id"),
        ).alias("_rank"),
    ).where(F.col("match_name").isNotNull())
    return ranked.groupBy("dimension", "match_name").agg(
        F.min_by("member_key", "_rank").alias("member_key")
    )


def member_display_names(members: DataFrame) -> DataFrame:
    """(dimension, member_key, display_name): name stripped of U+0020, 'Unknown' for '-1'."""
    return members.select(
        "dimension",
        "member_key",
        F.when(F.col("member_key") == F.lit(UNKNOWN_KEY), F.lit(UNKNOWN_NAME))
        .otherwise(strip_spaces(F.col("member_name")))
        .alias("display_name"),
    )
