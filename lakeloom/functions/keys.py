"""Hashed surrogate keys.

A key is the lower-case hex MD5 of the key columns rendered as text and
joined by '-', with NULL rendered as 'Unknown'. When the joined text is
exactly 'Unknown' (a single NULL or 'Unknown' value) the key is the
sentinel '-1' that the Unknown member of every dimension carries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = "-1"
UNKNOWN_NAME = "Unknown"


def key_text(*cols: Column) -> Column:
    rendered = [F.coalesce(c.cast("string"), F.lit(UNKNOWN_NAME)) for c in cols]
    return F.concat_ws("-", *rendered)


def surrogate_key(*cols: Column) -> Column:
    """MD5 surrogate key of ``cols``; '-1' when the key text is exactly 'Unknown'."""
    text = key_text(*cols)
    return F.when(text == F.lit(UNKNOWN_NAME), F.lit(UNKNOWN_KEY)).otherwise(F.md5(text))


def member_key(member_id: Column) -> Column:
    """Dimension key of a reference-list id: MD5 of the id, '-1' for the id '-1'."""
    return F.when(member_id == F.lit(UNKNOWN_KEY), F.lit(UNKNOWN_KEY)).otherwise(F.md5(member_id))
