"""SimHash fingerprints and the groups they form within a few differing bits.

Two fingerprints that differ in at most ``d`` of 64 bits, cut into ``d + 2`` blocks,
agree in at least two whole blocks. So each fingerprint is dealt to one bucket
per pair of blocks, and only bucket mates are compared. Inside a bucket a table
holds each fingerprint's distances to a set of fixed reference fingerprints (the
pivots). By the triangle inequality, two fingerprints whose distances to any
pivot differ by more than ``d`` are themselves more than ``d`` apart; such pairs are
dropped, and the bits of the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import checkpointed, connected_components, map_rows, stored
from lakeloom.operators.joins import broadcast_if_bounded

SEED = 42
HASH_SLICE = 1 << 15
N_PIVOTS = 16
#: Reference fingerprints: fixed, well spread 64-bit values.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i).encode(), SEED) for i in range(N_PIVOTS)], np.uint64)
# Fingerprints of one bucket that a task compares at once; larger buckets are split.
BUCKET_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash: each bit is set that more than half the shingle hashes have.

    A-Z are lower-cased; words are separated by ASCII white space; fewer words than
    a shingle takes are one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASH_SLICE):
        bits = np.unpackbits(hashes[i : i + HASH_SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and its fingerprint (the 64 bits as a signed long) for every row."""

    def compute(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (1 << 64) if value >> 63 else value

    return map_rows(docs.select("doc_id", "text"), compute, {"doc_id": "long", "fingerprint": "long"})


def links_between(values: np.ndarray, others: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(i, positions in ``others`` within ``max_bits`` of ``values[i]``), pivots first."""
    mine = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    table = np.bitwise_count(others[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    table, others = table[order], others[order]
    low = np.searchsorted(table[:, 0], mine[:, 0] - max_bits, "left")
    high = np.searchsorted(table[:, 0], mine[:, 0] + max_bits, "right")
    for i, (a, b) in enumerate(zip(low.tolist(), high.tolist(), strict=True)):
        near = a + np.flatnonzero(np.abs(table[a:b] - mine[i]).max(axis=1) <= max_bits)
        near = near[np.bitwise_count(others[near] ^ values[i]) <= max_bits]
        yield i, order[near]


def bucket_links(values: np.ndarray, others: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A spanning set of links between near values: as many as join the groups, not all pairs."""
    every = np.concatenate([values, others])
    group = np.arange(len(every))
    for i, near in links_between(values, others, max_bits):
        labels = np.unique(group[np.append(near + len(values), i)])
        if len(labels) > 1:
            for other in labels[1:].tolist():
                yield int(every[labels[0]]), int(every[other])
            group[np.isin(group, labels[1:])] = labels[0]


def near_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all of ``distinct(fingerprint)`` within ``max_bits`` of one another.

    A bucket that holds more rows than a task should compare at once is cut into
    parts, and every pair of parts is a bucket of its own, so that no task gathers a
    hot bucket and no pair is missed.
    """
    n_blocks = max_bits + 2
    cuts = [i * 64 // n_blocks for i in range(n_blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    pairs = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keys = F.array(*(F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    dealt = distinct.select("fingerprint", F.inline(keys))
    sizes = dealt.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1),
        lambda other: F.struct(
            F.least(F.col("part"), other).alias("low"), F.greatest(F.col("part"), other).alias("high")
        ),
    )
    mates = (
        dealt.join(sizes.withColumn("parts", parts), ["blocks", "bits"])
        .withColumn("part", part)
        .select("blocks", "bits", "fingerprint", "part", F.inline(cells))
    )
    bucket = ["blocks", "bits", "low", "high"]
    columns = [*bucket, "part", "fingerprint"]

    def link(rows: Iterator[tuple]) -> Iterator[tuple]:
        key, first, second = None, [], []

        def compare() -> Iterator[tuple]:
            values = np.array(first, np.int64).view(np.uint64)
            others = np.array(second, np.int64).view(np.uint64) if key[2] != key[3] else values
            for a, b in bucket_links(values, others, max_bits):
                yield a - (1 << 64) if a >> 63 else a, b - (1 << 64) if b >> 63 else b

        for *at, own_part, value in rows:
            if at != key:
                if key:
                    yield from compare()
                key, first, second = at, [], []
            (first if own_part == at[2] else second).append(value)
        if key:
            yield from compare()

    dealt_out = mates.repartition(*bucket).sortWithinPartitions(*bucket).select(*columns)
    return map_rows(dealt_out, link, {"a": "long", "b": "long"})


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links lead to. Equal fingerprints count
    once in the search, so a hot group of copies costs one row. Null and empty texts
    have the fingerprint 0 and link like any other; repeated rows are all returned.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = near_links(first.select("fingerprint"), max_bits)
    ids = first.select(F.col("fingerprint").alias("a"), F.col("first").alias("first_a"))
    others = first.select(F.col("fingerprint").alias("b"), F.col("first").alias("first_b"))
    named = links.distinct().join(ids, "a").join(others, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    groups = connected_components(named).withColumnRenamed("node", "first")
    labels = checkpointed(
        first.join(groups, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    )
    return found.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the members of near-duplicate groups that have a larger doc_id
    than the group's first document; all columns stay."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(broadcast_if_bounded(later), "doc_id", "left_anti")
