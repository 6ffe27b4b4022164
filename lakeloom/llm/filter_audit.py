"""What each text filter removes, for every order in which the filters could run.

Five filters are judged on every document on its own: few words, repeated words,
many capitals, symbols, and a text that an earlier document has too. Which of them a document
fails is a mask of five bits. The counts of masks in each part of the corpus
say all there is to know about any order, so the documents are read for the masks only.

Only the last filter compares documents. Most texts are unique, and a counting Bloom
filter shows that without moving them: every text adds one to a few cells, the tasks' counts
are merged, and a text with a cell to itself has no copy. Only the other texts are
shuffled, to find the smallest id of each by full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import map_rows, stored

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(5))

#: Cells of the Bloom filter that a text counts in, and cells made for each text.
CELLS_USED = 3
CELLS_PER_TEXT = 12
# One bit per cell is sent to the tasks. With more texts than fit, more of them are compared in full.
MOST_CELLS = 1 << 30
# Cells that one task merges.
RANGE_CELLS = 1 << 20

NOT_CAPITAL = bytes(set(range(256)) - set(range(ord("A"), ord("Z") + 1)))
SYMBOL = b"#$%&*|"


def own_mask(data: bytes, n_chars: int) -> int:
    """The filters that a text fails by itself."""
    words = data.split()
    mask = SHORT if len(words) < 200 else 0
    if 100 * len(set(words)) < 50 * len(words):
        mask |= REPETITIVE
    if 100 * len(data.translate(None, NOT_CAPITAL)) > 2 * n_chars:
        mask |= CAPITALS
    if len(data.translate(None, SYMBOL)) < len(data):
        mask |= SYMBOLS
    return mask


def cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """The cells of each 64-bit text hash: one row per text."""
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
    return (low[:, None] + np.arange(CELLS_USED, dtype=np.uint64) * (high[:, None] | np.uint64(1))) % np.uint64(n_cells)


def shared_cells(hashes: DataFrame, n_cells: int) -> np.ndarray:
    """The merged Bloom filter, as one bit per cell: whether texts counted in it twice or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used, times = np.unique(cells(batch.column(0).to_numpy().view(np.uint64), n_cells), return_counts=True)
            starts = np.flatnonzero(np.diff(used // RANGE_CELLS, prepend=-1.0)) if len(used) else []
            parts = [(int(used[a]) // RANGE_CELLS, used[a:b], times[a:b]) for a, b in zip(starts, [*starts[1:], len(used)])]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([p for p, _, _ in parts], pa.int32()),
                "cells": pa.array([(c % RANGE_CELLS).astype(np.uint32).tobytes() for _, c, _ in parts], pa.binary()),
                "times": pa.array([np.minimum(t, 2).astype(np.uint8).tobytes() for _, _, t in parts], pa.binary()),
            })

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = None, np.zeros(RANGE_CELLS, np.uint8)

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "shared": [np.packbits(counts > 1).tobytes()]})

        for batch in batches:
            for here, used, times in zip(*(column.to_pylist() for column in batch.columns)):
                if here != part:
                    if part is not None:
                        yield merged()
                    part, counts[:] = here, 0
                used = np.frombuffer(used, np.uint32)
                counts[used] = np.minimum(counts[used] + np.frombuffer(times, np.uint8), 2)
        if part is not None:
            yield merged()

    counted = hashes.mapInArrow(count, "part int, cells binary, times binary")
    parts = counted.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, shared binary")
    shared = np.zeros((n_cells // RANGE_CELLS, RANGE_CELLS // 8), np.uint8)
    for row in parts.toLocalIterator():  # MOST_CELLS / 8 bytes at most
        shared[row["part"]] = np.frombuffer(row["shared"], np.uint8)
    return shared.ravel()


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, source and the mask of failed filters of every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    wanted = -(-CELLS_PER_TEXT * docs.count() // RANGE_CELLS) * RANGE_CELLS
    n_cells = max(RANGE_CELLS, min(MOST_CELLS, wanted))
    sent = docs.sparkSession.sparkContext.broadcast(shared_cells(rows.select("hash"), n_cells))

    def judge(found: Iterator[tuple]) -> Iterator[tuple]:
        shared = sent.value
        for doc_id, part, text, value in found:
            places = cells(np.array([value], np.int64).view(np.uint64), n_cells)[0].tolist()
            repeats = all(shared[place >> 3] & (128 >> (place & 7)) for place in places)
            yield doc_id, part, own_mask(text.encode(), len(text)), value, text if repeats else None

    judged = stored(
        map_rows(rows, judge, {"doc_id": "long", "part": "string", "mask": "int", "hash": "long", "text": "string"}),
        "filter_audit/judged",
    )
    # Grouping compares whole texts. The id and hash of each text's first document then meet the
    # other rows, so a text with very many copies is joined as one row.
    first = judged.where("text is not null").groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("hash").alias("hash"))
    first = first.select("doc_id", "hash", F.lit(True).alias("is_first"))
    is_copy = F.col("maybe_copy") & F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return (
        judged.select("doc_id", "part", "mask", "hash", F.col("text").isNotNull().alias("maybe_copy"))
        .join(first, ["doc_id", "hash"], "left")
        .select("doc_id", "part", F.col("mask").bitwiseOR(F.when(is_copy, COPY).otherwise(0)).alias("mask"))
    )


def order_steps(part: str, masks: list[tuple]) -> Iterator[tuple]:
    """One row per order of the filters and step in it, from a part's (mask, documents, good, toxic)."""
    kept = {  # documents, good and toxic ones left after a set of filters
        removed: [sum(m[i] for m in masks if not m[0] & removed) for i in (1, 2, 3)] for removed in range(1 << len(FILTERS))
    }
    n_orders = len(list(permutations(FILTERS)))
    fails, alone, credit = {}, {}, {}
    for i, name in enumerate(FILTERS):
        failing = [(mask, n) for mask, n, _, _ in masks if mask >> i & 1]
        fails[name] = sum(n for _, n in failing)
        alone[name] = sum(n for mask, n in failing if mask == 1 << i)
        # Each of the filters that a document fails removes it in an equal share of the orders.
        credit[name] = sum(n * (n_orders // mask.bit_count()) for mask, n in failing)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | 1 << FILTERS.index(name)
            removed, good, toxic = (x - y for x, y in zip(kept[before], kept[after]))
            yield (part, "".join(order), step, kept[after][0], removed, fails[name] - removed, alone[name], good, toxic, credit[name])
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each part of ``docs``, at each step of each order of the filters.

    ``docs`` has doc_id, text and source (the part); ``labels`` has doc_id, quality and toxic. The filters are
    A: under 200 words; B: fewer than half of the words are different; C: over 2% capitals A-Z; D: any of ``#$%&*|``;
    E: the same text as a document with a smaller id, removed or not. Words are separated by ASCII white space.

    One row per part, filter_order and step, with the counts kept (after the step), removed (by it), redundant (failing
    its filter but removed before), unique_fails (failing no other filter), good_lost and toxic_lost (removed
    documents of quality 1, or toxic) and shapley (removed by its filter, summed over all orders).

    A null text counts as empty and a null source as the part "". A row without an id is no copy and
    has no label. Rows that repeat an id are documents of their own, and no copies of each other. Labels that repeat an id
    count as good or toxic if one of them says so. No documents give no rows. Further columns are ignored.
    """
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = (
        failed_filters(docs)
        .join(labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    )
    # A part has 32 masks at most.
    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def expand(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, masks in rows:
            yield from order_steps(part, [tuple(m.values()) for m in masks])

    return map_rows(per_part, expand, {"part": "string", "filter_order": "string", "step": "int"} | dict.fromkeys(names, "long"))
