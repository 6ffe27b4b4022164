"""Passages that earlier documents hold already, found by merging suffix orders.

A passage counts as repeated when ``WINDOW`` bytes of it also start in a document
with a smaller id. Sorting every suffix of a corpus in one place is out of reach,
so the work is dealt out in a way that keeps equal windows together:

1. Of each window's 24-byte runs the one with the least hash is its anchor. Equal
   windows have equal anchors, and neighbouring windows mostly share one, so a text
   falls into short strings of windows with one anchor.
2. The texts are packed into blocks of a few MB. Only anchors that two documents share
   matter. They are found from each block's distinct hashes alone, and only their strings are
   sent on, equal ones once for each block.
3. In each bucket of anchors the strings form shards. Every shard is suffix-sorted
   by itself and gives its Burrows-Wheeler transform. The transforms are merged by
   refining their interleave: each round orders the rows by one more character,
   which it reads off the transforms, and so finds where common prefixes end. After
   ``WINDOW`` rounds the rows of one interval are the places of one repeated window.
4. Each block gets the first owner of its windows back and takes out the repeated bytes.

An anchor may have any number of different strings around it, such as a short line
that stands between other text in every document. Beyond ``ANCHOR_BYTES`` its
windows are dealt out and merged one by one, by their own hash, so no task holds them together.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import map_rows, stored
from lakeloom.operators.joins import broadcast_if_bounded

WINDOW = 50
ANCHOR = 24
SHARD_BYTES = 1 << 18
# Bytes of strings around one anchor at most, and of those that are merged together.
ANCHOR_BYTES = 1 << 20
CELL_BYTES = 1 << 20
# Bytes of text whose anchors are compared together, on average, and that are packed together.
TEXT_CELL_BYTES = 8 << 20
BLOCK_BYTES = 2 << 20
MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
# Rounds of merging after which rows that are alone in their interval are left out.
SIEVE_ROUNDS = 8
# Rows without an id get one from their text, below this and so before all others.
UNNAMED = np.iinfo(np.int64).min + (1 << 40)

BLOCK = {"block": "long", "ids": "binary", "sizes": "binary", "copies": "binary", "data": "binary", "n_bytes": "long"}


def window_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, number of windows) of each string of windows with one anchor."""
    size = len(data) - WINDOW + 1
    if size < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    least = words[:-16] * MULTIPLIERS[0] ^ (words[8:-8] + MULTIPLIERS[2]) * MULTIPLIERS[1]
    least = (least ^ least >> np.uint64(31)) * MULTIPLIERS[2] ^ words[16:] * MULTIPLIERS[1]
    least = (least ^ least >> np.uint64(29)) * MULTIPLIERS[0]
    least ^= least >> np.uint64(32)
    reach, wanted = 1, WINDOW - ANCHOR + 1
    while reach < wanted:  # least of ever longer runs of hashes
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts], starts, np.diff(np.append(starts, size))


def cell_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The bucket of each hash; its lower half says nothing about it."""
    return ((hashes ^ hashes >> np.uint64(29)) * MULTIPLIERS[1] >> np.uint64(33)) % np.uint64(cells)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, for every i in turn."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Block:
    """Some documents' texts end to end, with the anchors of their windows.

    ``keys`` are the distinct anchors in order of their cells, ``key`` is each string's place among them.
    """

    def __init__(self, ids: bytes, data: bytes, n_bytes: int, sizes: bytes, copies: bytes, cells: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.data = pa.decompress(data, n_bytes, "zstd", asbytes=True) if n_bytes else b""
        self.copies = np.frombuffer(copies, bool)
        self.sizes = np.frombuffer(sizes, np.int64)
        self.ends = np.cumsum(np.where(self.copies, 0, self.sizes))
        found, at = [window_anchors(b"")], 0
        for end in self.ends.tolist():
            anchor, start, count = window_anchors(self.data[at:end])
            found.append((anchor, start + at, count))
            at = end
        anchor, self.start, self.count = map(np.concatenate, zip(*found, strict=True))
        self.doc = np.searchsorted(self.ends, self.start, "right")
        keys, key, self.uses = np.unique(anchor, return_inverse=True, return_counts=True)
        cell = cell_of(keys, cells)
        order = np.argsort(cell, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        self.keys, self.uses, self.key = keys[order], self.uses[order], place[key]
        self.key_ends = np.searchsorted(cell[order], np.arange(cells + 1))

    def shared_strings(self, flags: list[bytes], cells: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """(distinct strings, their anchors, their cells) around anchors that documents share, in order of the cells.

        ``flags`` has what ``shared_anchors`` found, for every cell in turn. Keeps the strings' places in the block: the
        document in ``doc``, first window in ``start``, their number in ``count`` and the string in ``string``.
        """
        lengths = np.diff(self.key_ends)
        bits = [np.unpackbits(np.frombuffer(f, np.uint8), count=2 * n).reshape(2, n) for f, n in zip(flags, lengths[lengths > 0].tolist(), strict=True)]
        shared, crowded = np.concatenate([np.zeros((2, 0), np.uint8), *bits], axis=1).astype(bool)
        first, last = np.full(len(self.keys), len(self.ids)), np.full(len(self.keys), -1)
        np.minimum.at(first, self.key, self.doc)
        np.maximum.at(last, self.key, self.doc)
        wanted = (shared | (first < last))[self.key]
        doc, start, count, key = self.doc[wanted], self.start[wanted], self.count[wanted], self.key[wanted]
        pieces = np.where(crowded[key], count, 1)  # strings of a crowded anchor fall into single windows
        single = np.repeat(crowded[key], pieces)
        self.start, self.doc, key = ranges(start, pieces), np.repeat(doc, pieces), np.repeat(key, pieces)
        self.count = np.where(single, 1, np.repeat(count, pieces))
        seen: dict[bytes, int] = {}
        spans = zip(self.start.tolist(), (self.start + self.count + WINDOW - 1).tolist(), strict=True)
        number = np.array([seen.setdefault(self.data[a:b], len(seen)) for a, b in spans], np.int64)
        strings = list(seen)
        anchors, alone = np.empty(len(strings), np.uint64), np.empty(len(strings), bool)
        anchors[number], alone[number] = self.keys[key], single
        for i in np.flatnonzero(alone).tolist():
            anchors[i] = int.from_bytes(hashlib.blake2b(strings[i], digest_size=8).digest(), "little")
        cell = cell_of(anchors, cells)
        order = np.argsort(cell, kind="stable")
        place = np.empty(len(strings), np.int64)
        place[order] = np.arange(len(strings))
        self.string = place[number]
        return [strings[i] for i in order.tolist()], anchors[order], cell[order]


def packed_texts(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, size, is_copy, data) in blocks of about ``BLOCK_BYTES``; copies leave their data out."""

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        ids, sizes, copies, data, held = [], [], [], [], 0

        def block() -> tuple:
            number = int.from_bytes(os.urandom(8), "little", signed=True)
            text = b"".join(data)
            packed = pa.compress(text, "zstd", asbytes=True)
            return number, np.array(ids, np.int64).tobytes(), np.array(sizes, np.int64).tobytes(), bytes(copies), packed, len(text)

        for doc_id, size, is_copy, text in rows:
            ids.append(doc_id)
            sizes.append(size)
            copies.append(is_copy)
            data.append(text or b"")
            held += len(data[-1]) + 32
            if held > BLOCK_BYTES:
                yield block()
                ids, sizes, copies, data, held = [], [], [], [], 0
        if ids:
            yield block()

    return map_rows(texts, pack, BLOCK)


def shared_anchors(blocks: DataFrame, cells: int, anchor_bytes: int) -> DataFrame:
    """(block, flags): for each cell in turn two bits for every anchor of the block, whether
    another block holds it too and whether more than ``anchor_bytes`` of strings are around it."""

    def hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, ids, sizes, copies, data, n_bytes in rows:
            block = Block(ids, data, n_bytes, sizes, copies, cells)
            low, uses = block.keys.astype(np.uint32), np.minimum(block.uses, 65535).astype(np.uint16)
            for i, (a, b) in enumerate(zip(block.key_ends[:-1].tolist(), block.key_ends[1:].tolist(), strict=True)):
                if a < b:
                    yield i, number, low[a:b].tobytes(), uses[a:b].tobytes()

    def repeated(rows: Iterator[tuple]) -> Iterator[tuple]:
        for cell, members in by_cell(rows):
            every = np.concatenate([np.frombuffer(m[1], np.uint32) for m in members])
            uses = np.concatenate([np.frombuffer(m[2], np.uint16) for m in members]).astype(np.int64)
            order = np.argsort(every)
            value = every[order]
            starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
            sizes = np.diff(np.append(starts, len(every)))
            found = np.empty((2, len(every)), bool)
            found[:, order] = np.repeat([sizes > 1, np.add.reduceat(uses[order], starts) * WINDOW > anchor_bytes], sizes, axis=1)
            at = 0
            for number, some, _ in members:
                yield number, cell, np.packbits(found[:, at : at + len(some) // 4]).tobytes()
                at += len(some) // 4

    dealt = map_rows(blocks, hashes, {"cell": "int", "block": "long", "anchors": "binary", "uses": "binary"})
    ordered = dealt.repartition("cell").sortWithinPartitions("cell")
    return map_rows(ordered, repeated, {"block": "long", "cell": "int", "flags": "binary"})


def by_cell(rows: Iterator[tuple]) -> Iterator[tuple[int, list[tuple]]]:
    """Each cell with its rows, which stand together."""
    cell, members = None, []
    for here, *row in rows:
        if here != cell and members:
            yield cell, members
            members = []
        cell = here
        members.append(tuple(row))
    if members:
        yield cell, members


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Rotations of ``text`` in order of at least their first ``WINDOW + 1`` bytes."""
    around = np.resize(text, len(text) + 7)  # the text again after its end
    rank = np.ndarray((len(text),), ">u8", around, 0, (1,)).astype(np.uint64)
    depth = 8
    while True:
        order = np.argsort(rank)
        value = rank[order]
        ids = np.empty(len(text), np.uint64)
        ids[order] = np.concatenate([[0], np.cumsum(value[1:] != value[:-1])])
        if depth > WINDOW or ids.max() == len(text) - 1:
            return order
        rank = ids << np.uint64(32) | np.roll(ids, -depth)
        depth *= 2


def merge_transforms(transforms: list[np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows in merged order, starts of the intervals with ``WINDOW`` bytes in common) for the ``wanted`` rows.

    A row is a place in the joined transforms. Each round reads the byte before every
    row, orders the rows by it, and steps each row back by that byte within its own
    shard (the last-to-first mapping); the shards' own orders are never sorted anew. The rows start
    ``WINDOW`` steps after the wanted ones. Rows that are alone in their interval stay so and are left out.
    """
    joined = np.concatenate(transforms)
    back, ahead, base = np.empty(len(joined), np.int32), np.empty(len(joined), np.int32), 0
    for t in transforms:
        ahead[base : base + len(t)] = base + np.argsort(t, kind="stable")
        base += len(t)
    back[ahead] = np.arange(len(joined), dtype=np.int32)
    rows, steps = wanted, WINDOW
    while steps:
        if steps & 1:
            rows = ahead[rows]
        steps >>= 1
        if steps:
            ahead = ahead[ahead]
    interval = np.zeros(len(rows), np.int32)
    for done in range(1, WINDOW + 1):
        before = joined[rows]
        order = np.argsort(before, kind="stable")
        byte, interval, rows = before[order], interval[order], back[rows[order]]
        new = np.ones(len(rows), bool)
        new[1:] = (byte[1:] != byte[:-1]) | (interval[1:] != interval[:-1])
        if done % SIEVE_ROUNDS == 0:
            several = ~(new & np.append(new[1:], True))
            rows, new = rows[several], new[several]
        interval = np.cumsum(new, dtype=np.int32)
    return rows, np.flatnonzero(new)


def first_owners(strings: list[bytes], owners: list[int]) -> np.ndarray:
    """For every window of every string in turn, the smallest owner of a string that holds it."""
    shards: list[list[int]] = [[]]
    size = 0
    for i, s in enumerate(strings):
        if size > SHARD_BYTES:
            shards.append([])
            size = 0
        shards[-1].append(i)
        size += len(s) + 1
    orders, transforms, places, whose, base = [], [], [], [], 0
    for members in shards:
        text = np.frombuffer(b"\0".join(strings[i] for i in members) + b"\0", np.uint8)
        order = suffix_order(text)
        orders.append(order + base)
        transforms.append(text[order - 1])
        lengths = np.array([len(strings[i]) + 1 for i in members])
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))  # bytes to the string's end, and its mark
        places.append(left > WINDOW)
        whose.append(np.repeat(np.array([owners[i] for i in members], np.int64), lengths))
        base += len(text)
    position, whole, first = np.concatenate(orders), np.concatenate(places), np.concatenate(whose)
    rows, starts = merge_transforms(transforms, np.flatnonzero(whole[position]).astype(np.int32))
    if len(rows):
        found = position[rows]
        first[found] = np.repeat(np.minimum.reduceat(first[found], starts), np.diff(np.append(starts, len(rows))))
    return first[whole]


def earlier_windows(blocks: DataFrame, cells: int, cell_bytes: int) -> DataFrame:
    """(block, cell, firsts): the first owner of every window in the block's shared strings, in their order."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, ids, sizes, copies, data, n_bytes, flags in rows:
            block = Block(ids, data, n_bytes, sizes, copies, cells)
            strings, anchors, cell = block.shared_strings(flags or [], cells)
            owners = np.full(len(strings), np.iinfo(np.int64).max)
            np.minimum.at(owners, block.string, block.ids[block.doc])
            lengths = np.array([len(s) for s in strings], np.int64)
            ends = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(strings)) if strings else []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                text = b"".join([anchors[a:b].tobytes(), owners[a:b].tobytes(), lengths[a:b].tobytes(), *strings[a:b]])
                yield int(cell[a]), number, int(b - a), len(text), pa.compress(text, "zstd", asbytes=True)

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        for cell, members in by_cell(rows):
            seen: dict[bytes, int] = {}
            numbers, anchors, owners = [], [], []
            for _, n, size, packed in members:
                text = pa.decompress(packed, size, "zstd", asbytes=True)
                anchor, owner, length = np.frombuffer(text, np.int64, 3 * n).reshape(3, n)
                ends = (24 * n + np.cumsum(length)).tolist()
                spans = zip([24 * n, *ends], ends, strict=False)
                numbers.append(np.array([seen.setdefault(text[a:b], len(seen)) for a, b in spans]))
                anchors.append(anchor)
                owners.append(owner)
            every, strings = np.concatenate(numbers), list(seen)
            anchor, owner = np.empty(len(strings), np.int64), np.full(len(strings), np.iinfo(np.int64).max)
            anchor[every] = np.concatenate(anchors)
            np.minimum.at(owner, every, np.concatenate(owners))
            counts = np.array([len(s) for s in strings]) - WINDOW + 1
            starts = np.cumsum(counts) - counts
            # A string alone with its anchor shares its windows with its own copies only.
            firsts = np.repeat(owner, counts)
            order = np.argsort(anchor, kind="stable")
            new = np.concatenate([[True], anchor[order][1:] != anchor[order][:-1]])
            several = ~(new & np.append(new[1:], True))
            order, new = order[several], new[several]
            batch, held = [], 0
            for i, begins in zip([*order.tolist(), None], [*new.tolist(), True], strict=True):
                if batch and begins and (held > cell_bytes or i is None):
                    firsts[ranges(starts[batch], counts[batch])] = first_owners([strings[j] for j in batch], owner[batch].tolist())
                    batch, held = [], 0
                if i is not None:
                    batch.append(i)
                    held += len(strings[i])
            for (number, *_), mine in zip(members, numbers, strict=True):
                found = firsts[ranges(starts[mine], counts[mine])]
                yield number, cell, len(found), pa.compress(found.tobytes(), "zstd", asbytes=True)

    dealt = map_rows(blocks, cut, {"cell": "int", "block": "long", "n": "long", "size": "long", "strings": "binary"})
    ordered = dealt.repartition("cell").sortWithinPartitions("cell")
    return map_rows(ordered, search, {"block": "long", "cell": "int", "n": "long", "firsts": "binary"})


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """What remains of every row of ``docs`` (doc_id, text) without repeated passages.

    Each byte goes that lies in ``WINDOW`` bytes which also start in a document with a
    smaller doc_id; all is judged on the texts as given, and windows never cross
    documents. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 (of the rest) and kept (the rest, as UTF-8 bytes).

    A null doc_id sorts before all others: such rows stay whole, and later documents
    lose what these hold. Null texts count as empty; texts shorter than a window stay whole. Whole copies
    of an earlier text are found by their digest and take no part in the search.
    """
    unnamed = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) + F.lit(UNNAMED - (1 << 40))
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc_id"), data.alias("data"))
    texts = texts.withColumn("digest", F.when(F.length("data") >= WINDOW, F.unhex(F.md5("data"))))
    digests = texts.where("digest is not null").groupBy("digest")
    first = stored(digests.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied_texts")
    is_copy = F.coalesce((F.col("doc_id") > F.col("first")) & (F.col("doc_id") >= UNNAMED), F.lit(False))
    marked = texts.join(broadcast_if_bounded(first), "digest", "left").withColumn("is_copy", is_copy)
    blocks = stored(
        packed_texts(marked.select("doc_id", F.length("data").cast("long"), "is_copy", F.when(~F.col("is_copy"), F.col("data")))), "text_blocks"
    )
    cells = 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // TEXT_CELL_BYTES

    def per_block(found: DataFrame, *columns: str) -> DataFrame:
        """``found`` as one row for each block, in order of the cells."""
        listed = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("cell", *columns))).alias("_found"))
        return listed.select("block", *[F.col("_found")[c].alias(c) for c in columns])

    flags = stored(shared_anchors(blocks, cells, ANCHOR_BYTES), "shared_anchors")
    flagged = blocks.join(per_block(flags, "flags"), "block", "left").select(*BLOCK, "flags")
    firsts = stored(earlier_windows(flagged, cells, CELL_BYTES), "earlier_windows")

    def finish(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, ids, sizes, copies, data, n_bytes, flags, counts, found in rows:
            block = Block(ids, data, n_bytes, sizes, copies, cells)
            strings, _, _ = block.shared_strings(flags or [], cells)
            windows = np.array([len(s) for s in strings], np.int64) - WINDOW + 1
            unpacked = [pa.decompress(f, 8 * n, "zstd", asbytes=True) for f, n in zip(found or [], counts or [], strict=True)]
            owner = np.frombuffer(b"".join(unpacked), np.int64)
            owner = owner[ranges((np.cumsum(windows) - windows)[block.string], block.count)]
            mine = np.repeat(block.ids[block.doc], block.count)
            at = ranges(block.start, block.count)[(owner < mine) & (mine >= UNNAMED)]
            change = np.zeros(n_bytes + 1, np.int32)
            change[at] += 1
            change[at + WINDOW] -= 1
            gone = np.cumsum(change[:-1]) > 0
            text, start = np.frombuffer(block.data, np.uint8), 0
            for doc_id, size, is_copy, end in zip(block.ids.tolist(), block.sizes.tolist(), block.copies.tolist(), block.ends.tolist(), strict=True):
                here = gone[start:end]
                rest = text[start:end][~here].tobytes()
                runs = 1 if is_copy else int((here[1:] > here[:-1]).sum()) + int(here[:1].sum())
                named = doc_id if doc_id >= UNNAMED else None
                yield named, size, size - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest
                start = end

    kinds = {"doc_id": "long", "n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string", "kept": "binary"}
    return map_rows(flagged.join(per_block(firsts, "n", "firsts"), "block", "left"), finish, kinds)
