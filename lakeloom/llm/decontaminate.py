"""Benchmark decontamination by pigeonhole edit matching.

An item that occurs in a document with at most ``e`` edits, split into
``e + 1`` pieces, leaves at least one piece untouched. So every piece is looked
up exactly, all at once with an Aho-Corasick automaton, and only around a hit
is the edit distance worked out, with Myers' bit-parallel method: one machine
step per text character, whatever the item's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import checkpointed, map_rows
from lakeloom.operators.joins import broadcast_if_bounded

MATCHES = {"doc_id": "long", "item_id": "long", "edits": "int", "start": "long", "end": "long"}
GRAM = 5
# Characters of benchmark text in one automaton, so what each task holds is bounded.
BLOCK_CHARS = 1_000_000


def normalise(text: str) -> str:
    """Lower case, white space runs as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, max_edits: int) -> list[tuple[int, str]]:
    """``max_edits + 1`` consecutive (offset, piece) parts of nearly equal length."""
    cuts = [i * len(item) // (max_edits + 1) for i in range(max_edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def letter_masks(item: str) -> dict[str, int]:
    """Per character, a bit for each position of ``item`` that holds it."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(item):
        masks[ch] = masks.get(ch, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str, anchored: bool = False) -> tuple[int, int]:
    """Least edits between the item and a part of ``text``, and where that part
    ends (the first such end). ``anchored``: the part starts where ``text`` does."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    more, less, edits = full, 0, length
    best, end = length, 0
    for i, ch in enumerate(text, 1):
        same = masks.get(ch, 0)
        vertical = same | less
        across = (((same & more) + more) ^ more) | same
        up = less | ~(across | more)
        down = more & across
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
            if edits < best:
                best, end = edits, i
        up = up << 1 | anchored
        down <<= 1
        more = (down | ~(vertical | up)) & full
        less = up & vertical & full
    return best, end


class ItemMatcher:
    """Benchmark items compiled for search: the piece automaton and, per item,
    its id, text, edit budget and letter masks."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, t, int(len(t) * error_rate), letter_masks(t)) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, max_edits, _) in enumerate(self.items):
            for offset, piece in pieces(text, max_edits):
                places.setdefault(piece, []).append((n, offset + len(piece) - 1))
        self.grams = [[t[i : i + GRAM] for i in range(len(t) - GRAM + 1)] for _, t, _, _ in self.items]
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def may_hold(self, n: int, text: str) -> bool:
        """Whether enough short runs of an item are in ``text``: an edit breaks ``GRAM`` of them at most."""
        grams, max_edits = self.grams[n], self.items[n][2]
        return sum(gram in text for gram in grams) >= len(grams) - GRAM * max_edits

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of each item's best match in normalised ``text``."""
        starts: dict[int, set[int]] = {}
        for last, found in self.automaton.iter(text):
            for n, offset in found:
                starts.setdefault(n, set()).add(last - offset)
        for n, places in starts.items():
            item_id, item, max_edits, masks = self.items[n]
            best = (max_edits + 1, 0)
            reach = len(item) + max_edits
            begin, stop = 0, -1
            for place in [*sorted(places), len(text) + 2 * reach]:
                if place - max_edits > stop:  # the windows so far end before this one
                    if stop >= 0 and self.may_hold(n, text[begin:stop]):
                        edits, end = best_match(masks, len(item), text[begin:stop])
                        best = min(best, (edits, begin + end))
                    begin = max(0, place - max_edits)
                stop = place + reach
            edits, end = best
            if edits <= max_edits:
                before = text[max(0, end - reach) : end][::-1]
                _, length = best_match(letter_masks(item[::-1]), len(item), before, anchored=True)
                yield item_id, edits, end - length, end


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, min_chars: int = 25) -> DataFrame:
    """One row per document and benchmark item that occurs in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Both texts are compared in lower case with single spaces, and an
    item may differ by ``error_rate`` edits per character. Returns doc_id, item_id,
    edits (the least), and the start and end of that match in the normalised text.

    Null and empty texts match nothing; null ids are reported as null. Items of fewer than ``min_chars``
    characters say nothing about a leak and are left out. Repeated items give one
    row; of equally good places the first is reported. The items are searched in
    blocks of bounded size, so the benchmark may grow; each block reads the
    documents once.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = [(r["item_id"], t) for r in rows if len(t := normalise(r["text"])) >= min_chars]
        texts.sort(key=lambda item: item[1])  # ids may be null
        shared = spark.sparkContext.broadcast(texts)

        def search(rows: Iterator[tuple], shared=shared) -> Iterator[tuple]:
            if not shared.value:
                return
            matcher = ItemMatcher(shared.value, error_rate)
            for doc_id, text in rows:
                if text:
                    for match in matcher.matches(normalise(text)):
                        yield doc_id, *match

        part = map_rows(docs.select("doc_id", "text"), search, MATCHES)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay."""
    leaks = checkpointed(benchmark_matches(docs, benchmark, error_rate).select("doc_id").distinct())
    return docs.join(broadcast_if_bounded(leaks), "doc_id", "left_anti")
