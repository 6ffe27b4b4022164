"""Language identification by prediction by partial matching.

Each language gets a context tree over bytes: for every context of up to three
bytes it holds how often each next byte followed. A text's code length under a
language is the sum of ``-log2 p(byte | context)``, where an unseen byte pays
the context's escape probability (method C: distinct successors over count
plus distinct successors) and is then coded by the next shorter context, down
to a uniform byte. The shortest code wins.

The statistics are frozen after fitting, so every path through the trees is
worked out once: a node for each kept context and, per node, the exact cost of
each next byte in each language. Scoring a byte is then two array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import map_rows

UNDETERMINED = "und"
PAD = b"\0\0\0"
SLICE = 1 << 20
SAMPLE_STEPS = 1_000_000


@dataclass
class ContextTrees:
    """Frozen trees: ``nodes`` maps the last three symbols to the deepest kept
    context, ``costs`` gives bits per (context, next symbol, language)."""

    languages: list[str]
    symbols: np.ndarray
    n_symbols: int
    nodes: np.ndarray
    costs: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits to code ``text`` under each language."""
        data = np.frombuffer(PAD + text.lower().encode("utf-8", "replace"), np.uint8)
        total = np.zeros(len(self.languages))
        for start in range(3, len(data), SLICE):
            s = self.symbols[data[start - 3 : start + SLICE]]
            context = (s[:-3] * self.n_symbols + s[1:-2]) * self.n_symbols + s[2:-1]
            total += self.costs[self.nodes[context] * self.n_symbols + s[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, its posterior probability); ``und`` and 0 without a letter."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def gram_counts(sample: DataFrame) -> DataFrame:
    """Counts of each run of four bytes per language over ``sample(lang, text)``."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals: dict[str, dict[int, int]] = {}
        for lang, text in rows:
            data = np.frombuffer(PAD + text.lower().encode("utf-8", "replace"), np.uint8).astype(np.int64)
            grams = ((data[:-3] * 256 + data[1:-2]) * 256 + data[2:-1]) * 256 + data[3:]
            mine = totals.setdefault(lang, {})
            for gram, n in zip(*(x.tolist() for x in np.unique(grams, return_counts=True)), strict=True):
                mine[gram] = mine.get(gram, 0) + n
        for lang, mine in totals.items():
            for gram, n in mine.items():
                yield lang, gram, n

    partial = map_rows(sample, count, {"lang": "string", "gram": "long", "n": "long"})
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def compile_trees(rows: list[tuple[str, int, int]], max_cells: int = 8_000_000) -> ContextTrees:
    """Trees from (language, run of four bytes, count) rows.

    ``max_cells`` bounds the model: contexts seen too rarely to fit are cut,
    which leaves their text to the next shorter context.
    """
    languages = sorted({lang for lang, _, _ in rows})
    index = {lang: i for i, lang in enumerate(languages)}
    lang = np.array([index[r[0]] for r in rows], np.int64)
    grams = np.array([r[1] for r in rows], np.int64)
    n = np.array([r[2] for r in rows], np.float64)
    seen = np.unique(grams & 255)
    symbols = np.zeros(256, np.int32)
    symbols[seen[seen > 0]] = np.arange(1, (seen > 0).sum() + 1)
    size, width = int(symbols.max(initial=0)) + 1, max(1, len(languages))
    a, b, c, d = (symbols[(grams >> shift) & 255].astype(np.int64) for shift in (24, 16, 8, 0))
    contexts = [np.zeros_like(c), c, b * size + c, (a * size + b) * size + c]

    totals = [np.bincount(x, n) if len(x) else np.zeros(1) for x in contexts]
    least = 2
    while sum(int((t >= least).sum()) for t in totals[1:]) * size * width > max_cells:
        least *= 2

    nodes = np.zeros((size, size, size), np.int32)
    previous = np.full((1, size, width), 1 / 256)
    kept_before = np.zeros(1, np.int64)
    tables, offset = [], 0
    for order, (context, total) in enumerate(zip(contexts, totals, strict=True)):
        kept = np.flatnonzero(total >= least) if order else np.zeros(1, np.int64)
        inside = np.isin(context, kept)
        counts = np.zeros((len(kept), size, width))
        np.add.at(counts, (np.searchsorted(kept, context[inside]), d[inside], lang[inside]), n[inside])
        shorter = previous[np.searchsorted(kept_before, kept % size ** (order - 1))] if order else previous
        distinct = (counts > 0).sum(axis=1, keepdims=True)
        whole = counts.sum(axis=1, keepdims=True) + distinct
        escape = np.where(whole > 0, distinct / np.maximum(whole, 1), 1.0)
        chance = np.where(counts > 0, counts / np.maximum(whole, 1), escape * shorter)
        rows_here = np.arange(offset, offset + len(kept), dtype=np.int32)
        if order == 0:
            nodes[:] = 0
        elif order == 1:
            nodes[:, :, kept] = rows_here
        elif order == 2:
            nodes[:, kept // size, kept % size] = rows_here
        else:
            nodes.reshape(-1)[kept] = rows_here
        tables.append(-np.log2(chance))
        offset, previous, kept_before = offset + len(kept), chance, kept
    costs = np.concatenate(tables).reshape(-1, width).astype(np.float32)
    return ContextTrees(languages, symbols, size, nodes.reshape(-1), costs)


def fit_trees(labelled: DataFrame, docs_per_language: int = 2000) -> ContextTrees:
    """Fit on about ``docs_per_language`` whole texts of each language, chosen by
    a hash of the id; ``labelled`` has doc_id, text and lang."""
    usable = labelled.where("text is not null and lang is not null").select("lang", "text", "doc_id")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return compile_trees([])
    share = F.create_map(
        *(F.lit(x) for lang, n in sizes.items() for x in (lang, int(SAMPLE_STEPS * min(1.0, docs_per_language / n))))
    )
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_STEPS)) < share[F.col("lang")]).drop("doc_id")
    return compile_trees([tuple(r) for r in gram_counts(chosen).collect()])


def detect_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with lang_pred and score, judged from the column text alone.

    Null texts and texts without a letter get ``und`` and 0; equal code lengths go to
    the language whose name sorts first. All rows and other columns stay, except
    that earlier columns of these two names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by compile_trees

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = model.value
        for texts in batches:
            found = [known.predict(text if isinstance(text, str) else None) for text in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    judged = docs.withColumn("_judged", judge("text"))
    return judged.withColumns({"lang_pred": F.col("_judged.lang_pred"), "score": F.col("_judged.score")}).drop("_judged")


def hold_out_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Predict every document's language from trees fitted on the other folds:
    documents whose id falls into fold 0 are held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    trees = fit_trees(docs.where(~held_out))
    found = detect_languages(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
