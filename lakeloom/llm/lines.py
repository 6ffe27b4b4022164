"""Lines that a site repeats over its pages, and two uses of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import map_rows, stored
from lakeloom.operators.joins import broadcast_if_bounded, is_bounded

WORD_BREAKS = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"


def line_key(line: Column) -> Column:
    """Hash of a line in lower case, without the spaces around it."""
    return F.xxhash64(F.lower(F.trim(line)))


def page_key(docs: DataFrame) -> Column:
    """Hash of a row's whole text and its host; copies within a host share it."""
    return F.xxhash64("text", docs["host"].isNull(), "host")


def distinct_pages(docs: DataFrame, lines: Column) -> DataFrame:
    """(host, page, lines) once for each distinct whole text of a host.

    However many copies a text has, they are one page: otherwise its own lines
    would look like the site's. Copies are merged map-side.
    """
    return docs.select("host", page_key(docs).alias("page"), lines.alias("lines")).groupBy("host", "page").agg(F.first("lines").alias("lines"))


def line_counts(docs: DataFrame) -> DataFrame:
    """(host, line, n): on how many distinct pages of its host each line is.

    Each page counts once per line, blank lines never. Counts are summed
    map-side, so a hot host or line shuffles one row per task.
    """
    keys = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), line_key))
    return distinct_pages(docs, keys).select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))


def repeated_lines(docs: DataFrame, min_pages: int, ratio: float) -> DataFrame:
    """(host, lines): the keys of lines on at least ``min_pages`` of a host's distinct
    pages and on more than ``ratio`` of them.

    ``docs`` has host and text. A host's list is short by its meaning: at most the
    lines of an average page divided by ``ratio``.
    """
    pages = docs.select("host", page_key(docs).alias("page")).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    common = line_counts(docs).where(F.col("n") >= min_pages)
    return (
        common.join(broadcast_if_bounded(pages), common["host"].eqNullSafe(pages["host"]))
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy(common["host"])
        .agg(F.collect_list("line").alias("lines"))
    )


def with_repeated_lines(docs: DataFrame, min_pages: int, ratio: float) -> DataFrame:
    """``docs`` with the keys of its host's repeated lines in ``_repeated`` (or null)."""
    found = repeated_lines(docs.select("host", "text"), min_pages, ratio).select(
        F.col("host").alias("_host"), F.col("lines").alias("_repeated")
    )
    small = is_bounded(found.select(F.explode("_repeated")))
    return docs.join(F.broadcast(found) if small else found, docs["host"].eqNullSafe(found["_host"]), "left").drop("_host")


def drop_site_boilerplate(docs: DataFrame, min_pages: int = 3, ratio: float = 0.1) -> DataFrame:
    """Take out of each text the lines that its site repeats.

    For every host, a line's frequency is the share of the host's pages that hold
    it; lines above ``ratio`` go, unless fewer than ``min_pages`` pages hold them (on
    a site of a few pages every line is frequent). Copies of a text count as one
    page. ``docs`` needs doc_id, host and text, and keeps all its rows and columns;
    text changes and ``lines_dropped`` is added. Lines are compared in lower case
    without surrounding spaces. Blank lines stay, a null text stays null with 0, and
    a null host is a host of its own.
    """
    lines = F.split("text", "\n")
    kept = F.when(F.col("_repeated").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("_repeated", line_key(x)))
    )
    return (
        with_repeated_lines(docs, min_pages, ratio)
        .withColumn("_kept", kept)
        .withColumn("lines_dropped", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size("_kept")))
        .withColumn("text", F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .drop("_kept", "_repeated")
    )


def text_features(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words inside three-word
    runs that occur more than once)."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at ASCII white space only
    if not words:
        return 0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0
    chars = len(text) - sum(map(text.count, WORD_BREAKS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeats = len(lines) - len(set(lines))
    covered = 0
    if len(words) > 3:
        ids: dict[bytes, int] = {}
        w = np.fromiter((ids.setdefault(x, len(ids)) for x in words), np.int64, len(words))
        runs = w[:-2] * len(ids) + w[1:-1]
        if len(ids) > 2_000_000:  # number the pairs anew, so that three words fit 63 bits
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(ids) + w[2:]
        order = np.argsort(runs, kind="stable")
        same = runs[order[1:]] == runs[order[:-1]]
        twice = np.zeros(len(words) + 1, np.int64)
        hit = np.zeros(len(runs), bool)
        hit[order[1:][same]] = True
        hit[order[:-1][same]] = True
        at = np.flatnonzero(hit)
        np.add.at(twice, at, 1)
        np.add.at(twice, np.minimum(at + 3, len(words)), -1)
        covered = int((np.cumsum(twice[:-1]) > 0).sum())
    return len(words), chars, sum(map(text.count, SYMBOLS)), repeats, covered


FEATURES = {
    "doc_id": "long",
    "page": "long",
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_chars": "long",
}


def shared_chars(docs: DataFrame, min_pages: int) -> DataFrame:
    """(page, shared): characters in lines that ``min_pages`` distinct pages of the host hold.

    A large host may share very many lines, so they are joined line by line and
    never gathered per host. Pages without such a line are left out.
    """
    shared = stored(line_counts(docs).where(F.col("n") >= min_pages).select("host", "line"), "shared_lines")
    parts = F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""),
        lambda x: F.struct(line_key(x).alias("line"), F.length(x).alias("chars")),
    )
    lines = distinct_pages(docs, parts).select("host", "page", F.explode("lines").alias("part"))
    small = broadcast_if_bounded(shared)
    same = lines["host"].eqNullSafe(small["host"]) & (F.col("part.line") == small["line"])
    return lines.join(small, same).groupBy("page").agg(F.sum("part.chars").alias("shared"))


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    min_pages: int = 5,
    max_removed_share: float = 0.5,
) -> DataFrame:
    """Text measures and a verdict for every row of ``docs`` (doc_id, host, text).

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_share`` of
    them inside three-word runs that the text repeats. Of the others, those are
    not ``kept`` that lose more than ``max_removed_share`` of their characters once the
    lines are removed that at least ``min_pages`` different texts of their host hold,
    however large the host is.

    Words are separated by ASCII white space. Null and empty texts have no words
    and fail. A null host is a host of its own; repeated rows each get a verdict.
    """

    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, page, text in rows:
            yield doc_id, page, *text_features(text), len(text or "")

    measured = map_rows(docs.select("doc_id", page_key(docs).alias("page"), "text"), measure, FEATURES)
    shared = stored(shared_chars(docs.select("host", "text"), min_pages), "shared_chars")
    share = F.coalesce(F.col("shared") / F.nullif(F.col("n_chars"), F.lit(0)), F.lit(0.0))
    return (
        measured.join(broadcast_if_bounded(shared), "page", "left")
        .withColumn("removed_share", share)
        .drop("page", "n_chars", "shared")
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= max_removed_share))
    )
