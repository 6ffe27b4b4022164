"""Nearest vectors by multi-index hashing of learned binary codes.

A vector's code holds one bit per axis: on which side of the sample's mean the vector
lies. The axes are principal axes, rotated so that the codes lose as little of the
vectors as they can. Two codes within a Hamming radius, cut into substrings, agree
in at least one substring up to that substring's share of the radius (the pigeonhole
principle). So each block of vectors is indexed by every substring, and a query
looks up the values around its own: that finds every code within the radius. The
vectors found are then compared in double precision.

The queries go to the vectors in blocks of bounded size, so no vector is moved
and a frequent vector gathers nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import stored

#: Vectors that the axes and the radius are learned from.
SAMPLE_ROWS = 8192
#: Sampled vectors whose true neighbours set the radius, and the share of them it must cover.
SAMPLE_QUERIES = 256
COVERAGE = 0.98
ROTATION_STEPS = 25
# Queries sent to every task at once; vectors indexed at once; pairs expanded and compared at once.
QUERY_ROWS = 1 << 15
BLOCK_ROWS = 1 << 14
PAIRS = 1 << 22
COMPARED_PAIRS = 1 << 15


def is_vector(column: str) -> Column:
    """Whether an array has a component other than zero and none null or non-finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(column, lambda x: x != 0)


@dataclass(frozen=True)
class Codes:
    """How to code vectors, and within how many bits their neighbours' codes lie."""

    centre: np.ndarray
    axes: np.ndarray
    radius: int

    @property
    def bits(self) -> int:
        return self.axes.shape[1]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        positive = (vectors - self.centre) @ self.axes > 0
        packed = np.zeros((len(vectors), 8), np.uint8)
        packed[:, : -(-self.bits // 8)] = np.packbits(positive, axis=1, bitorder="little")
        return packed.view("<u8").ravel()


def fit_codes(sample: np.ndarray, k: int) -> Codes:
    """Learn axes and radius from a sample of vectors (one per row).

    Neighbours within the sample are further apart than those in the whole table, so
    the radius that covers them is on the safe side.
    """
    centre = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(sample - centre, rowvar=False, bias=True).reshape(len(centre), -1))
    axes = axes[:, ::-1][:, :64]
    projected = (sample - centre) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))
    for _ in range(ROTATION_STEPS):  # the rotation that brings the vectors closest to their own signs
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    codes = Codes(centre, axes @ rotation, 0)
    values = codes.of(sample)
    apart = [0]
    for i in range(min(SAMPLE_QUERIES, len(sample))):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance, kind="stable")[: min(k, len(sample) - 1)]
        apart.extend(np.bitwise_count(values[near] ^ values[i]).tolist())
    return Codes(codes.centre, codes.axes, int(np.quantile(apart, COVERAGE, method="higher")))


@cache
def ball(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with at most ``radius`` of them set."""
    values = np.arange(1 << width, dtype=np.int64)
    return values[np.bitwise_count(values) <= radius]


def codes_within(codes: np.ndarray, queries: np.ndarray, bits: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions in ``queries``, positions in ``codes``) of all pairs within ``radius`` bits, each once.

    Substrings are about as long as it takes to number the codes. The radius + 1 differing bits
    that a pair would need to be missed are dealt to them: a substring dealt t bits is searched up to t - 1.
    """
    parts = -(-bits // max(1, min(16, int(len(codes)).bit_length() - 1)))
    edges = [bits * i // parts for i in range(parts + 1)]
    index = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        share = (radius + 1) * (i + 1) // parts - (radius + 1) * i // parts - 1
        if share >= 0:
            mask = (1 << (high - low)) - 1
            value = (codes >> np.uint64(low)).astype(np.int64) & mask
            order = np.argsort(value, kind="stable")
            starts = np.searchsorted(value[order], np.arange(mask + 2))
            index.append((np.uint64(low), np.uint64(mask), share, order, starts, ball(high - low, min(share, high - low))))
    step = max(1, PAIRS // max(len(codes), *(len(entry[-1]) for entry in index)))
    for at in range(0, len(queries), step):
        some = queries[at : at + step]
        for i, (low, mask, _, order, starts, around) in enumerate(index):
            wanted = ((some >> low) & mask).astype(np.int64)[:, None] ^ around
            first = starts[wanted]
            counts = starts[wanted + 1] - first
            query = np.repeat(np.arange(len(some)), counts.sum(axis=1))
            first, counts = first.ravel(), counts.ravel()
            row = order[np.arange(len(query)) + np.repeat(first - np.cumsum(counts) + counts, counts)]
            differing = some[query] ^ codes[row]
            new = np.bitwise_count(differing) <= radius
            query, row, differing = query[new], row[new], differing[new]
            new = np.ones(len(row), bool)
            for low_, mask_, share_, *_ in index[:i]:  # an earlier substring has found these already
                new &= np.bitwise_count((differing >> low_) & mask_) > share_
            yield at + query[new], row[new]


def best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest ids of each query, ties to the smaller id; an id counts once, at its nearest."""
    order = np.lexsort((score, vec_id, query))
    query, score, vec_id = query[order], score[order], vec_id[order]
    first = np.ones(len(query), bool)
    first[1:] = (query[1:] != query[:-1]) | (vec_id[1:] != vec_id[:-1])
    query, score, vec_id = query[first], score[first], vec_id[first]
    order = np.lexsort((vec_id, score, query))
    query, score, vec_id = query[order], score[order], vec_id[order]
    near = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[near], score[near], vec_id[near]


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def search_block(vectors: DataFrame, queries: pa.Table, codes: Codes, radius: int, k: int) -> DataFrame:
    """Each task's ``k`` nearest vectors to every query of one block."""
    dims = len(codes.centre)
    asked = matrix(queries["embedding"].combine_chunks(), dims)
    sent = vectors.sparkSession.sparkContext.broadcast((queries["vec_id"].to_numpy(), asked, codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, codes = sent.value
        wanted = codes.of(asked)
        found = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vec_ids, rows = part.column(0).to_numpy(), matrix(part.column(1), dims)
                for query, row in codes_within(codes.of(rows), wanted, codes.bits, radius):
                    other = ids[query] != vec_ids[row]
                    query, row = query[other], row[other]
                    score = np.empty(len(row))
                    for i in range(0, len(row), COMPARED_PAIRS):
                        pairs = slice(i, i + COMPARED_PAIRS)
                        score[pairs] = np.sqrt(((asked[query[pairs]] - rows[row[pairs]]) ** 2).sum(axis=1))
                    new = best(query, score, vec_ids[row], k)
                    found = best(*(np.concatenate(both) for both in zip(found, new)), k)
        query, score, vec_id = found
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score double")


def search(vectors: DataFrame, queries: DataFrame, codes: Codes, radius: int, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` nearest vectors within ``radius`` bits."""
    blocks = -(-queries.count() // QUERY_ROWS)
    found = None
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow()
        part = search_block(vectors, block, codes, radius, k)
        part = stored(part, "neighbours/block") if blocks > 1 else part
        found = part if found is None else found.unionByName(part)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every vector for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other columns
    may serve ``is_query`` and are ignored otherwise. Returns query_id, rank (from 1), vec_id and
    score, the Euclidean distance in double precision; ties go to the smaller
    vec_id. A query gets fewer rows only if there are fewer other vectors.

    Null ids and embeddings, zero vectors and vectors with a null or non-finite
    component take no part, nor do vectors of another length than most have. Equal vectors under different ids
    are different vectors. An id on several rows counts once: as a query with its
    smallest vector, as a neighbour with its nearest. No usable vectors give no rows.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & is_vector("embedding"))
    lengths = usable.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    spark = vectors.sparkSession
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == lengths["dims"])
    pairs = usable.select(F.col("vec_id").cast("long"), "embedding")
    sample = pairs.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(SAMPLE_ROWS).toArrow()
    codes = fit_codes(matrix(sample["embedding"].combine_chunks(), lengths["dims"]), k)
    queries = stored(
        usable.where(is_query).groupBy(F.col("vec_id").cast("long")).agg(F.min("embedding").alias("embedding")), "neighbours/queries"
    )
    if queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = stored(search(pairs, queries, codes, codes.radius, k), "neighbours/found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    # Too few codes lie within the radius of these: look at all of them.
    rest = search(pairs, short, codes, codes.bits, k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
