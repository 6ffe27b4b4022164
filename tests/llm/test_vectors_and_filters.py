"""Vector search, vector clusters and the filter audit against plain versions, on rows made up here."""

import hashlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import clusters, filter_audit, neighbours

VECTORS = "vec_id long, embedding array<double>, score double, cluster string"


def vectors(spark, rows):
    """Vectors, with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0.5, "x") for i, v in rows], VECTORS)


def plain_neighbours(rows, queries, k=10):
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = {}
    for query in queries:
        distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:k]
        found[query] = [(int(ids[i]), float(distance[i])) for i in order]
    return found


def search(spark, rows, every=10, k=10):
    found = {}
    for r in neighbours.nearest_vectors(vectors(spark, rows), F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_all_codes_within_a_radius_are_found_once():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 20, 700).astype(np.uint64)
    codes[:200] = codes[0]
    for radius in (0, 1, 4, 9, 20):
        pairs = [(int(q), int(r)) for query, row in neighbours.codes_within(codes, codes[150:260], 20, radius) for q, r in zip(query, row)]
        near = np.bitwise_count(codes[150:260, None] ^ codes) <= radius
        assert len(pairs) == len(set(pairs)) and set(pairs) == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_neighbours_are_nearly_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 64))
    matrix[500:900] = matrix[500]  # a frequent vector: ties go to smaller ids
    rows = list(enumerate(matrix))
    found, expected = search(spark, rows, every=20), plain_neighbours(rows, range(0, 3000, 20))
    assert found.keys() == expected.keys()
    hits = sum(len(set(found[q]) & set(expected[q])) for q in expected)
    assert hits >= 0.9 * 10 * len(expected)
    assert found[500] == expected[500] == [(i, 0.0) for i in range(501, 511)]


def test_queries_in_several_blocks_give_the_same(spark, monkeypatch):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(300, 8))))
    whole = search(spark, rows)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    assert search(spark, rows) == whole


@pytest.mark.parametrize("n", [1, 2, 5, 11])
def test_few_vectors_are_all_neighbours(spark, n):
    rows = list(enumerate(np.random.default_rng(n).normal(size=(n, 3))))
    assert search(spark, rows, every=1) == ({} if n == 1 else plain_neighbours(rows, range(n)))


def test_unusable_and_repeated_vectors(spark):
    good = [(i, [i + 1.0, 1.0]) for i in range(6)]
    odd = [(10, None), (11, []), (12, [0, 0]), (13, [None, 1]), (14, [float("nan"), 1]), (15, [float("inf"), 1]), (16, [1, 2, 3]), (None, [1, 1])]
    assert search(spark, good + odd + good[:2], every=1) == plain_neighbours(good, range(6))
    assert search(spark, odd[:6]) == {}
    assert search(spark, []) == {}


def plain_clusters(rows, k, rounds):
    x = {i: [int(np.floor(64 * v)) for v in vector] for i, vector in rows}
    centroids = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in x.items()}

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            mine = [x[i] for i, (_, c) in nearest.items() if c == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    nearest = assign()
    total = sum(d for d, _ in nearest.values())
    inertia = {c: sum(d for d, other in nearest.values() if other == c) for _, c in nearest.values()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], total, names[c]) for i, (d, c) in nearest.items())


@pytest.mark.parametrize("n", [1, 9, 400])
def test_clusters_equal_those_of_full_distances(spark, n):
    matrix = np.random.default_rng(n).normal(size=(n, 64)) * 3
    matrix[n // 2 :: 3] = matrix[0]
    rows = list(enumerate(matrix))
    odd = [(1000, None), (1001, [1.0]), (1002, [None] + [1.0] * 63), (1003, [float("nan")] * 64), (1004, [1e30] * 64)]
    found = clusters.cluster_vectors(vectors(spark, rows + odd))
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 16, 3)


def test_no_vectors_no_clusters(spark):
    assert clusters.cluster_vectors(vectors(spark, [(1, None)])).collect() == []


def texts():
    plain = " ".join(f"word{i}" for i in range(220))
    shout, signs = plain.replace("word", "WORD"), plain + " a & b"
    made = ["", None, plain, plain, shout, shout, signs, "short", "short", "é a a a a", "same " * 300, "A\x85b\xa0c|", "x" * 300_000, plain, " "]
    return made + [f"{plain} {i}" for i in range(40)] + ["copy of a text that many have"] * 50


@pytest.mark.parametrize("texts_made", [texts(), ["a"], []])
def test_filter_counts_equal_those_of_running_every_order(spark, texts_made, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_CELLS", 256)
    rows = [(i, t, [None, "a", "b", ""][i % 4], "x") for i, t in enumerate(texts_made)]
    marks = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, len(rows), 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string").repartition(5)
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, q, t in marks], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}

    def fails(i, text):
        words = [w for w in filter_audit_words(text) if w]
        capitals = sum("A" <= c <= "Z" for c in text)
        copy = any((other or "") == text for _, other, _, _ in rows[:i])
        return {
            name for name, failed in zip("ABCDE", (
                len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text),
                any(c in "#$%&*|" for c in text), copy)) if failed
        }

    failing = {i: fails(i, text or "") for i, text, _, _ in rows}
    good, toxic = {i for i, q, _ in marks if q}, {i for i, _, t in marks if t}
    expected, credit = {}, {}
    for part in {source or "" for _, _, source, _ in rows}:
        mine = [i for i, _, source, _ in rows if (source or "") == part]
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                out = {i for i in left if name in failing[i]}
                all_failing = {i for i in mine if name in failing[i]}
                alone = sum(failing[i] == {name} for i in mine)
                credit[part, name] = credit.get((part, name), 0) + len(out)
                redundant = len(all_failing - left)
                left -= out
                expected[part, "".join(order), step] = (len(left), len(out), redundant, alone, len(out & good), len(out & toxic))
    assert found == {key: value + (credit[key[0], key[1][key[2] - 1]],) for key, value in expected.items()}


def filter_audit_words(text):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return text.split(" ")


def test_rows_that_repeat_an_id_are_no_copies_of_each_other(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (2, "a", "s"), (2, "b", "s"), (3, "b", "s"), (None, "a", "s")]
    found = filter_audit.failed_filters(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    copies = sorted((r["doc_id"] or 0) for r in found.where(F.col("mask").bitwiseAND(filter_audit.COPY) > 0).collect())
    assert copies == [2, 3]
