"""Line removal, quality verdicts and the benchmark search against plain versions, on random texts made up here."""

import random

from lakeloom.llm import decontaminate, lines

HOSTS = ["a", "b", None]


def made_texts(seed, n):
    rng = random.Random(seed)
    menu = [f"Menu entry {i} of the site" for i in range(12)]
    texts = []
    for i in range(n):
        own = [" ".join(rng.choice("ab cd ef gh ij kl".split()) + str(rng.randint(0, 400)) for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(0, 6))]
        shared = [rng.choice(["", " "]) + rng.choice([str.upper, str])(rng.choice(menu[: 1 + i % 12])) for _ in range(rng.randint(0, 5))]
        page = own + shared + [""] * rng.randint(0, 2)
        rng.shuffle(page)
        texts.append("\n".join(page))
    return [*texts, *texts[:9], *texts[:9], texts[3], None, "", "\n\n"]


def rows_of(spark, texts):
    rows = [(i, t, HOSTS[i % 3], "x") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, host string, note string").repartition(5)


def pages_per_line(rows):
    """{host: its different texts} and {(host, line): how many of them hold it}."""
    pages, counts = {}, {}
    for _, text, host, _ in rows:
        if text not in pages.setdefault(host, set()):
            pages[host].add(text)
            for key in {x.strip(" ").lower() for x in (text or "").split("\n")} - {""}:
                counts[host, key] = counts.get((host, key), 0) + 1
    return pages, counts


def test_removed_lines(spark):
    rows, docs = rows_of(spark, made_texts(1, 90))
    pages, counts = pages_per_line(rows)
    found = {r["doc_id"]: (r["text"], r["lines_dropped"], r["note"]) for r in lines.drop_site_boilerplate(docs, 4, 0.15).collect()}
    dropped = 0
    for doc_id, text, host, note in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if not (n := counts.get((host, x.strip(" ").lower()), 0)) >= 4 or n <= 0.15 * len(pages[host])]
        assert found[doc_id] == (None if text is None else "\n".join(kept), len(every) - len(kept), note)
        dropped += len(every) - len(kept)
    assert dropped > 50


def test_quality_verdicts(spark):
    rows, docs = rows_of(spark, made_texts(2, 90))
    _, counts = pages_per_line(rows)
    verdicts = set()
    for r in lines.judge_quality(docs, min_words=10, min_pages=5, max_removed_share=0.3).collect():
        _, text, host, _ = rows[r["doc_id"]]
        words = (text or "").split()
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        failed = len(words) < 10 or 2 * len(inside) > len(words)
        lost = sum(len(x) for x in (text or "").split("\n") if counts.get((host, x.strip(" ").lower()), 0) >= 5)
        assert (r["base_failed"], r["kept"]) == (failed, not failed and lost <= 0.3 * len(text))
        verdicts.add((r["base_failed"], r["kept"]))
    assert verdicts == {(True, False), (False, False), (False, True)}


def least_edits(item, text):
    """Fewest edits that turn ``item`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_every_benchmark_item_within_its_edits(spark):
    rng = random.Random(4)
    items = ["".join(rng.choice("abcde é") for _ in range(n)).strip().ljust(25, "x") for n in (26, 33, 40, 58, 70)]
    texts = [None, ""]
    for i in range(60):
        letters = list(items[i % len(items)])
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "a", "É"])
        noise = ["".join(rng.choice("abcde é") for _ in range(rng.randint(0, 80))) for _ in range(2)]
        texts.append(noise[0] + "".join(letters) + noise[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(decontaminate.normalise, items)):
            edits = least_edits(item, decontaminate.normalise(text or ""))
            if edits <= int(0.1 * len(item)):
                expected[doc_id, item_id] = edits
    assert found == expected and len(set(expected.values())) > 3
