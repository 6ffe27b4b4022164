"""Each corpus operator against a plain version of itself, on rows made up here."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakeloom.llm import common, decontaminate, language, lines, pieces, repeats, simhash, surrogates, token_shards, url_rules
from lakeloom.llm.common import connected_components
from lakeloom.llm.corpus import tokenizer_file

DOCS = "doc_id long, text string, host string, n_chars long, is_page string"


def frame(spark, texts, hosts=None):
    """Rows with the given texts, and further columns whose names operators use inside."""
    rows = [(i, t, (hosts or ["a"])[i % len(hosts or ["a"])], 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def random_texts(seed, n, alphabet="abc dé\n", longest=90):
    rng = random.Random(seed)
    passages = ["".join(rng.choice(alphabet) for _ in range(300)) for _ in range(4)]
    texts = []
    for _ in range(n):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest)))
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, 200)
            text += rng.choice(passages)[start : start + rng.randint(20, 100)] + rng.choice(["", "x", " yz"])
        texts.append(text)
    return texts + [None, "", " ", passages[0], passages[0], passages[0][:49], "a" * 300, "a" * 200 + "b"]


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 5), (5, 5), (20, 21)] + [(100, i) for i in range(101, 140)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {(1, 1), (2, 1), (3, 1), (5, 5), (7, 5), (8, 5), (9, 5), (20, 20), (21, 20), *((i, 100) for i in range(100, 140))}
    assert found | {(5, 5)} == expected


@pytest.mark.parametrize("anchor_bytes", [repeats.ANCHOR_BYTES, 300, 0])
def test_repeated_passages(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(repeats, "CELL_BYTES", 1000)
    texts = random_texts(1, 60) + [f"{i:030d}\na line between other texts\n{i * 7:030d}" for i in range(30)]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        rest = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected[i] = (len(data), len(data) - len(rest), spans, hashlib.sha256(rest).hexdigest())
    found = {r[0]: tuple(r[1:5]) for r in repeats.drop_repeated_spans(frame(spark, texts)).collect()}
    assert found == expected


def test_short_common_phrases_take_little_disk(spark, monkeypatch, tmp_path):
    rng = random.Random(5)
    phrases = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(20)) for _ in range(3000)]
    texts = ["".join(rng.choice(phrases) for _ in range(200)) for _ in range(100)]
    own = ["".join(p + "".join(rng.choice("abcdefgh") for _ in range(20)) for p in phrases[:300]) for _ in range(2)]
    assert not np.intersect1d(*[repeats.window_anchors(t.encode())[0] for t in own]).size
    monkeypatch.setattr(common, "new_run_dir", lambda _, job: str(tmp_path / job))
    assert all(r["n_removed"] == 0 for r in repeats.drop_repeated_spans(frame(spark, texts)).collect())
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 1.2 * sum(map(len, texts))


def test_null_ids(spark):
    passage = "".join(random.Random(9).choice("abcdefgh") for _ in range(80))
    docs = spark.createDataFrame([(None, passage + " one"), (None, passage + " two"), (5, passage + " three"), (6, None)], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 0, r["kept"].decode()) for r in repeats.drop_repeated_spans(docs).collect())
    assert kept == [(0, passage + " one"), (0, passage + " two"), (5, "hree"), (6, "")]
    items = spark.createDataFrame([(None, passage), (1, passage), (None, passage[::-1])], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs.where("doc_id = 5"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(5, None), (5, 1)} and len(found) == 2


def test_near_duplicates(spark):
    rng = random.Random(2)
    base = [str(rng.randint(0, 10**6)) for _ in range(400)]
    texts = [None, "", "one", "One two", "one two"]
    for _ in range(40):
        words = list(base) if rng.random() < 0.6 else [str(rng.randint(0, 99)) for _ in range(30)]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
        texts.append("\t".join(words))

    def mark(text):
        words = (text or "").lower().split()
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: (f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, group))}
    assert len(set(group)) < len(set(marks))


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    values = [(1 << 62 | 1 << b | 1 << c,) for b in range(12) for c in range(12)]
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 10)
    links = simhash.near_links(spark.createDataFrame(values, "fingerprint long").distinct(), 3)
    assert connected_components(links).select("component").distinct().count() == 1


def test_benchmark_matches(spark):
    rng = random.Random(3)
    item = "".join(rng.choice("abcdefgh ") for _ in range(100)).strip()
    changed = item[:20] + "X" + item[21:50] + item[53:]
    texts = ["before " + item.upper() + " after", changed, item[:50], "", None, item.replace(" ", "\n\t")]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "short"), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.benchmark_matches(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 1, 0), (1, 1, 4), (5, 1, 0)}


def test_benchmark_items_with_a_tenth_changed(spark):
    rng = random.Random(8)
    item = "".join(rng.choice("abcdefgh") for _ in range(100))
    changed = ["".join("X" if i % 9 == 4 and i < 9 * n else ch for i, ch in enumerate(item)) for n in (9, 10, 11)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {(r["doc_id"], r["edits"]) for r in decontaminate.benchmark_matches(frame(spark, changed), benchmark).collect()}
    assert found == {(0, 9), (1, 10)}


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(60):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, ch in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (ch != other)))
            row = new
        assert decontaminate.best_match(decontaminate.letter_masks(item), len(item), text)[0] == min(row)


def test_site_lines(spark):
    texts = [f"Menu \nown text {i}\n\n" + ("rare\n" if i < 2 else "") + "menu" for i in range(30)] + [None, ""]
    found = lines.drop_site_boilerplate(frame(spark, texts, ["a", None]), min_pages=5, ratio=0.5).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[0]["text"] == "own text 0\n\nrare" and by_id[0]["lines_dropped"] == 2
    assert by_id[30]["text"] is None and by_id[31]["text"] == "" and len(found) == 32


def test_copies_of_a_document_keep_their_text(spark):
    copied = "\n".join(f"line {i} of the " + "copied document " * 3 for i in range(20))
    texts = [copied] * 30 + ["menu\n" + " ".join(f"w{i}x{j}" for j in range(80)) for i in range(20)]
    found = {r["doc_id"]: r["text"] for r in lines.drop_site_boilerplate(frame(spark, texts)).collect()}
    assert all(found[i] == copied for i in range(30))
    assert not any("menu" in found[i] for i in range(30, 50))


def test_text_measures(spark):
    for text in [*random_texts(5, 40, alphabet="ab \n#é"), "a b c a b c d", "x\nx\n \ny", "a b c"]:
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        kept = [x for x in (text or "").split("\n") if x.strip()]
        expected = (len(words), sum(map(len, words)), (text or "").count("#"), len(kept) - len(set(kept)), len(inside))
        assert lines.text_features(text) == expected


def test_quality_rejects_depleted_texts(spark):
    shared = "\n".join(f"s{i}a s{i}b s{i}c s{i}d" for i in range(20))
    texts = [f"{shared}\nown words {i}" for i in range(20)] + [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(40)] + [None]
    found = {r["doc_id"]: r for r in lines.judge_quality(frame(spark, texts)).collect()}
    assert not any(found[i]["kept"] or found[i]["base_failed"] for i in range(20))
    assert all(found[i]["kept"] for i in range(20, 60)) and found[60]["base_failed"]


def test_shared_lines_count_the_same_on_a_host_of_any_size(spark):
    shared = "\n".join(f"s{i}a s{i}b s{i}c s{i}d" for i in range(20))
    copied = " ".join(f"c{j}" for j in range(80))
    texts = [f"{shared}\nown words {i}" for i in range(6)] + [copied] * 20 + [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(200)]
    found = {r["doc_id"]: r["kept"] for r in lines.judge_quality(frame(spark, texts)).collect()}
    assert found == {i: i >= 6 for i in range(226)}


def test_small_sites_lose_their_menu(spark):
    found = lines.drop_site_boilerplate(frame(spark, [f"menu\nown {i}" for i in range(4)])).collect()
    assert {r["text"] for r in found} == {f"own {i}" for i in range(4)}


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.hold_out_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.where("lang = lang_pred").count()
    assert right >= 0.98 * found.count() > 0


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([(i, t, t[:2]) for i, t in enumerate(["enough of the words"] * 9 + ["deine wörter überall"] * 9)], "doc_id long, text string, lang string")
    trees = language.fit_trees(labelled)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.detect_languages(frame(spark, [None, "", "123 !?", "of the", "Wörter"]), trees).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0)
    assert (found[3][0], found[4][0]) == ("en", "de") and 0 < found[3][1] <= 1
    assert language.detect_languages(frame(spark, ["of"]), language.fit_trees(labelled.where("false"))).first()["lang_pred"] == "und"


def test_unlabelled_corpus_is_kept(spark):
    docs = frame(spark, [None, "", "12 !", "words", "Ünï", "中"]).withColumns({"lang": F.lit(None).cast("string"), "source": F.col("host")})
    found = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in found} == {(3, None), (4, None), (5, None)}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "", "block"), ("org", "", "allow"), (None, "/", "block")]
    urls = [f"HTTP://{h}{p}" for h in ("net", "example.NET", "a.example.net", "b.a.example.net", "xnet", "example.org", "net.", "a b.net") for p in ("", "/", "/en/", "/en/xy?q", "/EN/", "?/en/", "#")]
    urls += [None, "", "no scheme.net/", "a://b://net/"] + ["x://hot.net/en/"] * 50
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def judge(url):
        rest = url.partition("://")[2] if url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v in rules if h and ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, *(max(fits)[3:] if fits else (None, "allow")))

    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r[0]: tuple(r[1:]) for r in url_rules.judge_urls(pages, table).collect()}
    assert found == {i: judge(u) for i, u in enumerate(urls)}


# The personal data below is made up for the test.
PERSONAL = "Mrs Anna Schmidt, anna.schmidt@mail.example, +49 (030) 555-1234, 10.20.30.40, card 4111 1111 1111 1111, token = \"0123456789abcdef0123\""


def test_surrogates(spark):
    texts = [PERSONAL, PERSONAL + " Herr Paul Schmidt", "version 3.14 of 2024 is clean", None, ""]
    found = {r["doc_id"]: r for r in surrogates.replace_personal_data(frame(spark, texts), b"key").collect()}
    first = found[0]["text"]
    for secret in ("Anna", "Schmidt", "anna.schmidt", "555-1234", "10.20.30.40", "4111 1111", "0123456789abcdef"):
        assert secret not in first
    assert found[0]["n_replaced"] == 6 and found[1]["text"].startswith(first)
    assert [found[i]["text"] for i in (2, 3, 4)] == texts[2:]
    surname = first.split(" ")[2].rstrip(",")
    assert found[1]["text"].endswith(surname)
    card = first.split("card ")[1].split(",")[0]
    assert surrogates.luhn(card) % 10 == 0 and [c.isdigit() for c in card] == [c.isdigit() for c in "4111 1111 1111 1111"]


def test_every_mention_of_a_person(spark):
    # People and numbers are made up for the test.
    texts = ["Smith came. Mr John Smith said so; then John left, and Smith's dog. Mail: Smith@mail.example", "Kevin Miller était là", "Anna était là", "Smith alone, Mail: Smith@mail.example"]
    found = [r["text"] for r in sorted(surrogates.replace_personal_data(frame(spark, texts), b"key").collect())]
    assert "Smith" not in found[0] and "John" not in found[0]
    name = found[0].split(" ")[0]
    assert f" {name} said" in found[0] and f"and {name}'s dog" in found[0]
    assert found[0].split("Mail: ")[1] == found[3].split("Mail: ")[1]
    assert "Miller" not in found[1] and found[1].endswith(" était là") and found[2] == texts[2]


def test_phone_numbers_of_several_countries(spark):
    # The numbers are made up for the test.
    numbers = ["+33 6 12 34 56 78", "+49 30 12345678", "+15551234567", "06 12 34 56 78", "0612345678", "612 34 56 78", "030 12345678", "+49 (030) 555-1234"]
    found = {r["doc_id"]: r for r in surrogates.replace_personal_data(frame(spark, [f"call {n}, please" for n in numbers]), b"key").collect()}
    for i, number in enumerate(numbers):
        new = found[i]["text"].removeprefix("call ").removesuffix(", please")
        assert new != number and [c.isdigit() for c in new] == [c.isdigit() for c in number] and found[i]["n_replaced"] == 1
    assert [found[i]["text"][5:8] for i in range(3)] == ["+33", "+49", "+1" + found[2]["text"][7]]


def test_other_numbers_and_places_stay(spark):
    texts = ["Order 712345678", "a population of 250 000 000", "pages 100 200 300", "at Victoria Station", "a call for 3 of 712345678901234567890"]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(frame(spark, texts), b"key").collect()}
    assert [found[i] for i in range(len(texts))] == texts
    texts = ["tel. 030 1234567 or write to tel@example.org", "(030) 123-4567", "call 4111 1111 1111 1111"]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(frame(spark, texts), b"key").collect()}
    assert "1234567" not in found[0] and "tel@example" not in found[0] and "123-4567" not in found[1]
    assert surrogates.luhn(found[2]) % 10 == 0 and "4111" not in found[2]


def test_surrogates_stay_distinct(spark):
    make = surrogates.Surrogates(b"key")
    assert len({make.same_shape("n", f"{i:03d}") for i in range(1000)}) == 1000
    names = spark.createDataFrame([(f"Name{'abcdefgh'[i % 8]}{'xyzuvw'[i // 8]}", "female") for i in range(48)], "name string, gender string")
    rows = surrogates.given_name_surrogates(names, make).collect()
    assert len(rows) == len({r["surrogate"] for r in rows}) == 48


def test_token_encoder_looks_up_each_distinct_part_once():
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("byte_bpe_50k.json").decode()
    encoder, tokenizer = token_shards.UnitEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    signs = [
        "the", "Is", "a", "é", "über", "ÿ", "×", "÷", "ª", "²", "\u0301", "漢字", "слово", "😀", "1", "2020", "_", "-", "'", "'s", "n't",
        ".", ",", "“", " ", "  ", "\t", "\n", "\n\n", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "<|endoftext|>",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(20_000)]
    found = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    looked_up = []
    encoder.known = type("Known", (dict,), {"__getitem__": lambda self, part: looked_up.append(part) or b"\1\0"})()
    encoder.encode(["one two, two.\nThree two"] * 50 + [""])
    assert sorted(looked_up) == sorted(["one", " two", ",", ".\n", "Three"])


def test_token_shards(spark, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(vocabulary)
    texts = [*random_texts(6, 30, alphabet="the of  and\n\té'1,"), "a <|endoftext|> b", "é<|endoftext|><|endoftext|>", "x  y \n z "]
    token_shards.write_token_shards(frame(spark, texts), str(tmp_path / "s"), vocabulary, shard_tokens=300)
    start, expected = 0, {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_shards.read_token_shards(spark, str(tmp_path / "s")).collect()} == expected


@pytest.mark.parametrize("size", [0, 1, 7, 512, 513, 3000])
def test_wavelet_matrix(size):
    ids = np.random.default_rng(size).integers(0, 40, size).astype(np.uint16)
    matrix = token_shards.WaveletMatrix.build(ids)
    assert matrix.ids().tolist() == ids.tolist() == [matrix.access(i) for i in range(size)]
    for token in (0, 5, 39, 60):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(places)
        assert [matrix.select(token, k) for k in range(len(places) + 1)] == [*places, -1]


def test_piece_encoding(spark):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*random_texts(7, 60, alphabet="the of  and\n\té中🙂1,▁"), "a" + " " * 40 + "b"]
    found = {r["doc_id"]: r for r in pieces.encode_and_decode(frame(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        assert found[i]["piece_ids"] == (None if text is None else known.encode(text))
        assert found[i]["text"] == (text and text.replace("▁", " "))


def test_long_texts_in_pieces(monkeypatch):
    import sentencepiece

    monkeypatch.setattr(pieces, "RELAXED_BYTES", 500)  # several lattices for one list of texts
    monkeypatch.setattr(pieces, "CACHED_UNITS", 100)
    monkeypatch.setattr(pieces, "KNOWN_MOVES", 64)  # most weights are forgotten and worked out again
    model = tokenizer_file("piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    transducer = pieces.PieceTransducer(pieces.read_model(model))
    texts = ["", " " * 500, "a" * 2000, "▁ ▁" * 90, "漢字かな🙂" * 200, "\x00\x01ꙮ" * 99]
    texts += [t for t in random_texts(8, 80, alphabet="thersinandouc é🙂.", longest=900) if t]
    for some in (texts, texts[::-1]):
        assert [ids.tolist() for ids in transducer.encode(some)] == [known.encode(t) for t in some]


def test_pieces_of_a_word_are_found_once(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_UNITS", 20)
    transducer = pieces.PieceTransducer(pieces.read_model(tokenizer_file("piece_bpe_32k.model")))
    find, found = transducer.shortest_paths, []
    monkeypatch.setattr(transducer, "shortest_paths", lambda units: found.extend(units) or find(units))
    transducer.encode(["a house, a house. A house! The house?\nMy house; 7 house"])  # whatever sign follows
    for i in range(40):  # and however many other words come between
        transducer.encode([f"house {'abcdefgh'[i % 8]}{'xyzuv'[i // 8]}q"])
    assert [unit for unit in found if b"house" in unit] == [b" house"]


def test_empty_tables(spark, tmp_path):
    none = frame(spark, ["x"]).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    token_shards.write_token_shards(none, str(tmp_path / "s"), tokenizer_file("byte_bpe_50k.json").decode())
    results = [
        repeats.drop_repeated_spans(none),
        simhash.near_duplicates(none),
        decontaminate.benchmark_matches(none, benchmark),
        lines.drop_site_boilerplate(none),
        lines.judge_quality(none),
        language.hold_out_languages(none.withColumn("lang", F.lit("en"))),
        url_rules.judge_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), rules),
        surrogates.replace_personal_data(none, b"k"),
        pieces.encode_and_decode(none, tokenizer_file("piece_bpe_32k.model")),
        token_shards.read_token_shards(spark, str(tmp_path / "s")),
    ]
    assert [df.count() for df in results] == [0] * len(results)
