"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavelake.llm import decontamination, exact_dedup, language_id, passages, personal_data
from wavelake.llm import quality, repeats, simhash, url_rules, word_bpe
from wavelake.llm.components import components

RANDOM = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]


def sentence(count: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(count))


COMMON, LONG = sentence(60), sentence(3000)
# null and empty texts, repeated rows and ids, a null id, ties, a very long text, shared passages
ROWS = [(1, COMMON + " " + sentence(20)), (2, sentence(10) + " " + COMMON), (3, None), (4, ""), (5, "A b\tc"),
        (6, "A  b c "), (6, "A  b c "), (7, "Abc"), (None, "Abc"), (8, LONG), (9, LONG.replace("w7 ", "w8 ", 1)), (10, " \n")]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows above with further columns whose names the operators use themselves."""
    rows = [(i, t, "x", None, 1.0) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long, score double").cache()


def bag(rows) -> list:
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(docs, weak):
    digest = (lambda text: F.substring(exact_dedup.sha256(text), 1, 1)) if weak else exact_dedup.sha256
    plain = [(i, t or "", re.sub(r"[\x20\x09-\x0D]", "", t or "")) for i, t in ROWS]
    want = []
    for i, _, key in plain:
        group = [(-len(t), j is None, j or 0) for j, t, k in plain if k == key]
        want.append((i, min(group)[2], len(group), hashlib.sha256(key.encode()).hexdigest()))
    got = exact_dedup.exact_copies(docs, digest=digest).collect()
    assert bag((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == bag(want)
    assert sum(r.kept for r in got) == len({key for *_, key in plain})


def test_near_copies(docs):
    got = simhash.near_copies(docs).collect()
    codes = {}
    for i, t in ROWS:
        w = (t or "").lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]).encode(), 42) for k in range(max(len(w) - 3, 1))] if w else []
        codes[i, t] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    assert bag((r.doc_id, r.fingerprint) for r in got) == bag((i, f"{codes[i, t]:016x}") for i, t in ROWS)
    component = {r.doc_id: r.component_id for r in got}
    assert component[9] == 8 and component[10] == component[4] == 3 and component[1] == 1


def test_index_finds_every_link():
    base = np.array([RANDOM.getrandbits(64) for _ in range(40)], np.uint64)
    codes = np.unique(np.concatenate([base ^ np.uint64(sum(1 << b for b in RANDOM.sample(range(64), RANDOM.randint(0, 5))))
                                      for _ in range(8)]))
    a, b = simhash.linked(np.zeros(len(codes), np.int64), codes)
    parent = {int(c): int(c) for c in codes} | dict(zip(a.tolist(), b.tolist()))
    label = {int(c): int(c) for c in codes}
    for _ in codes:
        for x in label:
            label[x] = min(label[y] for y in label if (x ^ y).bit_count() <= 4)
    assert len(set(label.values())) == len(set(parent.values()))


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert bag(found.collect()) == bag([(i, 0) for i in range(1, 31)] + [(i, 100) for i in range(101, 120)])


def test_benchmark_text(spark, docs, monkeypatch):
    items = [("a", COMMON), ("b", "Abc"), ("c", None), (None, "!?"), ("d", sentence(30)), ("e", " ".join(COMMON.split()[5:20]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = bag(decontamination.benchmark_matches(docs, benchmark, columns=["doc_id"]).collect())
    found = {r[0]: r for r in whole}
    assert found[1][2] == found[2][2] == 60 and found[1][4] == ["a", "e"]
    assert found[7][1:3] == (1, 1) and found[8][2] == 0 and found[3][1] == 0
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 10)
    assert bag(decontamination.benchmark_matches(docs, benchmark, columns=["doc_id"]).collect()) == whole
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 8, 9, 10}


@pytest.mark.parametrize("crowded, common", [(None, None), (300, 100_000), (1, 2)])
def test_repeated_text(docs, monkeypatch, crowded, common):
    if crowded:
        monkeypatch.setattr(repeats, "CROWDED_BYTES", crowded)
        monkeypatch.setattr(repeats, "COMMON_COPIES", common)
    data = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in ROWS]
    first = {}
    for i, raw in data:
        for p in range(len(raw) - 49):
            first[raw[p:p + 50]] = min(i, first.get(raw[p:p + 50], i))
    want = []
    for (i, _), (rank, raw) in zip(ROWS, data):
        gone = {q for p in range(len(raw) - 49) if first[raw[p:p + 50]] < rank for q in range(p, p + 50)}
        runs = sum(q - 1 not in gone for q in gone)
        want.append((i, len(raw), len(gone), runs, bytes(c for p, c in enumerate(raw) if p not in gone)))
    got = repeats.without_repeats(docs).collect()
    assert bag((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == bag(want)


def test_no_shard_holds_all_copies_of_a_common_passage(spark):
    texts = [f"{i:09d} {COMMON[:120]}" for i in range(400)]
    batch = pa.record_batch({"text": texts, "id": range(400), repeats.FILE: [0] * 400, repeats.ROW: range(400)})
    docs, none = spark.createDataFrame([(t,) for t in texts], "text string"), np.empty(0, np.uint32)

    def largest(split, crowded):
        rows = repeats._cut(batch, 1 << 30, 50, split, crowded)
        return max(int(repeats.unpacked_array(sizes.as_py(), np.int64).sum()) for part in rows for sizes in part["sizes"])

    total = sum(map(len, texts))
    split = repeats.crowded_grams(docs, total, 50, 10_000, none)
    assert largest(none, none) > 10_000 > largest(split, repeats.crowded_grams(docs, total, 50, 10_000, split))


def test_near_passages(docs):
    found = {r.doc_id: r for r in passages.near_passages(docs).collect()}
    assert found[2].class_id == 1 and found[9].class_id == 8 and found[7].n_links == 0
    first = found[1].passages[0]
    assert first["first"] == 0 and 50 <= first["last"] <= 75


def test_passages_with_one_changed_word_are_found(spark):
    """Pairs of 50 invented words that differ in the middle one: 41 of their 51 shingles are shared."""
    rng, rows = random.Random(1), []
    for pair in range(600):
        words = [f"p{pair}x{rng.randrange(10**6)}" for _ in range(50)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:25], "other", *words[26:]]))]
    found = passages.near_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.class_id != r.doc_id // 2 * 2 or r.n_links != 1] == []


@pytest.mark.parametrize("block", [passages.BLOCK, 8])
def test_every_pair_with_a_common_passage_is_linked(spark, block):
    """Invented texts: one passage amid different words, near copies of it, and a phrase that unrelated texts share too."""
    rng, rows = random.Random(3), []
    common, phrase = [f"c{i}" for i in range(60)], [f"h{i}" for i in range(14)]
    for i in range(90):
        own = [f"d{i}x{k}" for k in range(60)]
        middle = common[:] if i % 3 else phrase
        if i % 3 == 2:
            middle[rng.randrange(60)] = f"changed{i}"
        rows.append((i, " ".join(own[:30] + middle + own[30:])))

    def pieces(text):
        words = text.split()
        codes = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        return codes, set(codes)

    def near(a, b):
        hits = [code in b[1] for code in a[0]]
        return any(sum(hits[k:k + 46]) >= 41 for k in range(len(hits) - 45))

    texts = [pieces(text) for _, text in rows]
    want = {i: sum(i != j and near(a, b) and near(b, a) for j, b in enumerate(texts)) for i, a in enumerate(texts)}
    found = passages.near_passages(spark.createDataFrame(rows, "doc_id long, text string"), block=block).collect()
    assert {r.doc_id: r.n_links for r in found} == want and max(want.values()) == 59
    assert {r.class_id for r in found if r.doc_id % 3} == {1} and all(r.class_id == r.doc_id for r in found if r.doc_id % 3 == 0)


def test_no_task_compares_all_surroundings_of_a_common_passage():
    """Invented texts: 60 near copies of one passage, each with another word changed."""
    rows = [(i, " ".join(f"other{i % 7}" if k == i else f"c{k}" for k in range(120))) for i in range(60)]
    kind = passages.Passages(50, 0.8, block=16)
    batch = pa.record_batch({"text": [text for _, text in rows], "file": [0] * 60, "row": range(60)})
    centre, signature = kind.anchors(*passages.shingles(batch["text"], passages.Hasher()))
    batch = batch.append_column("signatures", pa.array([signature.view(np.int64).tolist()] * 60))
    found = passages._compare(pa.Table.from_batches([passages._surroundings(batch, passages.Hasher(), kind)]), kind)
    left = [(kinds, near) for kinds, near in zip(found["kinds"].to_pylist(), found["near"].to_pylist()) if kinds]
    assert max(kinds for kinds, _ in left) > 32 and {near for _, near in left} == {None}


def test_personal_data(spark):
    texts = ["mail a.b@c.example.org now", "10.0.0.300 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 or 4111111111111112",
             "+1 (212) 555-0100", None, "", "a@b", "no data in here", "1" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    assert [found[i][1:5] for i in range(9)] == [
        (1, 0, 0, 0), (0, 2, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1)] + [(0, 0, 0, 0)] * 5
    assert found[7].spans == "" and found[0].base == "email:5:22"
    assert all(set(r.base.split(",")) <= set(r.spans.split(",")) for r in found.values())


def test_loose_spellings_of_personal_data_are_learnt(spark, sf001):
    """The field finds at least nine of ten invented addresses and numbers that the patterns miss."""
    field = personal_data.fit_field(spark.read.parquet(f"{sf001}/documents.parquet"))
    # made up for the test
    loose = [(0, f"{user}{sign}{host}") for user in ("jane", "bob.lee", "mary_k7") for sign in (" @ ", "@ ", "(at)", " [at] ")
             for host in ("example.org", "mail.example.com")]
    loose += [(0, "jane@example[.]org"), (0, "bob.lee@mail[.]example[.]com"), (1, "10[.]2[.]33[.]140"), (1, "10 . 2 . 33 . 140"),
              (2, "4111.1111.1111.1111"), (2, "4111/1111/1111/1111"), (3, "(212) 555-0100"), (3, "212-555-0100"), (3, "212.555.0100")]
    found = 0
    for kind, value in loose:
        text = f"Please use {value} today"
        assert personal_data.pattern_spans(text) == []
        found += field.find(text, []) == [(kind, 11, 11 + len(value))]
    assert found >= 0.9 * len(loose)
    for text in ("It costs 5 @ 10 dollars each", "version 2.0.1 of 2024-01-05", "on 12/05/2021 at 10:30", "look (at) this page"):
        assert field.find(text, []) == []


def test_word_bpe_matches_the_tokenizer():
    path = word_bpe.vocabulary_path()
    with open(path, encoding="utf-8") as file:
        coder = word_bpe.WordBpe(file.read())
    known = Tokenizer.from_file(path)
    letters = "aabtheinrsoéßΣİ '12٣!?.-…中\U0001f642́\t\n\x1c\x85"
    texts = ["", "it's<|endoftext|>Don't", "a" * 5000, LONG] + [
        "".join(RANDOM.choice(letters) for _ in range(40)) for _ in range(500)]
    for text, (ids, decoded) in zip(texts, coder.encode(texts)):
        want = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == known.decode(want, skip_special_tokens=False)


def test_quality_on_held_out_documents(spark, sf001):
    rows = quality.score_documents(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_scores_of_odd_rows(docs):
    machine = quality.FactorisationMachine().fit(np.zeros((0, quality.FEATURES), np.float32), np.zeros(0, np.float32))
    found = quality.score_quality(docs, machine).collect()
    assert len(found) == len(ROWS) and all(0 <= r.score <= 1 for r in found)


def test_factorisation_identity():
    rng = np.random.default_rng(1)
    machine = quality.FactorisationMachine()
    machine.bias, machine.w, machine.v = 0.5, rng.normal(size=6), rng.normal(size=(6, 3))
    x = rng.normal(size=6)
    pairs = sum(machine.v[i] @ machine.v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert np.isclose(machine.margin(x[None])[0], 0.5 + machine.w @ x + pairs)


def test_url_rules(spark):
    urls = ["https://Example.org/es/x?q", "http://a.example.org/en/12#f", "http://example.org.evil.com/es/", "x", None,
            "ftp://org", "http://b.com/de/", "http://b.com/fr/1", "http://notexample.org/es/"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    want = [("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "allow"), (None, "allow"), (None, "allow"),
            (None, "allow"), ("com/de/", "block"), ("com/fr/", "allow"), ("org/", "allow")] * 2
    assert found == dict(enumerate(want))


def test_page_languages(spark):
    model = language_id.TextModel(["the cat and the dog", "der hund und die katze"] * 3, ["en", "de"] * 3)
    pages = [(1, "http://a.de/x", "<html lang=de><p>der hund und die katze und der hund</p>"), (2, None, None),
             (3, "http://b.com", "<html lang='en'>the dog and the cat the dog and the cat"), (3, "http://b.com", "")]
    found = language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model)
    got = [(r.page_id, r.lang) for r in found.collect()]
    assert len(got) == 4 and (1, "de") in got and (3, "en") in got


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (exact_dedup.exact_copies, simhash.near_copies, repeats.without_repeats, passages.near_passages):
        assert job(none).count() == 0


def test_compact_windows_are_the_subtrees():
    values = np.random.default_rng(2).integers(1, 60, 300).astype(np.uint32)
    values[[90, 200]] = 0

    def tree(a, b):
        if b - a < 9:
            return []
        c = a + int(np.argmin(values[a:b + 1]))
        return [(a, c, b), *tree(a, c - 1), *tree(c + 1, b)]

    found = zip(*(x.tolist() for x in passages.compact_windows(values, 10)))
    assert sorted(found) == sorted(tree(0, 89) + tree(91, 199) + tree(201, 299))


def test_fingerprints_of_no_texts():
    assert len(simhash.fingerprints(pa.array([], pa.string()))) == 0


def test_exploded_rows_are_told_apart(spark, tmp_path):
    """Paragraphs of one document are rows of their own: only copies go."""
    spark.createDataFrame([(1, ["one", "two", "two"]), (2, ["three", "four", "one"])], "doc_id long, parts array<string>").coalesce(1) \
        .write.parquet(str(tmp_path / "parts"))
    parts = spark.read.parquet(str(tmp_path / "parts")).select("doc_id", F.explode("parts").alias("text"))
    for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_copies):
        assert sorted(r.text for r in drop(parts).collect()) == ["four", "one", "three", "two"]


def test_unclosed_tags_take_linear_time(spark):
    html = ["<" * 500_000, "<!--" * 200_000, "<script " * 100_000, "<p>a</p><script>b</script>c <d", "<html" * 100_000]
    pages = spark.createDataFrame([(n, None, h) for n, h in enumerate(html)], "page_id long, url string, html string")
    text = [r.text for r in pages.orderBy("page_id").select(language_id.visible_text(F.col("html")).alias("text")).collect()]
    assert text[0] == html[0] and text[1].strip() == text[2].strip() == "" and text[3] == " a  c <d"
    model = language_id.TextModel(["the cat", "le chat"], ["en", "fr"])
    assert language_id.identify_languages(pages, model).count() == len(html)
    assert {r.lang for r in language_id.identify_languages(pages, language_id.TextModel([], [])).collect()} == {None}


def test_rare_languages_are_learnt(spark):
    docs = spark.createDataFrame([("the same", "en")] * 3000 + [(f"word {n}", "en") for n in range(3000)] + [("selten", "de")], "text string, lang string")
    assert language_id.fit_text_model(docs, rows=100).languages == ["de", "en"]


def test_many_special_tokens():
    path = word_bpe.vocabulary_path()
    text = "A<|endoftext|>" * 3000 + "b"
    (ids, _), = word_bpe.WordBpe(open(path, encoding="utf-8").read()).encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_columns_of_the_user_stay(spark):
    rows = [(1, " ".join(WORDS[:40]), "mine", "yours"), (2, "clean text", "mine", "yours")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, items string")
    benchmark = spark.createDataFrame([("q", " ".join(WORDS[5:25]))], "item_id string, text string")
    assert [tuple(r) for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [rows[1]]
