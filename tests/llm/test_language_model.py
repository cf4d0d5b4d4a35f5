"""The language model against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavelake.llm import language_model
from wavelake.llm.elias_fano import EliasFano

RANDOM = random.Random(21)


@pytest.mark.parametrize("size, bits", [(0, 64), (1, 64), (1000, 64), (1000, 10), (5000, 50)])
def test_sorted_numbers(size, bits):
    values = np.unique(np.array([RANDOM.getrandbits(bits) >> RANDOM.choice([0, bits // 2]) for _ in range(size)], np.uint64))
    coded = EliasFano(values, bits)
    places = np.arange(len(values))
    assert (coded.get(places) == values).all() and (coded.find(values) == places).all()
    others = np.setdiff1d(np.array([RANDOM.getrandbits(bits) for _ in range(500)], np.uint64), values)
    assert (coded.find(others) == -1).all()


def plain_scores(rows: list[tuple]) -> list[tuple]:
    """The same figures by counting words and pairs; START stands before a text, None after it."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(i, [*(text or "").translate(lower).split(), None], bool(learns)) for i, text, learns in rows]
    single = Counter(w for _, words, learns in texts if learns for w in words)
    pairs = Counter(pair for _, words, learns in texts if learns for pair in zip(["START", *words], words))
    first = Counter(a for a, _ in pairs.elements())
    kinds = Counter(a for a, _ in pairs)
    total, give = sum(single.values()), language_model.DISCOUNT

    def chance(a, b):
        alone = (single[b] - give if b in single else give * len(single) + 1) / (total + 1)
        return max(pairs[a, b] - give, 0) / first[a] + give * kinds[a] / first[a] * alone if a in first else alone

    return [(i, learns, len(words), sum(w in single for w in words), total,
             sum(log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in words),
             sum(log10(chance(*pair)) for pair in zip(["START", *words], words))) for i, words, learns in texts]


def corpus() -> list[tuple]:
    words = [f"W{i}" for i in range(300)] + ["the"] * 150
    rows = [(i, " ".join(RANDOM.choice(words) for _ in range(RANDOM.randint(1, 60))), i % 5 > 0) for i in range(400)]
    return [*rows, (1, None, True), (2, "", False), (None, " \n ", None), (3, "new words here", False), (3, "new words here", False),
            (500, "the w1 " * 30_000, True)]


def test_scores(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, learns boolean, shard int").repartition(4)
    got = sorted(map(tuple, language_model.score_texts(docs, F.col("learns")).collect()), key=repr)
    want = sorted(plain_scores(rows), key=repr)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
    # stored chances are rounded by half a step at most
    assert all(abs(a[6] - b[6]) <= a[2] / language_model.STEP / 2 + 1e-6 for a, b in zip(got, want))
    assert language_model.score_texts(docs.limit(0), F.col("learns")).count() == 0
    assert {r.score for r in language_model.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_pairs_help(spark):
    """Held-out texts made of usual pairs score better than their words alone, and than the same words shuffled."""
    phrases = [" ".join(f"p{k}x{j}" for j in range(6)) for k in range(50)]
    rows = [(i, " ".join(RANDOM.choice(phrases) for _ in range(20))) for i in range(300)]
    words = rows[0][1].split()
    RANDOM.shuffle(words)
    rows.append((1000, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, (F.col("doc_id") >= 10) & (F.col("doc_id") < 1000)).collect()}
    assert all(got[i].score > 0.5 * got[i].base_score for i in range(10))
    assert got[1000].score < got[0].score and got[1000].base_score == pytest.approx(got[0].base_score)
