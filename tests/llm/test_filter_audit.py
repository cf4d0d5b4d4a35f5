"""Filter audits against applying every order of the filters, on flags and texts made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from wavelake.llm import filter_audit

RANDOM = random.Random(11)


def applied(rows: list[dict], filters: str) -> list[tuple]:
    out = []
    orders = ["".join(order) for order in permutations(filters)]
    for part in sorted({row["part"] or "" for row in rows}):
        mine = [row for row in rows if (row["part"] or "") == part]
        removals, lines = dict.fromkeys(filters, 0), []
        for order in orders:
            left = mine
            for at, name in enumerate(order):
                lost = [row for row in left if row[name]]
                failing = sum(bool(row[name]) for row in mine)
                only = sum(bool(row[name]) and not any(row[x] for x in filters if x != name) for row in mine)
                left = [row for row in left if not row[name]]
                removals[name] += len(lost)
                lines.append((part, order, at + 1, len(left), len(lost), failing - len(lost), only,
                              sum(bool(row["good"]) for row in lost), sum(bool(row["toxic"]) for row in lost)))
        out += [(*line, removals[line[1][line[2] - 1]]) for line in lines]
    return sorted(out)


def test_counts_of_bits():
    for size in (0, 1, 2, 3, 10, 1000):
        words = np.array([RANDOM.getrandbits(32) for _ in range(size)], np.uint32)
        assert filter_audit.positional_popcount(words).tolist() == [sum(int(w) >> b & 1 for w in words) for b in range(32)]


def test_every_order(spark):
    rows = [{"part": RANDOM.choice(["en", "de", "", None]), **{x: RANDOM.choice([True, False, None]) for x in "ABCDE"},
             "good": RANDOM.choice([True, False, None]), "toxic": RANDOM.choice([True, False, None]), "sums": 1} for _ in range(300)]
    names = ["A", "B", "C", "D", "E", "good", "toxic"]
    flags = spark.createDataFrame([tuple(r.values()) for r in rows],
                                  "part string, " + ", ".join(f"{x} boolean" for x in names) + ", sums int").repartition(5)
    for filters in ("ABCDE", "CA"):
        got = filter_audit.audit_filters(flags, filters)
        assert sorted(tuple(row) for row in got.collect()) == applied(rows, filters)
    assert filter_audit.audit_filters(flags.limit(0), "ABCDE").count() == 0


def test_text_failures(spark):
    few, many = "Aa b", " ".join(f"w{i}" for i in range(150))
    texts = [(1, many), (2, many), (3, None), (None, ""), (4, ""), (5, few), (6, "x " * 120), (7, "#"), (7, "#"), (8, many + " ")]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in texts], "doc_id long, text string, lang string, A int")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (2, None, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.text_failures(docs, labels).collect()
    failed = sorted(("".join(x for x in "ABCDE" if row[x]), bool(row.good), bool(row.toxic)) for row in got)
    assert failed == sorted([("", True, False), ("E", False, True), ("A", False, False), ("A", False, False), ("AE", False, False),
                             ("AC", False, False), ("B", False, False), ("AD", False, False), ("AD", False, False), ("", False, False)])
