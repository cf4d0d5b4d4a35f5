"""Conversation repair against trying every list of edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from wavelake.llm import conversation_repair as repair

RANDOM = random.Random(8)


def well_formed(initials: str) -> bool:
    pairs = initials.removeprefix("s")
    return initials == "" or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def every_edit(codes: bytes):
    """(cost, audit) of all edits with up to two insertions in a row that give a well-formed conversation."""
    for edits in product("KRD", repeat=len(codes)):
        for added in product(range(3), repeat=len(codes) + 1):
            initials, cost, audit = "", 0, ""
            for code, edit, count in zip([*codes, None], [*edits, ""], added):
                for _ in range(count):
                    initials += "a" if initials[-1:] == "u" else "u"
                cost += 3 * count
                audit += "I" * count + edit
                if code is None or edit == "D":
                    cost += 4 if edit == "D" else 0
                    continue
                if code & repair.DELETED:
                    break
                cost += 3 * (code & repair.CUT > 0) + 3 * (edit == "R")
                initials += "sua?"[code & 3] if edit == "K" else "a" if initials[-1:] == "u" else "u"
            else:
                if well_formed(initials):
                    yield cost, audit


def test_cheapest_edits_are_the_least_of_all():
    for size in range(5):
        for _ in range(40 if size < 4 else 12):
            codes = bytes(RANDOM.choice([0, 1, 1, 2, 2, 3, 5, 9, 10]) for _ in range(size))
            cost, audit = min(every_edit(codes))
            assert repair.audit(codes) == audit, codes
            assert repair.audit_cost(codes, audit) == cost


def test_long_conversations_are_divided():
    codes = bytes([0]) + bytes([1, 2]) * 20_000 + bytes([1])
    assert repair.audit(codes) == "K" * 40_001 + "D".replace("D", "KI")
    assert repair.audit_cost(codes, repair.audit(codes)) == 3


TURNS = [  # made-up chats: in order, with faults, without an id, without turn numbers, with blank turns only
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 1, "assistant", "Well."), (2, 3, "user", "No end"), (2, 3, "user", "No end"), (2, 4, None, "Odd."), (2, 7, "user", None),
    (None, 2, "user", "x."), (None, 1, "user", "y."), (3, None, "user", "a."), (3, None, "assistant", "b." * 200_000), (4, 1, "user", " \n")]


def test_report(spark):
    rows = [(*turn, "other") for turn in TURNS]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").coalesce(1)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    got = {row.conv_id: row for row in repair.repair_report(turns, ids).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi!"))
    assert tuple(got[2])[1:8] == (3, 1, 1, 1, 3, 17, "IKKDRD")
    assert got[2].repaired_sha256 == digest("user:", "assistant:Well.", "user:No end", "assistant:Odd.")
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 1, 3, "KR", digest("user:y.", "assistant:x."))
    assert got[3].audit == "KK" and got[3].repaired_sha256 == digest("user:a.", "assistant:" + "b." * 200_000)
    assert tuple(got[4])[1:] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert tuple(got[5])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert repair.repair_report(turns.limit(0)).count() == 0
