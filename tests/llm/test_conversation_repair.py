"""Repair of conversations against every possible edit, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from wearspark.llm.conversation_repair import cheapest_edits, repair, text_digests

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"


def every_repair(turns: str, inserts: int = 2):
    """Cost and letters of every way to repair, with at most so many inserts before each turn and at the end."""
    added = ["".join(x) for n in range(inserts + 1) for x in product("ua", repeat=n)]
    per_turn = []
    for turn in turns:
        extra = 5 if turn.isupper() else 0
        edits = [("D", 2, "")]
        if turn != "x":
            edits += [("K", extra, turn.lower())] + [("R", 1 + extra, role) for role in "ua"]
        per_turn.append([("I" * len(a) + e, 5 * len(a) + cost, a + role) for a in added for e, cost, role in edits])
    for chosen in product(*per_turn, [("I" * len(a), 5 * len(a), a) for a in added]):
        if re.fullmatch("(s?(ua)+)?", "".join(c[2] for c in chosen)):
            yield sum(c[1] for c in chosen), "".join(c[0] for c in chosen)


@pytest.mark.parametrize("length", range(4))
def test_edits_are_the_cheapest(length):
    random.seed(length)
    cases = ["".join(c) for c in product("suaoxSUAO", repeat=length)]
    for turns in random.sample(cases, min(len(cases), 60)):
        assert cheapest_edits(turns) == min(every_repair(turns)), turns


def test_long_conversations_take_time_in_proportion():
    cost, audit = cheapest_edits("s" + "uauuaAoux" * 20_000 + "ua")
    assert len(audit) >= 180_003 and cost > 0


def test_repairs_turns_and_texts(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 4, "assistant", "Hello!"), (1, 5, "assistant", " \n"),
        (2, None, "system", "Be kind."), (2, 0, "tool", "What?"), (2, 1, "assistant", "That.\n"),
        (3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."), (4, 1, "user", "cut"),
        (5, 1, "user", "é." * 100_000), (5, 2, "assistant", "long."),
    ]
    report, repaired = repair(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (1, 1, 1, 0, 2, 4, "KDKD"), 2: (0, 0, 0, 0, 2, 1, "KRK"), 3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 1, 0, 2, "D"), 5: (0, 0, 0, 0, 0, 0, "KK"),
    }
    texts: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: (str(r.conv_id), r.position)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[1] == ["user:Hi.", "assistant:Hello!"] and texts[2] == ["system:Be kind.", "user:What?", "assistant:That.\n"]
    digests = {r.conv_id: r.sha256 for r in text_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_empty_table(spark):
    report, repaired = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and repaired.count() == 0 and text_digests(repaired).count() == 0
