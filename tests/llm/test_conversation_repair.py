"""Conversation repair: the cheapest edits against every possible sequence of edits, and odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from followtrack.llm import conversation_repair
from followtrack.llm.conversation_repair import repair, repaired, report

SOUND = re.compile(r"(s?(ua)+)?\Z")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, edits, roles) by trying all edits, with up to two insertions in one place."""
    best = (5 * len(turns) + 11, "Z", "")

    def go(i: int, roles: str, cost: int, edits: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and SOUND.match(roles):
            best = min(best, (cost, edits, roles))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 5, edits + "I", inserted + 1)
        if i == len(turns):
            return
        role, fault = turns[i]
        go(i + 1, roles, cost + 2, edits + "D", 0)
        if fault != "blank":
            extra = 5 if fault == "truncated" else 0
            go(i + 1, roles + role, cost + extra, edits + "K", 0)
            for other in "ua":
                go(i + 1, roles + other, cost + extra + 1, edits + "R", 0)

    go(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("stretch", [1, 2, 64])
def test_no_cheaper_edits_exist(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    draw = random.Random(stretch)
    names, texts = {"u": "user", "a": "assistant", "s": "system", "t": "tool"}, {"blank": " \n", "truncated": "word {}", "": "Word {}. "}
    for _ in range(150):
        turns = [(draw.choice("uuaast"), draw.choice(["", "", "blank", "truncated"])) for _ in range(draw.randint(1, 4))]
        got = list(repaired(iter([(i, names[r], texts[f].format(i)) for i, (r, f) in enumerate(turns)])))
        cost = sum(conversation_repair.COST[g[4]] + 5 * (g[3] == "truncated" and g[4] != "D") for g in got)
        assert (cost, "".join(g[4] for g in got), "".join(g[5][0] for g in got if g[5])) == cheapest(turns)


def test_reports_and_odd_rows(spark):
    # Made-up conversations.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "One?"), (2, 5, "user", "One?"), (2, 9, "assistant", "Two"), (2, None, "assistant", "Zero."),
        (3, None, None, None), (3, None, "user", ""), (None, 1, "user", "Alone."),
        *((4, i, "assistant" if i % 2 else "user", f"{i} " * 50 + ".") for i in range(5000)),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, edit string")
    turns = repair(df)
    got = {r.conv_id: tuple(r)[1:] for r in report(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello."))
    # Giving the first two turns each other's role is cheaper than keeping the reply that is cut off.
    assert got[2] == (3, 0, 1, 1, 1, 6, "RRDD", sha("user:Zero.\nassistant:One?"))
    assert got[3] == (0, 2, 0, 0, 1, 4, "DD", sha(""))
    assert got[None] == (0, 0, 0, 0, 0, 2, "D", sha(""))
    assert got[4][:7] == (0, 0, 0, 0, 0, 0, "K" * 5000)
    assert turns.where("conv_id = 4 and text like '4999 %' and place = 4999").count() == 1
    assert report(repair(df.limit(0))).count() == 0
