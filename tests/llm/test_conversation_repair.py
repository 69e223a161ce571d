"""Repairs of conversations against a search over all possible edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from vaxspark.llm import conversation_repair
from vaxspark.llm.conversation_repair import repair, summarise

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def all_edits(rows):
    """Every (cost, audit, repaired lines) that gives an order of roles that is allowed."""
    seen, previous = [], set()
    for role, text in rows:
        said = (text or "").strip(" \t\n\v\f\r")
        fault = "bad" if not said or (role, text) in previous else "" if said[-1] in ".!?" else "late"
        previous.add((role, text))
        seen.append((role, text, fault))

    def choices(role, text, fault):
        yield 4, "D", []
        if fault != "bad":
            late = 3 if fault else 0
            yield late, "K", [(role, text)]
            for new in ("user", "assistant"):
                yield 3 + late, "R", [(new, text)]

    inserts = [(3 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    slots = [inserts]
    for row in seen:
        slots += [list(choices(*row)), inserts]
    for chosen in itertools.product(*slots):
        lines = [line for *_, part in chosen for line in part]
        if re.fullmatch("(s?(ua)+)?", "".join((role or " ")[0] for role, _ in lines)):
            yield sum(c for c, *_ in chosen), "".join(a for _, a, _ in chosen), "\n".join(f"{r}:{t}" for r, t in lines)


def test_edits_are_the_cheapest(spark):
    dice = random.Random(5)
    # Made-up messages with every fault and role.
    texts = ["Yes.", "Why?", "and then", "", " \n"]
    chats = [
        [(dice.choice(["system", "user", "assistant", "tool"]), dice.choice(texts) + ("" if dice.random() < 0.3 else f"{n}.")) for n in range(dice.randint(1, 3))]
        for _ in range(60)
    ]
    rows = [(c, t, *message) for c, chat in enumerate(chats) for t, message in enumerate(chat)]
    found = {r.conv_id: r for r in summarise(repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(found) == len(chats)
    for number, chat in enumerate(chats):
        cost, audit, text = min(all_edits(chat))
        assert (found[number].cost, found[number].audit) == (cost, audit), chat
        assert found[number].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repaired_messages(spark):
    rows = [
        (1, 0, "user", "How are you?"), (1, 1, "user", "I am fine."), (1, 4, "assistant", "Good"),
        (1, 4, "assistant", "Good"), (2, None, None, None), (None, 1, "user", "Hello."), (None, 2, "assistant", "Hello!"),
    ]
    messages = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", edit string")
    edits = repair(messages).orderBy("conv_id", "step").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in edits] == [
        (None, "K", "user", "Hello."), (None, "K", "assistant", "Hello!"),
        (1, "K", "user", "How are you?"), (1, "I", "assistant", ""), (1, "K", "user", "I am fine."), (1, "K", "assistant", "Good"), (1, "D", "assistant", "Good"),
        (2, "D", None, None),
    ]
    one = summarise(repair(messages)).where("conv_id = 1").first()
    assert one.asDict() | {"repaired_sha256": ""} == {
        "conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 10, "audit": "KIKKD",
        "repaired_sha256": "",
    }
    assert summarise(repair(messages.limit(0))).count() == 0


@pytest.mark.parametrize("size", [7, 10_000])
def test_long_conversation_in_pieces(spark, size):
    """Thousands of turns, one with a very long text, give the same in batches of any size."""
    n = 3000
    rows = [(7, t, "assistant" if t % 2 else "user", "long " * 200_000 + "." if t == 50 else f"Turn {t}.") for t in range(n) if t != 1500]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        found = summarise(repair(spark.createDataFrame(rows, SCHEMA))).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 3)
    assert len(found.audit) == n and found.audit.count("I") == 1
    lines = [f"{r[2]}:{r[3]}" for r in rows]
    lines.insert(1500, "user:")
    assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_spool_returns_what_it_was_given():
    spool = conversation_repair.Spool()
    for i in range(20):
        spool.append([i] * i)
    assert [spool[i] for i in (19, 0, 7)] == [[19] * 19, [], [7] * 7] and len(spool) == 20
