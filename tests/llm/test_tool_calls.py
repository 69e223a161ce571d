"""Chat formatting on a made-up conversation with every kind of call."""

from __future__ import annotations

import json
import random

from vaxspark.llm.tool_calls import call_levels, format_chats

MESSAGES = "conv_id long, turn int, role string, text string"
CALLS = "conv_id long, turn int, call_id string, needs string, tool string, arguments string"
RESULTS = "conv_id long, turn int, call_id string, content string"
TOOLS = "tool string, parameters array<struct<name string, type string, required boolean>>"


def test_calls_are_linked_checked_and_ordered(spark):
    messages = spark.createDataFrame([(1, 0, "user", 'Find "x"'), (1, 1, "assistant", None), (1, None, None, "stray")], MESSAGES)
    calls = [
        (1, 1, "b", "a", "find", '{"n": 2,  "text": "x"}'), (1, 1, "a", None, "find", '{"text": "é"}'), (1, 1, "c", None, "find", '{"n": "2"}'),
        (1, 1, "d", None, "find", "not json"), (1, 1, "e", None, "other", "{}"), (1, 1, None, None, "find", '{"text": "x", "z": 1}'),
        (1, 5, "f", "g", "find", '{"text": "x"}'), (1, 5, "g", "f", "find", '{"text": "x"}'), (1, 5, "h", None, "find", '{"text": null}'),
        (1, 5, "i", None, None, None),
    ]
    results = [(1, 2, "a", "first"), (1, 3, "a", "later"), (1, 2, "h", "early"), (1, 2, "unknown", "?"), (2, 2, "b", "elsewhere"), (1, 2, None, "?")]
    tools = [("find", [("text", "string", True), ("n", "integer", False)])]
    out = format_chats(
        messages, spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame(tools, TOOLS)
    ).collect()
    by_id = {r["call_id"]: r for r in out if r["level"] > 0}
    assert len(out) == len(calls) + 3
    assert by_id["b"]["message"] == '{"arguments":{"n":2,"text":"x"},"call_id":"b","role":"tool_call","tool":"find"}'
    assert json.loads(by_id["a"]["message"])["result"] == "first"
    assert {k: r["level"] for k, r in by_id.items() if k in ("a", "b")} == {"a": 1, "b": 2}
    assert {k: r["problems"] for k, r in by_id.items()} == {
        "a": [], "b": [], "c": ["missing text", "n is not of type integer"], "d": ["arguments are not a JSON object"],
        "e": ["unknown tool"], None: ["unknown z", "no identifier"], "f": ["needs itself"], "g": ["needs itself"],
        "h": ["text is not of type string", "answered before the call"], "i": ["unknown tool"],
    }
    said = {r["message"] for r in out if r["level"] == 0}
    assert said == {'{"content":"Find \\"x\\"","role":"user"}', '{"role":"assistant"}', '{"content":"stray"}'}


def test_arguments_are_canonical_and_never_lost(spark):
    """Equal numbers are written alike; what isn't JSON stays as text."""
    long = 'say \\"5.0,\\" ' * 50_000
    given = ['{"a": 1E2, "b": [100, 100.0, -0.5]}', '{"t": "x:5.0,"}', '{"t": "%s"}' % long, 'broken {"a": 1.0}', None, "[1.0]", "7.0"]
    calls = spark.createDataFrame([(1, 0, str(i), None, "t", text) for i, text in enumerate(given)], CALLS)
    empty = [spark.createDataFrame([], schema) for schema in (MESSAGES, RESULTS, TOOLS)]
    found = {r["call_id"]: r["message"] for r in format_chats(empty[0], calls, *empty[1:]).collect()}
    assert found["0"].startswith('{"arguments":{"a":100,"b":[100,100,-0.5]},')
    said = [json.loads(found[str(i)]).get("arguments") for i in range(len(given))]
    assert said[1:] == [{"t": "x:5.0,"}, json.loads(given[2]), given[3], None, [1], 7]


def test_order_of_calls_with_several_needs(spark):
    """Levels against the longest path, found by trying all; some needs run in circles."""
    dice = random.Random(3)
    needs = {(c, str(i)): {str(dice.randrange(i if c % 3 else 9)) for _ in range(dice.randrange(3)) if i} for c in range(12) for i in range(9)}

    def level(conv, call, seen=()):
        if call in seen:
            return float("inf")
        return max((1 + level(conv, n, (*seen, call)) for n in needs[conv, call]), default=0)

    rows = [(c, 0, i, n, None, None) for (c, i), all_needs in needs.items() for n in all_needs or [None]]
    found = {(r["conv_id"], r["call_id"]): r["level"] for r in call_levels(spark.createDataFrame(rows, CALLS)).collect()}
    expected = {key: level(*key) for key in needs}
    assert found == {key: None if value == float("inf") else value for key, value in expected.items()}
    assert {None, 0, 1, 2, 3} <= set(found.values())


def test_long_chains(spark):
    rows = [(1, 0, str(i), str(i - 1) if i else None, None, None) for i in range(70)] + [(1, 0, "x", "x", None, None), (1, 0, "y", "x", None, None)]
    levels = {r["call_id"]: r["level"] for r in call_levels(spark.createDataFrame(rows, CALLS)).collect()}
    assert levels == {str(i): i for i in range(70)} | {"x": None, "y": None}


def test_empty_tables(spark):
    empty = [spark.createDataFrame([], schema) for schema in (MESSAGES, CALLS, RESULTS, TOOLS)]
    assert format_chats(*empty).collect() == []
