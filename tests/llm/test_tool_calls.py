"""Tool calls in chats: order, checks and canonical JSON of made-up calls."""

import json
import random

import pytest

from campusflow.llm.tool_calls import call_steps, format_tool_calls

SCHEMAS = [("add", "a", "integer", True), ("add", "b", "number", True), ("find", "text", "string", True), ("find", "in", "object", False)]


@pytest.fixture(scope="module")
def formatted(spark):
    calls = [
        (1, 1, "x", "add", '{"b": 2.50, "a": 1}'), (1, 3, "y", "find", '{"text": "$result:x", "in": {"z": 1, "a": [true, null]}}'),
        (1, 5, "z", "find", '{"text": "$result:y"}'), (1, 7, "w", "add", '{"a": "one"}'), (1, 9, "u", "none", "{}"), (1, 11, "v", "find", "not json"),
        (2, 1, "p", "find", '{"text": "$result:q"}'), (2, 2, "q", "find", '{"text": "$result:p"}'), (2, 3, "r", "find", '{"text": "$result:lost"}'),
        (2, 4, "s", "find", '{"text": "x", "more": 1}'), (2, 4, "s", "find", '{"text": "x", "more": 1}'), (3, 1, None, "find", "{}"), (4, None, "n", None, None)]
    results = [(1, c, '{"ok":true}') for c in "xyzwuv"] + [(2, c, "plain words") for c in "pqr"] + [(5, "only", None)]
    df = format_tool_calls(spark.createDataFrame(calls, "conv_id int, turn int, call_id string, name string, arguments string"),
                           spark.createDataFrame(results, "conv_id int, call_id string, content string"),
                           spark.createDataFrame(SCHEMAS, "name string, argument string, type string, required boolean"))
    return {(r.conv_id, r.call_id): r for r in df.collect()}


def test_steps_follow_references(formatted):
    assert [formatted[1, c].step for c in "xyz"] == [0, 1, 2]
    assert formatted[2, "p"].step is None and "cycle" in formatted[2, "q"].problems


def test_problems(formatted):
    problems = {k[1]: r.problems for k, r in formatted.items()}
    assert problems["x"] == problems["y"] == problems["z"] == ""
    assert problems["w"] == "missing b; wrong type of a" and problems["u"] == "unknown tool"
    assert "no object" in problems["v"] and "unknown reference" in problems["r"]
    assert set(problems["s"].split("; ")) == {"no result", "repeated id", "unknown more"}
    assert problems["only"].startswith("no call") and len(formatted) == 12


def test_messages_are_canonical_json(formatted):
    text = formatted[1, "y"].message
    value = json.loads(text)
    assert text == json.dumps(value, sort_keys=True, separators=(",", ":"))
    assert value == {"id": "y", "name": "find", "arguments": {"text": "$result:x", "in": {"z": 1, "a": [True, None]}}, "result": {"ok": True}}


def test_long_chains_and_empty_tables(spark):
    calls = [(1, i, f"c{i}", "find", json.dumps({"text": f"$result:c{i - 1}" if i else "start"})) for i in range(12)]
    make = lambda rows: format_tool_calls(
        spark.createDataFrame(rows, "conv_id int, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame([(1, r[2], "1") for r in rows], "conv_id int, call_id string, content string"),
        spark.createDataFrame(SCHEMAS, "name string, argument string, type string, required boolean"))
    assert {r.call_id: r.step for r in make(calls).collect()} == {f"c{i}": i for i in range(12)}
    assert make([]).count() == 0


def test_steps_of_tangled_calls(spark):
    draw = random.Random(3)
    needs = {i: set(draw.choices(range(i), k=draw.choice([0, 1, 1, 1, 2, 3]))) if i else set() for i in range(80)}
    needs |= {90: {91}, 91: {92}, 92: {90}, 93: {92, 5}, 94: {94}}  # two cycles, and a call behind one
    steps, turns = {}, {i: draw.randrange(200) for i in needs}
    for i in range(80):
        steps[i] = 1 + max((steps[j] for j in needs[i]), default=-1)
    links = spark.createDataFrame([(1, f"c{i}", f"c{j}", turns[j]) for i, js in needs.items() for j in js], "conv_id int, call_id string, needs string, turn int")
    latest = {}
    for i in range(80):
        latest[i] = max((max(turns[j], latest[j]) for j in needs[i]), default=-1)
    found = call_steps(links).collect()
    assert {r.call_id: r.step for r in found} == {f"c{i}": steps.get(i) for i, js in needs.items() if js}
    assert {r.call_id: r.latest for r in found if r.step} == {f"c{i}": latest[i] for i, js in needs.items() if js and i < 80}


def test_other_turns_stay_messages(spark):
    calls = spark.createDataFrame([(1, 2, "x", "find", '{"text": "a"}')], "conv_id int, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "x", "1")], "conv_id int, call_id string, content string")
    turns = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, 1, "user", "Find \"a\".")], "conv_id int, turn int, role string, text string")
    schemas = spark.createDataFrame(SCHEMAS, "name string, argument string, type string, required boolean")
    rows = format_tool_calls(calls, results, schemas, turns).orderBy("conv_id", "step", "turn", "call_id").collect()
    assert [r.message for r in rows[:2]] == ['{"role":"system","text":"Be brief."}', '{"role":"user","text":"Find \\"a\\"."}']
    assert [r.call_id for r in rows] == [None, None, "x"] and all(r.valid for r in rows)


def test_turns_keep_their_order_and_calls_wait_for_what_they_need(spark):
    calls = [(1, 1, "late", "find", '{"text": "$result:early"}'), (1, 3, "early", "find", '{"text": "a"}'),
             (1, 5, "quote", "find", json.dumps({"text": 'Write "$result:abc" there, or \\', "in": {"$result:key": 1}}))]
    turns = [(1, 0, "user", "Hello"), (1, 2, "user", "Go on"), (1, 4, "user", "More"), (1, 9, "user", "Thanks, bye")]
    df = format_tool_calls(spark.createDataFrame(calls, "conv_id int, turn int, call_id string, name string, arguments string"),
                           spark.createDataFrame([(1, c[2], "1") for c in calls], "conv_id int, call_id string, content string"),
                           spark.createDataFrame(SCHEMAS, "name string, argument string, type string, required boolean"),
                           spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = df.orderBy("conv_id", "place", "step", "turn", "call_id").collect()
    assert [r.call_id or json.loads(r.message)["text"] for r in rows] == ["Hello", "Go on", "early", "late", "More", "quote", "Thanks, bye"]
    assert all(r.valid for r in rows)
