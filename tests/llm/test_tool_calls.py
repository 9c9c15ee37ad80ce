"""Linking, order, checks and canonical JSON of tool calls. All calls are made up."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from dunlin.llm import tool_calls
from dunlin.llm.tool_calls import canonical, link_calls, parse, schema_fault, write_call

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer", "minimum": 0, "maximum": 9}, "b": {"type": "array", "items": {"type": "string"}},
                                  "c": {"enum": ["x", None]}}}}
CALLS = "conversation long, call_id string, turn long, tool string, arguments string, after string, extra string"
RESULTS = "conversation long, call_id string, turn long, content string"


@pytest.mark.parametrize("arguments, fault", [
    ('{"a": 1}', None), ('{"a": 2.0, "b": ["x"], "c": null}', None), ("{}", "arguments lacks a"), ('{"a": true}', "arguments.a is not of type integer"),
    ('{"a": 10}', "arguments.a is out of range"), ('{"a": 1, "z": 1}', "arguments has unknown z"), ('{"a": 1, "b": ["x", 1]}', "arguments.b[1] is not of type string"),
    ('{"a": 1, "c": "y"}', "arguments.c is not one of the allowed values"), ("[]", "arguments is not of type object")])
def test_arguments_are_held_against_their_schema(arguments, fault):
    assert schema_fault(parse(arguments), SCHEMAS["add"]) == fault


def test_canonical_json_sorts_keys_and_reads_back():
    assert canonical(parse('{"b": [1.0, 2.5, "é"], "a": {"d": null, "c": true}}')) == '{"a":{"c":true,"d":null},"b":[1,2.5,"é"]}'
    for broken in ("{", '{"a": NaN}', "[" * 100_000):
        written, fault = write_call("1", "add", broken, None, SCHEMAS)
        assert fault == "arguments are not JSON" and json.loads(written)["arguments"] == broken


def test_calls_follow_what_they_use(spark):
    draw = random.Random(3)
    names = [f"c{i}" for i in range(300)]
    before = {name: draw.choice(names[:i]) if i and draw.random() < 0.8 else None for i, name in enumerate(names)}
    turns = {name: draw.randrange(50) for name in names}
    calls = [(1, name, turns[name], "add", '{"a": 1}', before[name], None) for name in names]
    rows = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([(1, n, 60, "r") for n in names], RESULTS), SCHEMAS).collect()
    place = {row["call_id"]: row["position"] for row in rows}
    assert sorted(place.values()) == list(range(300))
    assert all(place[name] > place[other] for name, other in before.items() if other)
    assert {row["status"] for row in rows} == {"ok"}


def test_every_call_and_result_gets_a_status(spark):
    call = lambda name, turn, after=None, arguments='{"a": 1}', tool="add", conversation=1: (conversation, name, turn, tool, arguments, after, "x")
    calls = [call("a", 0), call("a", 0), call("b", 1, "a"), call("c", 2, "d"), call("d", 3, "c"), call("e", 4, "none"), call(None, 5),
             call("f", 6, arguments=None), call("g", 7, tool=None), call("a", None, conversation=None)]
    results = [(1, "a", 1, "first"), (1, "a", 2, "second"), (1, "e", 5, None), (1, None, 6, "r"), (2, "z", 1, "r"), (None, "a", None, "r")]
    rows = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    found, further = defaultdict(dict), []
    for row in sorted(rows, key=lambda row: row["position"]):
        if row["call_id"] in found[row["conversation"]]:
            further.append((row["call_id"], row["status"], json.loads(row["json"])["result"]))
        else:
            found[row["conversation"]][row["call_id"]] = row["status"]
    assert further == [("a", "repeated identifier", "second")]
    assert found == {1: {"a": "ok", "b": "unanswered", "c": "circular", "d": "circular", "e": "ok", None: "ok", "f": "arguments lacks a",
                         "g": "unknown tool"}, 2: {"z": "no call"}, None: {"a": "ok"}}
    assert json.loads(next(r["json"] for r in rows if r["conversation"] == 1 and r["call_id"] == "a"))["result"] == "first"


def test_identifiers_may_start_again_each_turn(spark):
    calls = [(1, name, turn, "add", f'{{"a": {turn}}}', after, None) for turn in (0, 2, 4) for name, after in (("call_0", None), ("call_1", "call_0"))]
    calls += [(1, "call_0", 4, "add", '{"a": 5}', None, None), (1, "call_0", 6, "add", '{"a": 6}', "call_0", None)]
    results = [(1, name, turn, f"{name} in {turn}") for turn in (1, 5) for name in ("call_0", "call_1")] + [(1, "call_0", 5, "one more")]
    rows = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).orderBy("position").collect()
    found = [(row["call_id"], json.loads(row["json"])["arguments"]["a"], json.loads(row["json"])["result"]) for row in rows]
    assert sorted(found, key=str) == sorted([
        ("call_0", 0, "call_0 in 1"), ("call_1", 0, "call_1 in 1"), ("call_0", 2, None), ("call_1", 2, None), ("call_0", 4, "call_0 in 5"),
        ("call_0", 5, "one more"), ("call_1", 4, "call_1 in 5"), ("call_0", 6, None)], key=str)
    assert [a for _, a, _ in found] == [0, 0, 2, 2, 4, 5, 4, 6]
    assert {row["status"] for row in rows} == {"ok", "unanswered"}


def test_no_calls_give_no_rows(spark):
    assert link_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect() == []


@pytest.mark.parametrize("schema, good, bad", [
    ({"type": ["string", "null"]}, ["a", None], [1]),
    ({"anyOf": [{"type": "integer"}, {"const": "auto"}]}, [3, "auto"], ["other", True]),
    ({"oneOf": [{"minimum": 2}, {"type": "integer"}]}, [1, 2.5], [3]),
    ({"type": "string", "pattern": "^x", "maxLength": 2}, ["x", "xy"], ["y", "xyz"]),
    ({"exclusiveMinimum": 0, "exclusiveMaximum": 1e300}, [0.1, 1e299], [0, 1e300]),
    ({"enum": [1.0, "1"]}, [1, "1"], [True]),
    ({"additionalProperties": {"type": "integer"}, "properties": {"a": {}}}, [{"a": "x", "b": 1}], [{"b": "x"}]),
])
def test_schema_keywords(schema, good, bad):
    tool_calls.check_schema(schema)
    assert [tool_calls.schema_fault(value, schema) for value in good] == [None] * len(good)
    assert all(tool_calls.schema_fault(value, schema) for value in bad)


def test_unknown_keywords_are_refused():
    with pytest.raises(ValueError, match="patternProperties"):
        tool_calls.check_schema({"properties": {"a": {"items": {"patternProperties": {}}}}})


def test_half_an_emoji_is_written_as_an_escape():
    written, fault = tool_calls.write_call("1", "t", '{"\\ud83d": "cut \\ud83d"}', None, {"t": {"additionalProperties": False}})
    assert written.encode() and fault.encode() and '"cut \\ud83d"' in written
