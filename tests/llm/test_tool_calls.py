"""Tool calls are linked, ordered and validated; all turns here are made up."""

import json

from tidemark.llm.tool_calls import format_tool_turns

TOOLS = [("add", "a", "integer", True), ("add", "b", "number", True), ("add", "note", "string", False)]
COLUMNS = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"


def formatted(spark, rows):
    tools = spark.createDataFrame(TOOLS, "tool string, parameter string, type string, required boolean")
    return format_tool_turns(spark.createDataFrame(rows, COLUMNS), tools)


def call(conv, turn, call_id, arguments, tool="add"):
    return (conv, turn, "tool_call", None, call_id, tool, arguments)


def result(conv, turn, call_id):
    return (conv, turn, "tool_result", "3", call_id, None, None)


def test_order_links_and_canonical_arguments(spark):
    uses = '{"b": {"result_of": "x"},  "a": 1}'
    rows = [(1, 0, "user", 'say "hi"', None, None, None), call(1, 1, "y", uses), result(1, 2, "x"), call(1, 3, "x", '{"b":2.5,"a":1}'), result(1, 4, "y")]
    got = sorted(formatted(spark, rows).collect(), key=lambda r: (r["after"], r["depth"], r["turn"]))
    order = [(r["role"], r["call_id"]) for r in got]
    assert order == [("user", None), ("tool_call", "x"), ("tool_result", "x"), ("tool_call", "y"), ("tool_result", "y")]
    assert all(r["errors"] == [] for r in got) and [r["linked"] for r in got] == [None, True, True, True, True]
    message = got[3]["message"]
    assert message == json.dumps(json.loads(message), sort_keys=True, separators=(",", ":"))
    assert json.loads(message)["arguments"] == json.loads(uses)


def test_faults_are_named(spark):
    rows = [
        call(1, 1, "a", '{"a":"x","c":1}'), call(1, 2, "b", "no json"), call(1, 3, None, '{"a":1,"b":1}'),
        call(1, 4, "d", '{"a":1,"b":{"result_of":"e"}}'), call(1, 5, "e", '{"a":1,"b":{"result_of":"d"}}'),
        call(1, 6, "f", "{}", "other"), result(1, 7, "gone"), result(1, 8, "d"), result(1, 9, "e"), call(2, 1, "a", None),
        call(None, 1, "z", '{"a":1,"b":1}'), (3, None, None, None, None, None, None),
    ]
    got = {(r["conv_id"], r["turn"]): r["errors"] for r in formatted(spark, rows).collect()}
    assert len(got) == len(rows)
    assert got[1, 1] == ["a is no integer", "missing b", "unexpected c", "no result"]
    assert got[1, 2] == ["arguments are no JSON object", "no result"]
    assert got[1, 3] == ["no call id"] and got[None, 1] == ["no call id"] and got[1, 7] == ["no call"]
    assert got[1, 4] == got[1, 5] == ["circular use of results"]
    assert got[1, 6] == ["unknown tool other", "no result"] and got[3, None] == []
    assert formatted(spark, []).count() == 0
