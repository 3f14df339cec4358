"""Tool calls: linking, order, schema checks and canonical JSON, on made-up chats."""

import json

from loanlens.llm.tool_calls import canonical, linked_calls, problem

SCHEMAS = {"find": {"type": "object", "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}, "tags": {"type": "array", "items": {"enum": ["a", "b"]}}}, "required": ["q"], "additionalProperties": False}}

CALLS = [
    (1, "a", 1, "find", '{"q": "x", "n": 2}'), (1, "b", 3, "find", '{"q": "$a"}'), (1, "c", 5, "find", '{"n": 1}'), (1, "d", 7, "look", "{}"), (1, "e", 9, "find", "{"), (1, "f", 11, "find", None),
    (2, "a", 5, "find", '{"q": "$b"}'), (2, "b", 6, "find", '{"q": "$c"}'), (2, "c", 7, "find", '{"q": "é"}'), (2, "d", 1, "find", '{"q": "free"}'),
    (3, "a", 1, "find", '{"q": "$b"}'), (3, "b", 2, "find", '{"q": "$a"}'), (3, "c", 3, "find", '{"q": "$a"}'), (3, "d", 4, "find", '{"q": "ok"}'),
    (4, "a", 2, "find", '{"q": "later"}'), (4, "a", 1, "find", '{"q": "first"}'), (None, "a", 1, "find", "{}"), (5, "gone", 1, "find", '{"q": "$nowhere"}'),
]


def test_linking(spark):
    calls = spark.createDataFrame(CALLS, "conv_id long, call_id string, turn long, name string, arguments string")
    given = [(c, i, t, f"result {c}{i}") for c, i, t, *_ in CALLS if i != "gone" and (c, i) != (4, "a")] + [(4, "a", 2, "y"), (4, "a", 1, "x"), (9, "lost", 1, "r"), (2, None, 1, "r")]
    results = spark.createDataFrame(given, "conv_id long, call_id string, turn long, content string")
    rows = linked_calls(calls, results, SCHEMAS).collect()
    got = {(r.conv_id, r.call_id): r for r in rows if r.number == 1}
    assert len(got) == len({(c, i) for c, i, *_ in CALLS if c}) + 1
    assert len(rows) == len([c for c in CALLS if c[0]]) + 1
    problems = {k: r.problem for k, r in got.items() if r.problem}
    assert problems == {
        (1, "c"): "arguments.q: missing", (1, "d"): "tool: unknown", (1, "e"): "arguments: not JSON", (1, "f"): "arguments: not JSON",
        (3, "a"): "arguments: circular reference", (3, "b"): "arguments: circular reference", (3, "c"): "arguments: circular reference",
        (5, "gone"): "result: missing", (9, "lost"): "call: missing",
    }
    assert got[1, "a"].message == '{"call":{"arguments":{"n":2,"q":"x"},"id":"a","name":"find"},"result":"result 1a"}'
    order = [r.call_id for r in sorted((r for r in rows if r.conv_id == 2), key=lambda r: (r.waits, r.turn, r.call_id))]
    assert order == ["d", "c", "b", "a"]
    assert json.loads(got[4, "a"].message)["call"]["arguments"] == {"q": "first"}
    assert linked_calls(calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_reused_ids_keep_every_call_and_result(spark):
    # Chats made up for the test: 1 uses one id in every turn, 2 has differing rows of one turn.
    calls = [(1, "c", 1, "a"), (1, "c", 3, "unanswered"), (1, "c", 5, "b"), (1, "c", 5, "b"), (1, "d", 5, "$c"), (2, "c", 1, "a"), (2, "c", 1, "b"), (3, "c", 1, "a")]
    given = [(1, "c", 2, "z"), (1, "c", 6, "y"), (1, "c", 6, "y"), (1, "d", 6, "x"), (2, "c", 2, "r"), (2, "c", 2, "s"), (2, "c", 3, "t"), (3, "c", 2, "r"), (3, "c", 3, "q")]
    rows = linked_calls(
        spark.createDataFrame([(c, i, t, "find", canonical({"q": q})) for c, i, t, q in calls], "conv_id long, call_id string, turn long, name string, arguments string"),
        spark.createDataFrame(given, "conv_id long, call_id string, turn long, content string"),
        SCHEMAS,
    ).collect()
    read = lambda m: ((m["call"]["arguments"] or {}).get("q"), m["result"])
    assert sorted((r.conv_id, r.call_id, r.number, r.turn, r.waits, *read(json.loads(r.message)), r.problem) for r in rows) == [
        (1, "c", 1, 1, 0, "a", "z", None), (1, "c", 2, 3, 0, "unanswered", None, "result: missing"), (1, "c", 3, 5, 0, "b", "y", None), (1, "d", 1, 5, 0, "$c", "x", None),
        (2, "c", 1, 1, 0, "a", "r", "call: repeated id"), (2, "c", 2, 1, 0, "b", "s", "call: repeated id"), (2, "c", 3, 3, 0, None, "t", "call: repeated id"),
        (3, "c", 1, 1, 0, "a", "r", "result: repeated"), (3, "c", 2, 3, 0, None, "q", "result: repeated"),
    ]


def test_schema_problems():
    schema = SCHEMAS["find"]
    assert problem({"q": "x", "tags": ["a", "$r"]}, schema) is None
    assert problem({"q": "x", "tags": ["a", "c"]}, schema) == 'arguments.tags[1]: not one of ["a","b"]'
    assert problem({"q": "x", "n": 0}, schema) == "arguments.n: out of range"
    assert problem({"q": "x", "n": True}, schema) == 'arguments.n: not of type "integer"'
    assert problem({"q": "x", "z": 1}, schema) == "arguments.z: unknown"
    assert problem([], schema) == 'arguments: not of type "object"'
    assert canonical({"b": 1, "a": [None, "é"]}) == '{"a":[null,"é"],"b":1}'


def test_only_references_to_calls_fit_any_type(spark):
    # Chats made up for the test: prices and unknown ids are texts, not references.
    calls = [(1, "a", 1, '{"q": "x"}'), (1, "b", 2, '{"q": "y", "n": "$a"}'), (1, "c", 3, '{"q": "y", "n": "$5 lunch"}'), (1, "d", 4, '{"q": "$5 lunch", "n": "\\u0024nowhere"}'),
             (1, "e", 5, '{"q": "$5 lunch"}'), (2, "f", 1, '{"q": "y", "n": "$a"}')]
    rows = linked_calls(
        spark.createDataFrame([(c, i, t, "find", text) for c, i, t, text in calls], "conv_id long, call_id string, turn long, name string, arguments string"),
        spark.createDataFrame([(c, i, t, "r") for c, i, t, _ in calls], "conv_id long, call_id string, turn long, content string"),
        SCHEMAS,
    ).collect()
    wrong = 'arguments.n: not of type "integer"'
    assert {r.call_id: r.problem for r in rows} == {"a": None, "b": None, "c": wrong, "d": wrong, "e": None, "f": wrong}
