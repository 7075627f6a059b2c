import json

import pytest

from tabrisk.llm.tool_calls import canonical_json, format_chats, schema_errors, write_call

# Chat turns, tools and arguments are made up for these tests.
SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}, "days": {"type": "integer", "minimum": 1}, "unit": {"enum": ["c", "f"]}},
    "required": ["city"],
    "additionalProperties": False,
}
MESSAGES = "conv_id long, turn int, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string, json string"


def call(call_id, arguments, name="weather"):
    return (call_id, name, arguments if isinstance(arguments, str) else json.dumps(arguments))


def use(call_id):
    return {"$result": call_id}


CHAT = [
    (1, 0, "user", "Wie wird das Wetter?", None, None, "x"),
    (1, 1, "assistant", None, [call("c", {"city": use("b")}), call("b", {"city": use("a"), "days": 2.0}), call("a", {"city": "Köln"})], None, "x"),
    (1, 2, "tool", "third", None, "c", "x"),
    (1, 3, "tool", "first", None, "a", "x"),
    (1, 4, "tool", "second", None, "b", "x"),
    (1, 5, "assistant", "Sonnig.", [], None, "x"),
]


def ordered(df):
    rows = df.collect()
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in (r.conv_id, r.turn, r.level, r.place, r.part, r.json)))


def tools(spark):
    return spark.createDataFrame([("weather", json.dumps(SCHEMA))] * 2 + [(None, None)], "name string, schema string")


def test_results_follow_calls_in_order_of_use(spark):
    rows = ordered(format_chats(spark.createDataFrame(CHAT, MESSAGES), tools(spark)))
    short = [(v["type"], v.get("id") or v.get("role")) for v in (json.loads(r.json) for r in rows)]
    assert short == [
        ("message", "user"), ("message", "assistant"), ("call", "a"), ("result", "a"), ("call", "b"), ("result", "b"),
        ("call", "c"), ("result", "c"), ("message", "assistant"),
    ]
    assert all(r.problems == [] for r in rows)
    assert rows[2].json == '{"arguments":{"city":"Köln"},"id":"a","name":"weather","type":"call"}'


def test_odd_chats(spark):
    chat = [
        (2, 1, "assistant", "x", [call("p", {"city": use("q")}), call("q", {"city": use("p")}), call("r", "{oops"), call("s", {"city": 1, "x": 2}, "other")], None, "x"),
        (2, 2, "tool", "nobody asked", None, "zz", "x"),
        (2, 3, "tool", "again", None, "r", "x"),
        (2, 4, "tool", "and again", None, "r", "x"),
        (2, 5, "tool", None, None, None, "x"),
        (2, 6, "assistant", "", [call("r", {"city": "Rom"}), call(None, {"days": 0, "unit": "k"})], None, "x"),
        (None, None, None, None, None, None, None),
        (None, 1, "assistant", "y", [call("a", {"city": "Bonn"})], None, "x"),
        (None, 2, "tool", "z", None, "a", "x"),
    ]
    rows = ordered(format_chats(spark.createDataFrame(chat, MESSAGES), tools(spark)))
    got = {}
    for r in rows:
        v = json.loads(r.json)
        got.setdefault((r.conv_id, v["type"], v.get("id")), []).append(r.problems)
    assert got[2, "call", "p"] == got[2, "call", "q"] == [["no result", "circular"]]
    assert got[2, "call", "r"] == [["$: not JSON"], ["repeated"]]
    assert got[2, "call", "s"] == [["no result", "$: unknown tool"]]
    assert got[2, "call", None] == [["no result", "$.city: missing", "$.days: out of bounds", "$.unit: not one of the allowed values"]]
    assert sorted(got[2, "result", "r"]) == [[], ["repeated"]]
    assert got[2, "result", "zz"] == got[2, "result", None] == [["no call"]]
    assert got[None, "call", "a"] == got[None, "result", "a"] == [[]]
    assert len(rows) == 4 + 6 + 1 + 4 + 1
    assert format_chats(spark.createDataFrame(chat, MESSAGES).limit(0), tools(spark)).count() == 0


def test_rows_with_the_same_place_are_marked_not_removed(spark):
    # Made-up turns: a repeated message, and another one with the same turn and call identifier.
    chat = [
        (3, 1, "assistant", "x", [call("a", {"city": "Rom"})], None, "x"),
        (3, 1, "assistant", "x", [call("a", {"city": "Rom"})], None, "x"),
        (3, 1, "assistant", "y", [call("a", {"city": "Bonn"})], None, "x"),
        (3, 2, "tool", "z", None, "a", "x"),
        (3, 2, "tool", "z", None, "a", "x"),
    ]
    got = [(json.loads(r.json), r.problems) for r in format_chats(spark.createDataFrame(chat, MESSAGES), tools(spark)).collect()]
    asked = [(v["arguments"]["city"], problems) for v, problems in got if v["type"] == "call"]
    assert sorted(asked) == [("Bonn", []), ("Rom", ["repeated"]), ("Rom", ["repeated"])]
    assert sorted(problems for v, problems in got if v["type"] == "result") == [[], ["repeated"]]


def test_schema_and_canonical_form():
    assert schema_errors({"city": "x", "days": True}, SCHEMA) == ["$.days: not of type integer"]
    assert schema_errors([1, "a"], {"type": "array", "items": {"type": ["string", "null"]}}) == ["$[0]: not of type string/null"]
    assert canonical_json({"b": 1.0, "a": [None, 0.5, {"d": "é", "c": True}]}) == '{"a":[null,0.5,{"c":true,"d":"é"}],"b":1}'


@pytest.mark.parametrize(
    "arguments, schema, problem",
    [
        ('{"a":1}', "{not json", "schema is not valid"),
        ('{"a":1}', '{"type":"object","required":3}', "schema is not valid"),
        ('{"a":1}', '{"properties":{"a":true}}', None),
        ('{"a":1}', '{"properties":{"a":false}}', "not allowed"),
        ("[" * 100_000 + "]" * 100_000, "{}", "nested too deeply"),
        ('{"a":"\\ud800"}', "{}", None),
        ('{"a":NaN}', "{}", "not JSON"),
        ('{"a":-Infinity}', "{}", "not JSON"),
        ('{"a":1e999}', "{}", "not JSON"),
    ],
)
def test_odd_calls_are_reported_and_written_as_json(arguments, schema, problem):
    """Made-up arguments and schemas, each broken in another way."""

    def refuse(name):
        raise AssertionError(name)

    written, problems = write_call("c", "tool", arguments, schema)
    assert json.loads(written.encode("utf-8"), parse_constant=refuse)["id"] == "c"
    assert (problem is None) == (problems == []) and (problem or "") in " ".join(problems)
