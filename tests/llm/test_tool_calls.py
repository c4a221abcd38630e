import json
import random

import pytest

from retainery.llm.tool_calls import call_levels, canonical, link_tool_calls, violation

# The tool, its calls and their results are made up for the tests.
SCHEMA = {"type": "object", "required": ["city"], "additionalProperties": False, "properties": {
    "city": {"type": "string"}, "days": {"type": "integer", "minimum": 1, "maximum": 7},
    "units": {"enum": ["c", "f"]}, "tags": {"type": "array", "items": {"type": ["string", "null"]}}}}
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, depends_on array<string>"
RESULTS = "conv_id long, turn long, call_id string, content string"


@pytest.mark.parametrize(("value", "problem"), [
    ({"city": "Rom"}, None), ({"city": "Rom", "days": 2.0, "units": "c", "tags": ["a", None]}, None),
    ({}, "$.city: missing"), ({"city": 1}, "$.city: not string"), ({"city": "x", "days": True}, "$.days: not integer"),
    ({"city": "x", "days": 9}, "$.days: out of range"), ({"city": "x", "units": "k"}, "$.units: not among the allowed values"),
    ({"city": "x", "z": 1}, "$.z: not known"), ({"city": "x", "tags": ["a", 2]}, "$.tags[1]: not string or null"), ([], "$: not object"),
])
def test_arguments_are_checked(value, problem):
    assert violation(value, SCHEMA) == problem


def test_canonical_json_is_stable():
    text = '{"b": [1.0, 2.5, {"z": null, "é": "ü"}], "a": 1e2, "c": true}'
    assert canonical(json.loads(text)) == '{"a":100,"b":[1,2.5,{"z":null,"é":"ü"}],"c":true}'


def test_calls_meet_their_results_in_order(spark):
    good = '{"city": "Rom"}'
    calls = [(1, 5, "a", "weather", good, ["b", "b", "gone"]), (1, 1, "b", "weather", good, None), (1, 2, "c", "weather", good, ["a"]),
             (2, 1, "a", "weather", good, ["b"]), (2, 2, "b", "weather", good, ["a"]), (2, 3, "d", "weather", good, ["b"]),
             (3, 1, "x", "fly", good, None), (3, 2, "y", "weather", "{", None), (3, 3, "z", "weather", None, None),
             (3, 4, "n", "weather", '{"city": NaN}', []), (3, 5, "m", "weather", good, None), (None, 1, "a", "weather", good, None),
             (3, None, None, None, None, None)]
    results = [(1, 6, "a", '{"t": 1.0}'), (1, 9, "a", "later"), (1, 2, "b", "not JSON"), (1, 1, "c", "1"), (2, 9, "a", "1"),
               (2, 9, "b", "1"), (2, 9, "d", "1"), (3, 9, "x", None), (9, 9, "x", "1"), (None, 2, "a", "1")]
    tools = spark.createDataFrame([("weather", json.dumps(SCHEMA))] * 2, "name string, schema string")
    calls, results = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS)
    rows = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert {key: (r.level, r.problem) for key, r in rows.items()} == {
        (1, "a"): (1, None), (1, "b"): (0, None), (1, "c"): (2, "result before the call"), (2, "a"): (None, "circular dependency"),
        (2, "b"): (None, "circular dependency"), (2, "d"): (None, "circular dependency"), (3, "x"): (0, "no such tool"),
        (3, "y"): (0, "$: not JSON"), (3, "z"): (0, "$: not JSON"), (3, "n"): (0, "$: not JSON"), (3, "m"): (0, "no result")}
    assert rows[1, "a"].json == '{"arguments":{"city":"Rom"},"id":"a","name":"weather","result":{"t":1}}'
    assert rows[1, "b"].json.endswith('"result":"not JSON"}')
    assert link_tool_calls(calls.where("false"), results, tools).count() == 0


def test_values_that_json_cannot_hold(spark):
    nested = "[" * 3000 + "]" * 3000
    odd = ['{"city": 1e999}', '{"city": "\\ud800"}', nested, '{"\\udc00": 1}', '{"city": ' + "9" * 5000 + "}"]
    calls = spark.createDataFrame([(1, k, f"c{k}", "weather", text, None) for k, text in enumerate(odd)], CALLS)
    results = spark.createDataFrame([(1, 9, f"c{k}", text) for k, text in enumerate(odd)], RESULTS)
    tools = spark.createDataFrame([("weather", json.dumps(SCHEMA))], "name string, schema string")
    rows = link_tool_calls(calls, results, tools).orderBy("turn").collect()
    assert [r.problem for r in rows] == ["$: not JSON"] * len(odd)
    for row, text in zip(rows, odd, strict=True):
        step = json.loads(row.json)
        assert (step["arguments"], step["result"]) == (text, text)


def test_levels_equal_a_walk_through_every_call(spark):
    rng = random.Random(5)
    needs = {(conv, k): rng.sample(range(12), rng.choice([0, 0, 1, 1, 2])) for conv in range(30) for k in range(10)}

    def level(conv, call, above=()):
        if call in above:
            return None
        below = [level(conv, need, (*above, call)) for need in needs[conv, call] if (conv, need) in needs]
        return None if None in below else max(below, default=-1) + 1

    calls = [(conv, 0, str(k), None, None, list(map(str, need))) for (conv, k), need in needs.items()]
    rows = call_levels(spark.createDataFrame(calls, CALLS)).collect()
    assert {(r.conv_id, int(r.call_id)): r.level for r in rows} == {key: level(*key) for key in needs}
