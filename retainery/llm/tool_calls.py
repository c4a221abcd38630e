"""Linking tool calls with their results for training on conversations.

Calls and results meet by their identifier, calls are ordered so that each follows those whose
results it uses, arguments are checked against the tool's schema, and every step is written as
canonical JSON. All of it works on rows, so a conversation may be of any length.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import stored

TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
    "integer": int, "number": (int, float),
}


def canonical(value: object) -> str:
    """JSON with sorted keys, no white space, and whole numbers without a fraction.

    Infinite or undefined numbers and halves of surrogate pairs raise ``ValueError``.
    """
    def plain(x: object) -> object:
        if isinstance(x, dict):
            return {key: plain(item) for key, item in x.items()}
        if isinstance(x, list):
            return [plain(item) for item in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2**53 else x

    out = json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    out.encode()
    return out


def violation(value: object, schema: dict, at: str = "$") -> str | None:
    """The first way in which a value breaks a JSON schema, or ``None``.

    Knows type, enum, required, properties, additionalProperties, items, minimum and maximum.
    """
    if kind := schema.get("type"):
        kinds = [kind] if isinstance(kind, str) else kind
        whole = isinstance(value, float) and value.is_integer() and "integer" in kinds
        if not whole and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
            return f"{at}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not among the allowed values"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if not schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf):
            return f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, item in value.items():
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: not known"
            if found := violation(item, known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        return next(filter(None, (violation(x, schema.get("items", {}), f"{at}[{k}]") for k, x in enumerate(value))), None)
    return None


def _json(text: str | None) -> object:
    def refuse(name: str) -> None:
        raise ValueError(name)
    return json.loads(text or "", parse_constant=refuse)


@F.pandas_udf(StringType())
def argument_problem(arguments: pd.Series, schema: pd.Series) -> pd.Series:
    """Why a call's arguments are not valid, or null."""
    def problem(text: str | None, rules: str | None) -> str | None:
        if rules is None:
            return "no such tool"
        try:
            value = _json(text)
            canonical(value)  # what cannot be written again is not valid either
            return violation(value, json.loads(rules))
        except (ValueError, RecursionError):
            return "$: not JSON"
    return pd.Series([problem(*pair) for pair in zip(arguments, schema, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def canonical_step(call_id: pd.Series, name: pd.Series, arguments: pd.Series, result: pd.Series) -> pd.Series:
    """A call and its result as one line of canonical JSON; what has no such form stays a string."""
    def value(text: str | None) -> str:
        try:
            return canonical(None if text is None else _json(text))
        except (ValueError, RecursionError):
            return canonical(text)
    return pd.Series([f'{{"arguments":{value(a)},"id":{canonical(i)},"name":{canonical(n)},"result":{value(r)}}}'
                      for i, n, a, r in zip(call_id, name, arguments, result, strict=True)], dtype=object)


def call_levels(calls: DataFrame) -> DataFrame:
    """Each call's place in the order of use: 0, or one more than the latest call it depends on.

    Calls that wait for each other, and those behind them, get null. Each round settles the calls
    whose dependencies are settled, so there are as many rounds as the longest chain has calls.
    """
    nodes = calls.select("conv_id", "call_id").distinct()
    needs = calls.select("conv_id", "call_id", F.explode(F.array_distinct("depends_on")).alias("need"))
    there = nodes.withColumnRenamed("call_id", "need")
    waiting = stored(needs.join(there, ["conv_id", "need"]), "calls")
    done, level = [], 0
    open_calls = stored(nodes, "calls")
    while not open_calls.isEmpty():
        ready = stored(open_calls.join(waiting, ["conv_id", "call_id"], "left_anti"), "calls")
        if ready.isEmpty():
            done.append(open_calls.withColumn("level", F.lit(None).cast("int")))
            break
        done.append(ready.withColumn("level", F.lit(level)))
        open_calls = stored(open_calls.join(ready, ["conv_id", "call_id"], "left_anti"), "calls")
        waiting = stored(waiting.join(ready.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_anti"), "calls")
        level += 1
    out = done[0] if done else nodes.withColumn("level", F.lit(0))
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its result, its order, its problem if any, and its canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON) and depends_on (call ids); ``results``:
    conv_id, turn, call_id and content; ``tools``: name and schema (JSON). Of repeated results the
    earliest counts, of repeated calls each stays. Sorted by ``level``, then turn, then id, the calls of
    a conversation follow those they depend on. ``problem`` is null for a call that can be used: its arguments
    are valid, its dependencies are not circular, and a result follows it. Numbers out of range, halves
    of surrogate pairs and nesting too deep to read count as "not JSON". Rows with a null
    conversation or call id are left out.
    """
    keys = ["conv_id", "call_id"]
    calls = calls.select(*keys, "turn", "name", "arguments", "depends_on").dropna(subset=keys)
    first = results.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct("turn", "content")).alias("answer"))
    tools = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = calls.join(first, keys, "left").join(call_levels(calls), keys).join(tools, "name", "left")
    problem = F.coalesce(
        argument_problem("arguments", "schema"), F.when(F.col("level").isNull(), "circular dependency"),
        F.when(F.col("answer").isNull(), "no result"), F.when(F.col("answer.turn") < F.col("turn"), "result before the call"))
    return linked.select("conv_id", "level", "turn", "call_id", "name", problem.alias("problem"),
                         canonical_step("call_id", "name", "arguments", "answer.content").alias("json"))
