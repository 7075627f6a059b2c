"""Chats with tool calls as canonical JSON: calls linked to results, checked and put in order.

Calls and results are joined by conversation and identifier. A call may use the result of
another one: an argument of the form {"$result": "<call id>"} names it. Calls are put in an
order in which each comes after those it uses, and each result follows its call. Arguments are
checked against the tool's JSON schema.

The result has one row for each message, call and result, so that a very long conversation is
never gathered in one place; sorting by the order columns gives the finished chat.
"""

from __future__ import annotations

import json
import math
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import saved

REFERENCE = "$result"
_REFERENCE = r'"\$result"\s*:\s*"([^"\\]*)"'

_TYPES: dict[str, tuple[type, ...]] = {
    "object": (dict,), "array": (list,), "string": (str,), "boolean": (bool,), "number": (int, float), "integer": (int,), "null": (type(None),),
}


def canonical_json(value: Any) -> str:
    """JSON with sorted keys, no spaces, and whole numbers without a decimal part."""

    def plain(v: Any) -> Any:
        if isinstance(v, dict):
            return {str(k): plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() else v

    text = json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    # Half of a character pair is no text of its own, but its escape is valid JSON.
    return text.encode("utf-8", "backslashreplace").decode("utf-8")


def parsed_json(text: str) -> Any:
    """The value of a JSON text; ValueError for anything else, `NaN` and endless numbers included."""

    def finite(number: str) -> float:
        if math.isinf(value := float(number)):
            raise ValueError(f"{number} is out of range")
        return value

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_float=finite, parse_constant=refuse)


def schema_errors(value: Any, schema: dict | bool, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema: types, enum, required, properties, items and bounds.

    A reference to another call's result fits any schema, and so does everything if the schema is
    true; nothing fits if it is false.
    """
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: not allowed"]
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    whole = isinstance(value, float) and value.is_integer()
    fits = [
        (isinstance(value, _TYPES.get(k, ())) and (k == "boolean" or not isinstance(value, bool))) or (whole and k == "integer")
        for k in kinds
    ]
    if kinds and not any(fits):
        return [f"{at}: not of type {'/'.join(kinds)}"]
    out = []
    if "enum" in schema and value not in schema["enum"]:
        out.append(f"{at}: not one of the allowed values")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            out.append(f"{at}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            out += [f"{at}.{k}: unknown" for k in value if k not in known]
        for k in value:
            if k in known:
                out += schema_errors(value[k], known[k], f"{at}.{k}")
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        for i, item in enumerate(value):
            out += schema_errors(item, schema["items"], f"{at}[{i}]")
    return out


def write_call(call_id: str | None, name: str | None, arguments: str | None, schema: str | None) -> tuple[str, list[str]]:
    """A call as canonical JSON, and what is wrong with its arguments."""
    errors: list[str] = []
    try:
        value = parsed_json(arguments or "{}")
        # Writing it out once shows whether it can be written at all.
        canonical_json(value)
    except RecursionError:
        value, errors = arguments, ["$: nested too deeply"]
    except ValueError:
        value, errors = arguments, ["$: not JSON"]
    if schema is None:
        errors = [*errors, "$: unknown tool"]
    elif not errors:
        try:
            errors = schema_errors(value, parsed_json(schema))
        except (ValueError, TypeError, AttributeError, RecursionError):
            errors = ["$: the tool's schema is not valid"]
    return canonical_json({"arguments": value, "id": call_id, "name": name, "type": "call"}), sorted(errors)


def write_message(kind: str, role: str | None, call_id: str | None, text: str | None) -> str:
    body = {"role": role} if kind == "message" else {"id": call_id}
    return canonical_json(body | {"content": text, "type": kind})


def call_levels(uses: DataFrame, calls: DataFrame) -> DataFrame:
    """For calls (conv, call_id) that use others (conv, call_id, used): the longest chain below.

    A call that uses none, or only unknown ones, has level 0. Calls in a circle, and those that
    use them, get no level and are left out.
    """
    known = calls.select("conv", F.col("call_id").alias("used"))
    waiting = saved(uses.join(known, ["conv", "used"]).distinct().withColumn("below", F.lit(None).cast("int")))
    done = calls.join(waiting, ["conv", "call_id"], "left_anti").select("conv", "call_id", F.lit(0).alias("level"))
    done = fresh = saved(done)
    while True:
        # Each pass looks only at what the last one settled.
        met = fresh.select("conv", F.col("call_id").alias("used"), "level")
        waiting = saved(
            waiting.join(met, ["conv", "used"], "left").select("conv", "call_id", "used", F.coalesce("below", "level").alias("below"))
        )
        ready = waiting.groupBy("conv", "call_id").agg(F.count_if(F.col("below").isNull()).alias("open"), F.max("below").alias("top"))
        fresh = saved(ready.where("open = 0").select("conv", "call_id", (F.col("top") + 1).alias("level")))
        if fresh.isEmpty():
            return done
        done = saved(done.union(fresh))
        waiting = waiting.join(fresh, ["conv", "call_id"], "left_anti")


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every message, call and result as canonical JSON, with its place in the conversation.

    `messages` has conv_id, turn, role, text, tool_calls (array of id, name, arguments as JSON
    text) and tool_call_id, which a message of role `tool` uses to name the call it answers.
    `tools` has name and schema, a JSON schema as text.

    Returned are conv_id; turn, level, place and part, whose order is the chat's; json; and
    problems, a sorted array. A linked result has the place of its call and comes next to it.
    Problems are `no result`, `no call` (a result whose call is missing keeps its own place),
    `circular` (such calls come last in their turn) and errors in the arguments. Of several calls
    or results with one identifier the first by turn counts and the others are `repeated`. Null
    identifiers link to nothing. Null texts become null contents. Repeated tools count once.
    """
    base = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    calls = (
        base.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
        .select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"))
    )
    results = base.where("role = 'tool'").select("conv_id", "turn", "text", F.col("tool_call_id").alias("call_id"))
    # Rows are numbered, so that of several equal ones exactly one counts.
    calls, results = (saved(df.withColumn("row", F.monotonically_increasing_id())) for df in (calls, results))
    conv = F.struct("conv_id").alias("conv")  # a struct, so that conversations without an id also join

    first_calls = calls.where("call_id IS NOT NULL").groupBy(conv, "call_id").agg(
        F.min(F.struct("turn", "place", "name", "arguments", "row")).alias("call"), F.count("*").alias("calls")
    )
    first_results = results.where("call_id IS NOT NULL").groupBy(conv, "call_id").agg(
        F.min(F.struct("turn", "text", "row")).alias("result"), F.count("*").alias("results")
    )
    uses = first_calls.select("conv", "call_id", F.explode(F.regexp_extract_all("call.arguments", F.lit(_REFERENCE), F.lit(1))).alias("used"))
    levels = call_levels(uses, first_calls.select("conv", "call_id"))
    linked = saved(first_calls.join(levels, ["conv", "call_id"], "left").join(first_results, ["conv", "call_id"], "full_outer"))

    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    call_json = F.udf(write_call, "json string, errors array<string>", useArrow=True)
    text_json = F.udf(write_message, "string", useArrow=True)

    def row(level: Column, place: Column, part: int, text: Column, problems: Column) -> list[Column]:
        return [level.cast("int").alias("level"), place.cast("int").alias("place"), F.lit(part).alias("part"), text.alias("json"), problems.alias("problems")]

    def some(*found: Column) -> Column:
        return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")

    none, last = F.lit(None).cast("string"), F.lit(2**31 - 1)
    said = base.where("role IS DISTINCT FROM 'tool'").select(
        "conv_id", "turn", *row(F.lit(-1), F.lit(-1), 0, text_json(F.lit("message"), "role", none, "text"), some())
    )
    # Calls that are repeated or have no identifier stay, but link to nothing.
    chosen = linked.where("call IS NOT NULL").select(
        "conv.conv_id", "call.turn", "call.place", "call_id", "call.name", "call.arguments", F.coalesce("level", last).alias("level"),
        F.when(F.col("result").isNull(), "no result").alias("missing"), F.when(F.col("level").isNull(), "circular").alias("circular"),
        none.alias("again"),
    )
    keys = linked.where("calls > 1").select("conv", F.col("call_id").alias("id"), F.col("call.row").alias("kept"))
    same = F.struct(calls["conv_id"]).eqNullSafe(F.col("conv")) & (calls["call_id"] == F.col("id"))
    others = calls.join(keys, same).where("row != kept").select(calls.columns)
    others = others.withColumn("again", F.lit("repeated")).union(
        calls.where("call_id IS NULL").withColumn("again", F.lit("no result"))
    ).select("conv_id", "turn", "place", "call_id", "name", "arguments", F.lit(0).alias("level"), none.alias("missing"), none.alias("circular"), "again")
    asked = chosen.union(others).join(schemas, "name", "left").withColumn("out", call_json("call_id", "name", "arguments", "schema"))
    asked = asked.select(
        "conv_id", "turn", *row(F.col("level"), F.col("place"), 1, F.col("out.json"), F.concat(some(F.col("missing"), F.col("circular"), F.col("again")), "out.errors"))
    )
    answered = linked.where("result IS NOT NULL").select(
        "conv.conv_id", F.coalesce("call.turn", "result.turn").alias("turn"),
        *row(
            F.when(F.col("call").isNull(), 0).otherwise(F.coalesce("level", last)), F.coalesce("call.place", F.lit(0)), 2,
            text_json(F.lit("result"), none, "call_id", "result.text"), some(F.when(F.col("call").isNull(), "no call")),
        ),
    )
    many = linked.where("results > 1").select("conv", F.col("call_id").alias("id"), F.col("result.row").alias("kept"))
    same = F.struct(results["conv_id"]).eqNullSafe(F.col("conv")) & (results["call_id"] == F.col("id"))
    extra = results.join(many, same).where("row != kept").select(results.columns)
    extra = extra.withColumn("why", F.lit("repeated")).union(results.where("call_id IS NULL").withColumn("why", F.lit("no call")))
    extra = extra.select("conv_id", "turn", *row(F.lit(0), F.lit(0), 3, text_json(F.lit("result"), none, "call_id", "text"), some(F.col("why"))))
    return said.union(asked).union(answered).union(extra)
