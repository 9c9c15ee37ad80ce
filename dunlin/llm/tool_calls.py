"""Tool calls of conversations linked to their results, checked, ordered and written as canonical JSON.

Calls and results meet by conversation and identifier. Where an identifier is
used again, a result belongs to the latest turn that called it. A call may name an earlier call whose result it uses. How deep each call lies in such
a chain is found by pointer doubling, in a number of joins that grows with the
logarithm of the longest chain, so even one conversation that holds a large
part of all calls is ordered by many tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dunlin.operators.numbering import number_rows, same, staged


ID = ["conversation", "call_id"]
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def plain_number(text: str) -> int | float:
    """A whole number without its fraction, so 2.0 and 2 are written alike."""
    value = float(text)
    return int(value) if value.is_integer() and abs(value) < 2 ** 53 else value


def refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse(text: str):
    return json.loads(text, parse_float=plain_number, parse_constant=refuse)


def escaped(text: str) -> str:
    """The text with halves of surrogate pairs, which no encoding has, written as in JSON."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no white space between tokens."""
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


# Keywords of JSON schemas: those that hold one schema, a list of schemas, or schemas by name, other checks, and remarks.
ONE, LISTS, NAMED = {"additionalProperties", "items", "not"}, {"allOf", "anyOf", "oneOf"}, {"properties"}
CHECKS = set("""const enum exclusiveMaximum exclusiveMinimum maxItems maxLength maximum minItems minLength minimum pattern
    required type""".split())
REMARKS = set("$comment $id $schema default deprecated description examples format readOnly title writeOnly".split())


def check_schema(schema: Mapping | bool, at: str = "schema") -> None:
    """Refuse a schema with a keyword or type that ``schema_fault`` does not know."""
    if isinstance(schema, bool):
        return
    if unknown := sorted(schema.keys() - ONE - LISTS - NAMED - CHECKS - REMARKS):
        raise ValueError(f"{at} has the unknown keyword {unknown[0]}")
    if unknown := sorted(set(kinds(schema)) - TYPES.keys()):
        raise ValueError(f"{at} has the unknown type {unknown[0]}")
    re.compile(schema.get("pattern", ""))
    parts = [(name, schema[name]) for name in ONE & schema.keys()]
    parts += [(f"{name}[{i}]", part) for name in LISTS & schema.keys() for i, part in enumerate(schema[name])]
    parts += [(f"{name}.{key}", part) for name in NAMED & schema.keys() for key, part in schema[name].items()]
    for name, part in parts:
        check_schema(part, f"{at}.{name}")


def kinds(schema: Mapping) -> list[str]:
    """The types that a schema allows, none if it does not say."""
    kind = schema.get("type", [])
    return [kind] if isinstance(kind, str) else list(kind)


def is_kind(value, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def equal(a, b) -> bool:
    """Equality of JSON values, in which 1 is 1.0 but not true."""
    a, b = (canonical(parse(canonical(x))) for x in (a, b))
    return a == b


def schema_fault(value, schema: Mapping | bool, at: str = "arguments") -> str | None:
    """The first place where a value breaks a JSON schema, or None. See ``check_schema`` for what schemas may hold."""
    if isinstance(schema, bool):
        return None if schema else f"{at} is not allowed"
    if (allowed := kinds(schema)) and not any(is_kind(value, kind) for kind in allowed):
        return f"{at} is not of type {' or '.join(allowed)}"
    if "enum" in schema and not any(equal(value, x) for x in schema["enum"]) or (
            "const" in schema and not equal(value, schema["const"])):
        return f"{at} is not one of the allowed values"
    if is_kind(value, "number"):
        if not (schema.get("minimum", value) <= value <= schema.get("maximum", value)) or (
                "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"]) or (
                "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"]):
            return f"{at} is out of range"
    size = {str: ("minLength", "maxLength"), list: ("minItems", "maxItems")}.get(type(value))
    if size and len(value) < schema.get(size[0], 0):
        return f"{at} is too short"
    if size and len(value) > schema.get(size[1], len(value)):
        return f"{at} is too long"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        return f"{at} does not match its pattern"
    faults = lambda name: [schema_fault(value, part, at) for part in schema.get(name, [])]
    if broken := next(filter(None, faults("allOf")), None):
        return broken
    if "anyOf" in schema and all(faults("anyOf")) or "oneOf" in schema and faults("oneOf").count(None) != 1 or (
            "not" in schema and not schema_fault(value, schema["not"], at)):
        return f"{at} fits none of its forms"
    if isinstance(value, list):
        return next(filter(None, (schema_fault(x, schema.get("items", True), f"{at}[{i}]") for i, x in enumerate(value))), None)
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        if missing := [name for name in schema.get("required", []) if name not in value]:
            return f"{at} lacks {missing[0]}"
        if others is False and (other := sorted(value.keys() - known.keys())):
            return f"{at} has unknown {other[0]}"
        return next(filter(None, (schema_fault(value[name], known.get(name, others), f"{at}.{name}") for name in sorted(value))), None)
    return None


def write_call(call_id: str | None, tool: str | None, arguments: str | None, result: str | None,
               schemas: Mapping[str, Mapping]) -> tuple[str, str | None]:
    """A call with its result as canonical JSON, and what is wrong with its arguments.

    Arguments that are not JSON are written as the text they are; null counts as no arguments.
    """
    try:
        given = parse("{}" if arguments is None else arguments)
        written = canonical(given)
        fault = schema_fault(given, schemas[tool]) if tool in schemas else "unknown tool"
        fault = fault and escaped(fault)
    except (ValueError, RecursionError):
        written, fault = canonical(arguments), "arguments are not JSON"
    parts = {"arguments": written, "id": canonical(call_id), "result": canonical(result), "tool": canonical(tool)}
    return "{" + ",".join(f'"{name}":{part}' for name, part in parts.items()) + "}", fault


def pair_up(calls: DataFrame, results: DataFrame) -> DataFrame:
    """One row per call with its result, and per result left over; rows that are wholly equal count once.

    ``since`` is the turn of the calls that a result belongs to: the latest up
    to its own, or else the first. There the nth call, ``nth``, gets the nth result.
    """
    call, result = ["turn", "tool", "arguments", "after"], ["turn", "content"]
    both = (calls.select(*ID, *call).distinct().withColumn("called", F.lit(True))
            .unionByName(results.select(*ID, *result).distinct().withColumn("called", F.lit(False)), allowMissingColumns=True))
    turn, here = F.when(F.col("called"), F.struct("turn")), Window.partitionBy(*ID)
    so_far = here.orderBy("turn", ~F.col("called")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("since", F.coalesce(F.last(turn, ignorenulls=True).over(so_far), F.min(turn).over(here)))
    nth = Window.partitionBy(*ID, "since", "called").orderBy(*call, "content")
    return (both.withColumn("nth", F.row_number().over(nth)).groupBy(*ID, "since", "nth")
            .agg(F.first(F.when(F.col("called"), F.struct(*call)), ignorenulls=True).alias("call"),
                 F.first(F.when(~F.col("called"), F.struct(*result)), ignorenulls=True).alias("result"))
            .select(*ID, "since", "nth", F.when(F.col("call").isNotNull(), F.col("call.turn")).otherwise(F.col("result.turn")).alias("turn"),
                    "call.tool", "call.arguments", "call.after", "result.content",
                    F.col("call").isNotNull().alias("called"), F.col("result").isNotNull().alias("answered")))


def call_order(calls: DataFrame) -> DataFrame:
    """Per call, named by ``node``: ``depth`` in its chain, and ``ready``, the latest turn of the call and all it waits for.

    Ordering by ``ready``, then ``depth``, puts every call after those it
    uses. Both are null for calls that wait for each other in a circle. A call
    that names an unknown one waits for nothing; of several with that name it
    waits for the latest up to its own turn, or else the first.
    """
    none = F.lit(None).cast("long")
    place = lambda name, rank, node, user: calls.select("conversation", F.col(name).alias("name"), "turn", rank.alias("rank"), "nth",
                                                        node.alias("node"), user.alias("user"))
    again = same(F.col("after"), F.col("call_id"))  # a call that names its own identifier means an earlier one
    uses = place("call_id", F.lit(1), F.col("node"), none).unionByName(
        place("after", F.when(again, 0).otherwise(2), none, F.col("node")).where("name is not null"))
    here = Window.partitionBy("conversation", "name")
    in_turn = here.orderBy("turn", "rank", "nth")
    used = F.coalesce(F.last("node", ignorenulls=True).over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                      F.first("node", ignorenulls=True).over(in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    ups = uses.withColumn("up", used).where("user is not null").select("user", "up")
    state = calls.select("node", F.col("turn").alias("ready")).join(ups, F.col("node") == F.col("user"), "left").select(
        "node", "up", F.col("up").isNotNull().cast("long").alias("depth"), "ready")
    state, span = staged(state, "call-order"), 1
    total = state.count()
    while span <= total and not state.where("up is not null").isEmpty():
        above = state.select(F.col("node").alias("at"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("ready").alias("then"))
        waiting = state.where("up is not null").join(above, F.col("up") == F.col("at")).select(
            "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.greatest("ready", "then").alias("ready"))
        state = staged(state.where("up is null").unionByName(waiting), "call-order")
        span *= 2
    settled = F.col("up").isNull()
    return state.select("node", F.when(settled, F.col("depth")).alias("depth"), F.when(settled, F.col("ready")).alias("ready"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call, and per result without a call, in an order that respects what calls use.

    ``calls`` has conversation, call_id, turn, tool, arguments (JSON) and
    after (the call whose result it uses, or null); ``results`` has
    conversation, call_id, turn and content; other columns are ignored.
    ``schemas`` holds the JSON schema of each tool's arguments; one with an
    unknown keyword is refused at once.

    Returns conversation, position (from 0 in its conversation), call_id,
    tool, status and json. The status is ``ok``, ``unanswered``, ``no call``,
    ``circular``, ``repeated identifier`` for a further result of calls that
    have theirs, or what is wrong with the arguments. Identifiers may be used
    again (see ``pair_up``); a null identifier is an identifier like others.
    """
    for tool, schema in schemas.items():
        check_schema(schema, tool)
    rows = staged(pair_up(calls, results).withColumn("node", F.monotonically_increasing_id()), "tool-calls")
    order = call_order(rows.where("called")).withColumnRenamed("node", "ordered")
    rows = rows.join(order, F.col("node") == F.col("ordered"), "left")
    rows = rows.withColumn("late", F.col("called") & F.col("depth").isNull()).withColumn("ready", F.coalesce("ready", "turn"))

    @pandas_udf("json string, fault string")
    def written(ids: pd.Series, tools: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.DataFrame:
        some = lambda column: [x if isinstance(x, str) else None for x in column]
        return pd.DataFrame([write_call(*row, schemas) for row in zip(*map(some, (ids, tools, arguments, contents)))],
                            columns=["json", "fault"], dtype="object")

    status = (F.when(~F.col("called"), F.when(F.col("since").isNull(), "no call").otherwise("repeated identifier"))
              .when(F.col("late"), "circular")
              .when(F.col("written.fault").isNotNull(), F.col("written.fault"))
              .when(~F.col("answered"), "unanswered").otherwise("ok"))
    rows = rows.withColumn("written", written(F.col("call_id").cast("string"), "tool", "arguments", "content")).select(
        *ID, "turn", "nth", "late", "ready", "depth", "tool", status.alias("status"), "written.json")
    rows = staged(rows, "written-calls")  # or the sort would write all calls twice, to find its ranges
    return number_rows(rows, ["conversation"], ["late", "ready", "depth", "turn", "call_id", "nth"], "position", "ordered-calls").select(
        "conversation", "position", "call_id", "tool", "status", "json")
