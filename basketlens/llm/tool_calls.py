"""Linking tool calls of conversations with their results, in an order that a trainer can replay.

Calls and results are joined by conversation and call identifier. A call may use
the result of another one by naming it in its arguments as ``{"$result": "<call
id>"}``; each call gets a ``step`` that is greater than the steps of all calls it
uses. Arguments are checked against the tool's JSON schema, and every exchange is
written as canonical JSON: keys sorted, no white space, one spelling per value.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root

REFERENCE = "$result"
TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
    "number": (int, float), "integer": (int, float),
}


def canonical_json(value: object) -> str:
    """One text per JSON value: sorted keys, no white space, whole numbers without a fraction."""
    return json.dumps(_plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _plain(value: object) -> object:
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, float) and value.is_integer() and abs(value) < 2**53:
        return int(value)
    return value


def schema_errors(value: object, schema: Mapping, at: str = "$") -> list[str]:
    """How a value departs from a JSON schema.

    Understands ``type``, ``enum``, ``properties``, ``required``,
    ``additionalProperties`` (false), ``items``, ``minimum``, ``maximum``,
    ``minLength`` and ``maxLength``. A reference to another call's result fits
    every schema.
    """
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    kinds = schema.get("type", list(TYPES))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if not any(_is_a(value, kind) for kind in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and canonical_json(value) not in map(canonical_json, schema["enum"]):
        errors.append(f"{at}: not among the allowed values")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for key, item in value.items():
            if key in known:
                errors += schema_errors(item, known[key], f"{at}.{key}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{key}: unknown")
    elif isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{at}[{i}]")]
    elif isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", math.inf):
            errors.append(f"{at}: length out of range")
    elif _is_a(value, "number") and not schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf):
        errors.append(f"{at}: out of range")
    return errors


def _is_a(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) and (kind != "integer" or isinstance(value, int) or value.is_integer())


def _references(value: object) -> set[str]:
    if isinstance(value, dict):
        if set(value) == {REFERENCE}:
            return {str(value[REFERENCE])}
        return set().union(*map(_references, value.values()))
    return set().union(*map(_references, value)) if isinstance(value, list) else set()


def _parse(text: str | None) -> object:
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text or "", parse_constant=refuse)


def _checked(schemas: Mapping[str, Mapping]):
    @F.pandas_udf("canonical string, errors array<string>, uses array<string>")
    def check(tools: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = []
        for tool, text in zip(tools, arguments):
            try:
                value = _parse(text)
                canonical = canonical_json(value)
                canonical.encode()  # fails for half a surrogate pair, which no text can hold
            except (ValueError, RecursionError):
                rows.append((None, ["$: not JSON"], []))
                continue
            errors = schema_errors(value, schemas[tool]) if tool in schemas else ["unknown tool"]
            rows.append((canonical, errors, sorted(_references(value))))
        return pd.DataFrame(rows, columns=["canonical", "errors", "uses"])

    return check("tool", "arguments")


def _steps(ids: Sequence[str], uses: Sequence[Sequence[str]]) -> list[int | None]:
    """The step of each call of a conversation, given the calls it uses; unknown ones do not count."""
    needs: dict[str, set[str]] = {}
    for call, used in zip(ids, uses):
        needs.setdefault(call, set()).update(used)
    users: dict[str, list[str]] = {}
    for call, used in needs.items():
        used &= needs.keys()
        for other in used:
            users.setdefault(other, []).append(call)
    left = {call: len(used) for call, used in needs.items()}
    steps = {call: 0 for call, n in left.items() if not n}
    settled = list(steps)
    for call in settled:
        for user in users.get(call, []):
            left[user] -= 1
            if not left[user]:
                steps[user] = steps[call] + 1
                settled.append(user)
    return [steps.get(call) for call in ids]


def _with_steps(calls: DataFrame) -> DataFrame:
    """Add ``step``: 0 for calls that use no other, else one more than the latest call used; null inside a cycle.

    A conversation's calls are ordered together, by their identifiers alone, so
    long chains cost no more than short ones.
    """

    @F.pandas_udf("array<int>")
    def steps(ids: pd.Series, uses: pd.Series) -> pd.Series:
        return pd.Series([_steps(i, u) for i, u in zip(ids, uses)], dtype=object)

    named = calls.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    own = named.groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "uses")).alias("own"))
    ids = own.select("conv_id", F.col("own.call_id").alias("call_id"), F.col("own.uses").alias("uses"))
    found = ids.withColumn("step", steps("call_id", "uses"))
    settled = found.select("conv_id", F.inline(F.arrays_zip("call_id", "step"))).distinct()
    return calls.join(settled, ["conv_id", "call_id"], "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Join ``calls(conv_id, turn, call_id, tool, arguments)`` with ``results(conv_id, turn, call_id, content)``.

    Returns one row per call and per result that no call claims: ``conv_id``,
    ``step``, ``call_turn``, ``result_turn``, ``call_id``, ``tool``, ``status``,
    ``errors`` and ``exchange``, the canonical JSON of the call and its result.
    Reading a conversation by ``step``, ``call_turn`` and ``call_id`` gives every
    call after all that it uses.

    ``status`` is ``linked``, ``no_result``, ``no_call``, or ``cyclic`` for calls
    that need one another; ``errors`` is empty for valid arguments. If an
    identifier repeats within a conversation, the first call meets the first
    result, the second the second, and so on by turn. Calls and results without
    an identifier or conversation stay unlinked. Other columns are ignored.
    """
    checkpoint_root(calls.sparkSession)
    made = calls.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("call_turn"), F.col("call_id").cast("string"),
        F.col("tool").cast("string"), F.col("arguments").cast("string"),
    )
    checked = made.withColumn("checked", _checked(schemas)).select(*made.columns, "checked.*").drop("arguments")
    nth = Window.partitionBy("conv_id", "call_id")
    stepped = _with_steps(checked.checkpoint()).withColumn(
        "nth", F.row_number().over(nth.orderBy("call_turn", "tool", "canonical"))
    )
    given = results.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("result_turn"),
        F.col("call_id").cast("string"), F.col("content").cast("string"),
    ).withColumn("nth", F.row_number().over(nth.orderBy("result_turn", "content")))
    both = stepped.withColumn("called", F.lit(True)).join(
        given.withColumn("answered", F.lit(True)).hint("shuffle_hash"), ["conv_id", "call_id", "nth"], "full"
    )
    status = (
        F.when(F.col("called").isNull(), "no_call")
        .when(F.col("step").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "cyclic")
        .when(F.col("answered").isNull(), "no_result")
        .otherwise("linked")
    )

    @F.pandas_udf("string")
    def exchange(ids: pd.Series, tools: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([
            canonical_json({
                "id": i, "name": t, "arguments": None if a is None else json.loads(a), "result": c,
            })
            for i, t, a, c in zip(ids, tools, arguments, contents)
        ], dtype=object)

    return both.select(
        "conv_id", "step", "call_turn", "result_turn", "call_id", "tool", status.alias("status"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
        exchange("call_id", "tool", "canonical", "content").alias("exchange"),
    )
