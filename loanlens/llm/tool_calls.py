"""Tool calls of chats: linked to their results, ordered, checked and serialised.

Calls and results meet by conversation and call id; where a chat uses an id
again, a result belongs to the latest call before it. Arguments are
checked against the tool's JSON schema. A string argument ``$id`` stands for
the result of the call of that id, if the chat has one, which must come first; where the order of turns
doesn't already respect that, calls are ranked by how long a chain of results
they wait for. Every pair is written as canonical JSON: sorted keys, no spare
white space, plain Unicode.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import checkpointed

KEY = ["conv_id", "call_id", "number"]
KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical(value: Any) -> str:
    """The one JSON text of a value."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _is(value: Any, kind: str) -> bool:
    if kind in ("integer", "number"):
        whole = isinstance(value, int) or (isinstance(value, float) and value.is_integer())
        return not isinstance(value, bool) and (whole or (kind == "number" and isinstance(value, float)))
    return isinstance(value, KINDS[kind])


def problem(value: Any, schema: dict[str, Any], at: str = "arguments", known_calls: Collection[str] | None = None) -> str | None:
    """The first way in which a value breaks a schema, or None.

    Knows ``type``, ``enum``, ``minimum``, ``maximum``, ``required``,
    ``properties``, ``additionalProperties`` (true or false) and ``items``. A
    reference to the result of one of ``known_calls`` (None: of any call) fits
    any type. Other texts that start with ``$`` are ordinary ones.
    """
    if isinstance(value, str) and value.startswith("$") and (known_calls is None or value[1:] in known_calls):
        return None
    kinds = schema.get("type", [])
    if kinds and not any(_is(value, k) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return f"{at}: not of type {canonical(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of {canonical(schema['enum'])}"
    if _is(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in sorted(schema.get("required", [])):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{at}.{name}: unknown"
            if found := problem(value[name], known.get(name, {}), f"{at}.{name}", known_calls):
                return found
    if isinstance(value, list):
        for i, item in enumerate(value):
            if found := problem(item, schema.get("items", {}), f"{at}[{i}]", known_calls):
                return found
    return None


def references(value: Any) -> set[str]:
    """Ids of the calls whose results a value refers to."""
    if isinstance(value, dict):
        return set().union(*map(references, value.values()))
    if isinstance(value, list):
        return set().union(*map(references, value))
    return {value[1:]} if isinstance(value, str) and value.startswith("$") else set()


def _parsed(text: str | None) -> Any:
    """The value of a JSON text; raises ValueError or RecursionError for anything else."""
    value = json.loads(text or "")
    canonical(value).encode()
    return value


def _read(name: str | None, text: str | None, schemas: dict[str, dict[str, Any]], known_calls: Collection[str]) -> tuple[Any, str | None]:
    try:
        value = _parsed(text)
    except (ValueError, RecursionError):
        return None, "arguments: not JSON"
    return value, problem(value, schemas[name], known_calls=known_calls) if name in schemas else "tool: unknown"


def _referring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each id that a call's arguments seem to refer to."""
    for batch in batches:
        rows, needs = [], []
        for row, text in enumerate(batch.column("arguments").to_pylist()):
            try:
                found = references(_parsed(text))
            except (ValueError, RecursionError):
                continue
            rows += [row] * len(found)
            needs += sorted(found)
        named = batch.select(["conv_id", "call_id"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*named.columns, pa.array(needs, pa.string())], ["conv_id", "call_id", "need"])


def _known_references(calls: DataFrame) -> DataFrame:
    """The calls of the same conversation that the calls of each id refer to."""
    ids = calls.select("conv_id", F.col("call_id").cast("string").alias("call_id"), F.col("arguments").cast("string").alias("arguments"))
    asking = ids.where(F.contains("arguments", F.lit("$")) | F.contains("arguments", F.lit("\\u")))
    needs = asking.mapInArrow(_referring, f"conv_id {dict(ids.dtypes)['conv_id']}, call_id string, need string").distinct()
    there = ids.select("conv_id", F.col("call_id").alias("need")).distinct()
    return needs.join(there, ["conv_id", "need"]).groupBy("conv_id", "call_id").agg(F.collect_set("need").alias("known"))


def _checked(schemas: dict[str, dict[str, Any]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"message": [], "problem": [], "needs": []}
            for row in batch.to_pylist():
                value, found = _read(row["name"], row["arguments"], schemas, row["known"] or ()) if row["called"] else (None, None if row["n_calls"] else "call: missing")
                if found is None and row["n_calls"] > 1:
                    found = "call: repeated id"
                if found is None and row["n_results"] != 1:
                    found = "result: repeated" if row["n_results"] else "result: missing"
                call = {"arguments": value, "id": row["call_id"], "name": row["name"]}
                out["message"].append(canonical({"call": call, "result": row["content"]}))
                out["problem"].append(found)
                out["needs"].append(sorted(references(value) & set(row["known"] or ())))
            types = {"message": pa.string(), "problem": pa.string(), "needs": pa.list_(pa.string())}
            yield pa.RecordBatch.from_arrays([*batch.select([*KEY, "turn"]).columns, *(pa.array(out[c], types[c]) for c in out)], [*KEY, "turn", *out])

    return run


def _paired(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Every different call and result once, each call beside its result.

    The results from one call of an id up to the next belong to that call;
    those before the first call belong to the first. Several calls of one turn
    share their results in order. What is left over gets a row of its own.
    """
    text = lambda name: F.col(name).cast("string").alias(name)
    none = lambda name: F.lit(None).cast("string").alias(name)
    asked = calls.select("conv_id", text("call_id"), "turn", F.lit(False).alias("given"), text("name"), text("arguments"), none("content"))
    given = results.select("conv_id", text("call_id"), "turn", F.lit(True).alias("given"), none("name"), none("arguments"), text("content"))
    of_id = Window.partitionBy("conv_id", "call_id")
    order = ["turn", "given", "name", "arguments", "content"]
    rows = asked.union(given).where("conv_id is not null and call_id is not null")
    once = rows.withColumn("repeat", F.row_number().over(of_id.orderBy(*order)) > F.rank().over(of_id.orderBy(*order))).where("not repeat")
    call_turn = F.when(~F.col("given"), F.col("turn"))
    since = F.coalesce(F.max(call_turn).over(of_id.orderBy("turn")), F.min(call_turn).over(of_id))
    of_turn = Window.partitionBy("conv_id", "call_id", "since")
    placed = once.withColumn("since", since).select(
        "*",
        F.row_number().over(Window.partitionBy("conv_id", "call_id", "since", "given").orderBy(F.coalesce(F.col("turn") < F.col("since"), F.lit(False)), *order)).alias("place"),
        F.count_if(~F.col("given")).over(of_turn).alias("n_calls"),
        F.count_if("given").over(of_turn).alias("n_results"),
    )
    pairs = placed.groupBy("conv_id", "call_id", "since", "place").agg(
        F.max(F.when(~F.col("given"), F.struct("turn", "name", "arguments"))).alias("call"),
        F.max(F.when(F.col("given"), F.struct("turn", "content"))).alias("result"),
        F.max("n_calls").alias("n_calls"),
        F.max("n_results").alias("n_results"),
    )
    return pairs.select(
        "conv_id",
        "call_id",
        F.row_number().over(of_id.orderBy("since", "place")).alias("number"),
        F.when(F.col("call").isNotNull(), F.col("call.turn")).otherwise(F.col("result.turn")).alias("turn"),
        F.col("call").isNotNull().alias("called"),
        "call.name",
        "call.arguments",
        "result.content",
        "n_calls",
        "n_results",
    )


def _needs(calls: DataFrame) -> DataFrame:
    """For each reference, the latest call of that id in an earlier turn, else the first one."""
    nobody = F.lit(None).cast(calls.schema["number"].dataType)
    known = calls.select("conv_id", F.col("call_id").alias("need"), "turn", F.lit(True).alias("known"), F.col("number").alias("need_number"), F.lit(None).cast("string").alias("call_id"), nobody.alias("number"))
    asking = calls.select("conv_id", F.explode("needs").alias("need"), "turn", F.lit(False).alias("known"), nobody.alias("need_number"), "call_id", "number")
    of_id = Window.partitionBy("conv_id", "need")
    call = F.when(F.col("known"), F.struct("turn", "need_number"))
    used = F.coalesce(F.max(call).over(of_id.orderBy("turn", "known")), F.min(call).over(of_id))
    found = known.union(asking).withColumn("used", used).where("not known and used is not null")
    return found.select(*KEY, "turn", "need", F.col("used.need_number").alias("need_number"), F.col("used.turn").alias("need_turn"))


def _ranked(links: pa.Table) -> pa.Table:
    """The calls of one conversation with the length of the chain that each waits for."""
    open_needs: dict[tuple, int] = {}
    users: dict[tuple, list[tuple]] = {}
    for call_id, number, need, need_number in zip(*(links[c].to_pylist() for c in ("call_id", "number", "need", "need_number"))):
        call = (call_id, number)
        open_needs.setdefault(call, 0)
        if need is not None:
            open_needs[call] += 1
            users.setdefault((need, need_number), []).append(call)
    waits: dict[tuple, int] = {}
    done = [call for call, n in open_needs.items() if n == 0]
    step = 0
    while done:
        waits |= dict.fromkeys(done, step)
        step += 1
        met = [user for call in done for user in users.get(call, [])]
        done = []
        for user in met:
            open_needs[user] -= 1
            if open_needs[user] == 0:
                done.append(user)
    ids = links["conv_id"].slice(0, 1).to_pylist() * len(open_needs)
    columns = [ids, [c for c, _ in open_needs], [n for _, n in open_needs], [waits.get(call) for call in open_needs], [call not in waits for call in open_needs]]
    types = [links["conv_id"].type, pa.string(), pa.int32(), pa.int32(), pa.bool_()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], [*KEY, "waits", "circle"])


def _waits(calls: DataFrame) -> DataFrame:
    """Length of the chain of results that each call of a disordered conversation waits for.

    It is null for calls in a circle, or behind one. Only ids are brought
    together by conversation, no texts.
    """
    late = ~F.coalesce(F.col("need_turn") < F.col("turn"), F.lit(False))
    needs = _needs(calls).select(*KEY, "need", "need_number", late.alias("late"))
    alone = calls.select(*KEY, F.lit(None).cast("string").alias("need"), F.lit(None).cast("int").alias("need_number"), F.lit(False).alias("late"))
    links = alone.union(needs).withColumn("disordered", F.bool_or("late").over(Window.partitionBy("conv_id"))).where("disordered")
    return links.groupBy("conv_id").applyInArrow(_ranked, f"conv_id {dict(calls.dtypes)['conv_id']}, call_id string, number int, waits int, circle boolean")


def linked_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict[str, Any]]) -> DataFrame:
    """One row per call, with call and result as canonical JSON.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name`` and
    ``arguments`` (JSON text); ``results`` has ``conv_id``, ``call_id``,
    ``turn`` and ``content``. Returns the ids, ``number``, ``turn``, ``waits``,
    ``message`` and ``problem`` (null for a sound pair). ``number`` counts the
    calls of an id from 1, by turn; only rows equal in every column count as
    one. Calls without a result and results without a call have rows too.
    Within a conversation, the order by ``waits``, ``turn``, ``call_id`` and
    ``number`` puts every call after those whose results it uses. ``waits`` is
    null for calls that wait for themselves. If several calls of a turn share
    an id, or a call has several results, the rows say so. Rows without a
    conversation or call id are left out.
    """
    pairs = _paired(calls, results).join(_known_references(calls), ["conv_id", "call_id"], "left")
    kinds = dict(pairs.dtypes)
    checked = checkpointed(
        pairs.mapInArrow(_checked(schemas), f"conv_id {kinds['conv_id']}, call_id string, number int, turn {kinds['turn']}, message string, problem string, needs array<string>")
    )
    rows = checked.join(_waits(checked), KEY, "left")
    circle = F.coalesce("circle", F.lit(False))
    return rows.select(
        *KEY,
        "turn",
        F.when(~circle, F.coalesce("waits", F.lit(0))).alias("waits"),
        "message",
        F.when(circle, F.coalesce("problem", F.lit("arguments: circular reference"))).otherwise(F.col("problem")).alias("problem"),
    )
