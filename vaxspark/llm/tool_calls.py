"""Format conversations with tool calls as canonical JSON messages.

Calls and results are joined by identifier, calls are ordered so that each
comes after the calls whose results it uses, and arguments are checked
against the schema of their tool.  The result is one row for each message or
call, with the columns that put them in order; a conversation of any length
is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark.llm.tables import saved, small_side

#: JSON types by the beginning of Spark's name for the type of a value.
JSON_TYPES = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
    "null": ("VOID",),
}

KEY = ["conv_id", "call_id"]

#: Levels settled between two checkpoints.
STEPS = 4

#: A text in JSON, or a whole number with a fraction of zero.  What repeats
#: inside a text never gives anything back, so its length doesn't matter.
_WHOLE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d+)\.0(?=[,\]}])'


def first_results(results: DataFrame) -> DataFrame:
    """The earliest result of each call; the first in text order on a tie."""
    earliest = F.min(F.struct(F.col("turn").isNull().alias("unknown"), "turn", "content"))
    return (
        results.where("call_id is not null")
        .groupBy(*KEY)
        .agg(earliest.alias("first"))
        .select(
            *KEY, F.col("first.turn").alias("result_turn"), F.col("first.content").alias("result"),
            F.lit(True).alias("answered"),
        )
    )


def call_levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)``: the length of the longest chain of calls
    that must come before this one; null if it needs itself, also through others.

    A call that needs several has a row for each.  Every round settles the
    calls whose needs are settled, several steps at a time; when one settles
    none, the others are in a circle or need one that is.  A need that isn't
    a call of the conversation counts as none.
    """
    named = calls.where("call_id is not null")
    settled = named.select(*KEY).distinct()
    ids = settled.withColumnRenamed("call_id", "needs")
    edges = saved(named.select(*KEY, "needs").distinct().join(ids, ["conv_id", "needs"], "left_semi"))
    levels = saved(settled.join(edges, KEY, "left_anti").withColumn("level", F.lit(0)))
    waiting = edges.select(*KEY).distinct().count()
    while waiting:
        known = levels
        for _ in range(STEPS):
            needed = known.select("conv_id", F.col("call_id").alias("needs"), F.col("level").alias("before"))
            found = edges.join(needed, ["conv_id", "needs"], "left").groupBy(*KEY).agg(
                F.when(F.count_if(F.col("before").isNull()) == 0, F.max("before") + 1).alias("level")
            )
            known = levels.where("level = 0").union(found.where("level is not null"))
        levels = saved(known)
        before, waiting = waiting, edges.join(levels, KEY, "left_anti").select(*KEY).distinct().count()
        if waiting == before:
            break
    return settled.join(levels, KEY, "left").select(*KEY, "level")


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with ``arguments`` (a variant): an array of short notes.

    ``parameters`` is an array of ``(name, type, required)``, null for an
    unknown tool.  A type that isn't in ``JSON_TYPES`` admits any value.
    """
    given = arguments.try_cast("map<string,variant>")

    def check(p: Column) -> Column:
        value = F.try_element_at(given, p["name"])
        kind = F.schema_of_variant(value)
        fits = F.lit(True)
        for name, starts in JSON_TYPES.items():
            fits = F.when(p["type"] == name, F.coalesce(kind.rlike(f"^({'|'.join(starts)})"), F.lit(False))).otherwise(fits)
        missing = ~F.array_contains(F.map_keys(given), p["name"])
        return (
            F.when(missing & p["required"], F.concat(F.lit("missing "), p["name"]))
            .when(~missing & ~fits, F.concat(p["name"], F.lit(" is not of type "), p["type"]))
        )

    unknown = F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"]))
    notes = F.concat(
        F.filter(F.transform(parameters, check), lambda note: note.isNotNull()),
        F.transform(F.array_sort(unknown), lambda name: F.concat(F.lit("unknown "), name)),
    )
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(notes)
    )


def _json(**fields: Column) -> Column:
    """Canonical JSON: keys in order, no white space, absent where null, and
    whole numbers without a fraction."""
    return F.regexp_replace(F.to_json(F.struct(*(fields[name].alias(name) for name in sorted(fields)))), _WHOLE, "$1$2")


def parsed(text: Column) -> Column:
    """JSON as a variant; a text that isn't JSON as itself."""
    return F.coalesce(F.try_parse_json(text), F.variant_get(F.parse_json(F.to_json(F.array(text))), "$[0]", "variant"))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message and for each call.

    Input: ``messages(conv_id, turn, role, text)``, ``calls(conv_id, turn,
    call_id, needs, tool, arguments)`` with JSON text as arguments and, where a
    call needs several others, a row for each of them,
    ``results(conv_id, turn, call_id, content)`` and ``tools(tool,
    parameters)``.  Other columns are ignored.

    Output: ``conv_id``, ``turn``, ``level`` (0 for messages; calls of a turn
    follow by level, from 1), ``call_id``, ``answered``, ``problems`` and
    ``message``, canonical JSON.  Sorting by the first four columns gives the
    conversation in order, with nulls first.  Calls without an identifier,
    in a circle of needs, answered before they were made, or with arguments
    that don't fit are kept and say so in ``problems``; arguments that aren't
    JSON are kept as text.  Repeated messages are kept as they are, and so are
    repeated calls that need nothing.  Results without a call are left out.
    """
    schemas = small_side(tools.groupBy("tool").agg(F.min("parameters").alias("parameters")))
    needy = calls.where("needs is not null").select("conv_id", "turn", "call_id", "tool", "arguments").distinct()
    once = calls.where("needs is null").select(*needy.columns).union(needy)
    linked = (
        once.select("conv_id", "turn", "call_id", "tool", parsed(F.col("arguments")).alias("arguments"))
        .join(first_results(results).hint("shuffle_hash"), KEY, "left")
        .join(call_levels(calls).hint("shuffle_hash"), KEY, "left")
        .join(schemas, "tool", "left")
    )
    notes = F.concat(
        argument_problems(F.col("arguments"), F.col("parameters")),
        F.when(F.col("call_id").isNull(), F.array(F.lit("no identifier")))
        .when(F.col("level").isNull(), F.array(F.lit("needs itself")))
        .when(F.col("result_turn") < F.col("turn"), F.array(F.lit("answered before the call")))
        .otherwise(F.array().cast("array<string>")),
    )
    call = _json(
        arguments=F.col("arguments"), call_id=F.col("call_id"), result=F.col("result"), role=F.lit("tool_call"),
        tool=F.col("tool"),
    )
    as_calls = linked.select(
        "conv_id", "turn", (F.coalesce("level", F.lit(0)) + 1).alias("level"), "call_id",
        F.coalesce("answered", F.lit(False)).alias("answered"), notes.alias("problems"), call.alias("message"),
    )
    as_messages = messages.select(
        "conv_id", "turn", F.lit(0).alias("level"), F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("boolean").alias("answered"), F.array().cast("array<string>").alias("problems"),
        _json(content=F.col("text"), role=F.col("role")).alias("message"),
    )
    return as_messages.unionByName(as_calls)
