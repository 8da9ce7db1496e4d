"""Chat turns that call tools, linked with their results and checked against the tools' schemas.

Calls and results are joined on conversation and call identifier.  A call may name
an earlier call whose result it builds on; its ``step`` is its distance from the
start of that chain, so ordering a conversation by step, turn and call_id puts every
call after those it needs.  Steps are found by doubling: in each round a call learns
the step of a call twice as far up, so a chain of n calls takes log2(n) rounds.

Defined results: calls without a conversation or identifier are left out; of calls
that share an identifier within a conversation the earliest counts, and of results
the smallest text; a reference to an unknown call is a start of its own; calls in a
circle have a null step.  A result without a call is a row of its own, with a null turn
and step and the problem ``no call``; results without a conversation or identifier are
such rows, one each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import materialise

KEY = ["conv_id", "call_id"]


def call_steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and step of each call, from unique calls with ``after``, the call each builds on."""
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("one"))
    links = materialise(
        calls.select(*KEY, "after")
        .join(known, ["conv_id", "after"], "left")
        .select(*KEY, F.when(F.col("one") == 1, F.col("after")).alias("up"), F.coalesce("one", F.lit(0)).alias("step")),
        "call-links",
    )
    reach, total = 1, links.count()
    while reach <= total and links.where("up is not null").take(1):
        above = links.select(
            "conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more")
        )
        open_ = links.where("up is not null").join(above, ["conv_id", "up"])
        links = materialise(
            links.where("up is null").unionByName(
                open_.select(*KEY, F.col("next").alias("up"), (F.col("step") + F.col("more")).alias("step"))
            ),
            "call-links",
        )
        reach *= 2
    return links.select(*KEY, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "BIGINT", "integer")
        .when(kind.rlike("^(DOUBLE|FLOAT|DECIMAL)"), "number")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("null")
    )


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments, as short texts; an empty array if nothing is."""

    def mistyped(parameter: Column) -> Column:
        found = _json_type(arguments[parameter["parameter"]])
        return (
            F.map_contains_key(arguments, parameter["parameter"])
            & (found != parameter["type"])
            & ~((found == "integer") & (parameter["type"] == "number"))
        )

    missing = F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(arguments, p["parameter"]))
    names = F.transform(parameters, lambda p: p["parameter"])
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(
            F.concat(
                F.transform(missing, lambda p: F.concat(F.lit("missing "), p["parameter"])),
                F.transform(F.filter(parameters, mistyped), lambda p: F.concat(p["parameter"], F.lit(" is no "), p["type"])),
                F.transform(
                    F.array_sort(F.array_except(F.map_keys(arguments), names)), lambda n: F.concat(F.lit("unknown "), n)
                ),
            )
        )
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or result without one: conv_id, call_id, turn, step, answered, problems and canonical JSON.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON text) and after;
    ``results`` has conv_id, call_id and content; ``tools`` has one row per parameter:
    name, parameter, type (a JSON Schema type) and required.  Canonical JSON has sorted
    keys and no white space between its parts.
    """
    first = calls.where("conv_id is not null and call_id is not null").groupBy(*KEY).agg(
        F.min(F.struct("turn", "name", "arguments", "after")).alias("call")
    )
    first = materialise(first.select(*KEY, "call.*"), "tool-calls")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    answers = results.where(named).groupBy(*KEY).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    nameless = results.where(~named).select(*KEY, "content", F.lit(True).alias("answered"))
    schemas = tools.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("parameters"))
    checked = first.join(call_steps(first), KEY).join(schemas, "name", "left").withColumn("called", F.lit(True))
    linked = checked.join(answers, KEY, "full").unionByName(nameless, allowMissingColumns=True)
    parsed = F.try_parse_json("arguments")
    arguments = F.when(parsed.isNotNull(), F.from_json("arguments", "map<string,variant>"))
    canonical = F.to_json(
        F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result"))
    )
    return linked.select(
        *KEY,
        "turn",
        "step",
        F.coalesce("answered", F.lit(False)).alias("answered"),
        # Through the array the arguments are parsed once, not at every use.
        F.when(F.col("called"), F.transform(F.array(arguments), lambda parsed: _problems(parsed, F.col("parameters")))[0])
        .otherwise(F.array(F.lit("no call")))
        .alias("problems"),
        canonical.alias("json"),
    )
