"""Formatting chat turns with tool calls: linking, ordering, validation, canonical JSON.

A conversation's calls and results are joined by their call identifier. A call may use
earlier results: an argument value ``{"result_of": "<call id>"}`` names the call. Turns are
put in topological order, so a result never stands before its call, nor a call before a
result that it uses; otherwise they keep their order. Arguments are validated against the
tools' schemas. Every turn becomes one line of canonical JSON: keys sorted, no blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

# JSON types of a schema and the patterns of the variant types that satisfy them.
TYPE_PATTERNS = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY.*$",
    "object": "^OBJECT.*$",
}
USED_RESULTS = r'\{"result_of":"((?:[^"\\]|\\.)*)"\}'


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and without blanks; NULL if it cannot be parsed."""
    return F.to_json(F.try_parse_json(text))


def argument_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add ``errors``: what is wrong with each call's ``arguments``, sorted.

    ``tools`` has one row per parameter: ``tool, parameter, type`` (see ``TYPE_PATTERNS``) and
    ``required``. A value taken from another call's result fits any type.
    """
    schemas = tools.groupBy("tool").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("_schema"))
    given = F.expr("try_variant_get(try_parse_json(arguments), '$', 'map<string,variant>')")
    patterns = F.create_map(*[F.lit(x) for pair in TYPE_PATTERNS.items() for x in pair])
    checked = calls.join(schemas, "tool", "left").withColumns({"_given": given, "_patterns": patterns})
    faults = F.expr("""
      case
        when _schema is null then array(concat('unknown tool ', coalesce(tool, 'NULL')))
        when _given is null then array('arguments are no JSON object')
        else array_sort(concat(
          transform(
            filter(_schema, p -> p.required and not map_contains_key(_given, p.parameter)),
            p -> concat('missing ', p.parameter)),
          transform(
            filter(_schema, p -> map_contains_key(_given, p.parameter)
              and not coalesce(schema_of_variant(_given[p.parameter]) rlike _patterns[p.type], false)
              and variant_get(_given[p.parameter], '$.result_of', 'string') is null),
            p -> concat(p.parameter, ' is no ', p.type)),
          transform(
            array_except(map_keys(_given), transform(_schema, p -> p.parameter)),
            name -> concat('unexpected ', name))))
      end""".replace("variant_get(_given[p.parameter], '$.result_of'", "try_variant_get(_given[p.parameter], '$.result_of'"))
    return checked.withColumn("errors", faults).drop("_schema", "_given", "_patterns")


def call_order(calls: DataFrame, results: DataFrame) -> DataFrame:
    """The place of every call: ``conv_id, call_id, after`` (turn) and ``depth``.

    A call that uses results stands after the latest of them; calls are placed in rounds, one
    per link of the longest chain. Calls that use each other in a circle are left out.
    """
    key = ["conv_id", "call_id"]
    answered = results.groupBy(*key).agg(F.min("turn").alias("answered"))
    uses = materialize(
        calls.select(*key, "turn", F.explode_outer(F.array_distinct("uses")).alias("used"))
        .join(calls.select("conv_id", F.col("call_id").alias("used"), F.lit(True).alias("_known")), ["conv_id", "used"], "left")
        .withColumn("used", F.when(F.col("_known"), F.col("used"))).drop("_known").distinct()
    )
    placed = materialize(
        uses.groupBy(*key).agg(F.min("turn").alias("after"), F.count("used").alias("_n")).filter("_n = 0")
        .select(*key, "after", F.lit(0).alias("depth"))
    )
    waiting = materialize(uses.join(placed, key, "left_anti").filter("used is not null"))
    while not waiting.isEmpty():
        done = placed.join(answered, key, "left").select(
            "conv_id", F.col("call_id").alias("used"), F.greatest("after", "answered").alias("_at"), F.col("depth").alias("_d")
        )
        ready = materialize(
            waiting.join(done, ["conv_id", "used"], "left").groupBy(*key).agg(
                F.greatest(F.min("turn"), F.max("_at")).alias("after"), (F.max("_d") + 2).alias("depth"),
                F.count(F.lit(1)).alias("_n"), F.count("_at").alias("_done"),
            ).filter("_n = _done").select(*key, "after", "depth")
        )
        if ready.isEmpty():
            break
        placed = materialize(placed.unionByName(ready))
        waiting = materialize(waiting.join(ready, key, "left_anti"))
    return placed


def format_tool_turns(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Order and serialise chat turns, with calls and results linked and validated.

    ``turns`` has ``conv_id, turn, role, text, call_id, tool, arguments``. A call has the role
    ``tool_call``, a result the role ``tool_result``; other roles have NULL in the last three.
    Returns one row per turn: ``conv_id, turn, role, call_id, after, depth`` (sort by
    ``after, depth, turn`` to read the conversation), ``linked`` (a call with a result, or a
    result with a call; NULL for other roles), ``errors`` and ``message`` (canonical JSON).

    An id that several calls of a conversation share is reported as an error, and results link
    with the first of them. Unanswered calls, results without a call, calls that use each
    other in a circle and NULL ids are reported too. Such turns keep their own place. Repeated
    rows are turns of their own. An empty table gives an empty result.
    """
    columns = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments"]
    rows = turns.select(*columns)
    calls, results = rows.filter("role = 'tool_call'"), rows.filter("role = 'tool_result'")
    key = ["conv_id", "call_id"]
    known_calls = calls.filter("conv_id is not null and call_id is not null").withColumn(
        "uses", F.coalesce(F.regexp_extract_all(canonical_json(F.col("arguments")), F.lit(USED_RESULTS), F.lit(1)), F.array())
    )
    first = known_calls.groupBy(*key).agg(
        F.min_by(F.struct("turn", "uses"), F.struct("turn", "uses")).alias("_c"), F.count(F.lit(1)).alias("_calls")
    ).select(*key, "_c.turn", "_c.uses", "_calls")
    order = call_order(first, results)
    answers = results.groupBy(*key).agg(F.count(F.lit(1)).alias("_results"))
    links = first.select(*key, "_calls").join(order, key, "left").join(answers, key, "left")

    others = rows.filter("role is null or role not in ('tool_call', 'tool_result')").withColumns(
        {"errors": F.array().cast("array<string>"), "linked": F.lit(None).cast("boolean"),
         "after": F.col("turn"), "depth": F.lit(0)}
    )
    checked = argument_errors(calls, tools).join(links, key, "left")
    problem = lambda test, text: F.when(test, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    formatted_calls = checked.withColumns({
        "errors": F.concat(
            "errors", problem(F.col("_calls").isNull(), "no call id"), problem(F.col("_calls") > 1, "repeated call id"),
            problem(F.col("_calls").isNotNull() & F.col("after").isNull(), "circular use of results"),
            problem(F.col("_calls").isNotNull() & F.col("_results").isNull(), "no result"),
        ),
        "linked": F.col("_results").isNotNull(),
        "after": F.greatest("turn", "after"), "depth": F.coalesce("depth", F.lit(0)),
    })
    formatted_results = results.join(links, key, "left").withColumns({
        "errors": F.concat(problem(F.col("_calls").isNull(), "no call"), problem(F.col("_results") > 1, "repeated result")),
        "linked": F.col("_calls").isNotNull(),
        "after": F.greatest("turn", "after"), "depth": F.coalesce(F.col("depth") + 1, F.lit(0)),
    })
    shape = [*columns, "errors", "linked", "after", "depth"]
    every = others.select(*shape).unionByName(formatted_calls.select(*shape)).unionByName(formatted_results.select(*shape))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.when(F.col("arguments").isNotNull(), F.to_variant_object(F.array("arguments"))))
    message = F.to_json(F.to_variant_object(F.struct(
        arguments.alias("arguments"), F.col("call_id").cast("string").alias("call_id"), F.col("text").alias("content"),
        "role", F.col("tool").alias("tool"),
    )))
    return every.select("conv_id", "turn", "role", "call_id", "after", "depth", "linked", "errors", message.alias("message"))
