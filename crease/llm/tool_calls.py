"""Chat logs with tool calls as training conversations.

Calls and results are joined by identifier and by how often it has been used
before, since many chats number their calls anew each turn. With the ordinary
turns they are put into an order in which every result follows its call,
checked against the tools' schemas and written as canonical JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Variant type names that each declared type accepts.
ACCEPTS = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DOUBLE", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def _type_name(value: Column) -> Column:
    """The outer type of a variant: ``DECIMAL(2,1)`` -> ``DECIMAL``."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def _read(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with the parsed ``calls`` and ``result``, null where a message has none."""
    call = F.from_json("text", "struct<content: string, tool_calls: array<struct<id: string, name: string, arguments: string>>>")
    result = F.from_json("text", "struct<tool_call_id: string, content: string>")
    read = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when((F.col("role") == "assistant") & F.col("text").contains("tool_calls"), call).alias("calls"),
        F.when(F.col("role") == "tool", result).alias("result"),
    )
    return read.withColumn("calls", F.when(F.size("calls.tool_calls") > 0, F.col("calls"))).withColumn("result", F.when(F.col("result.tool_call_id").isNotNull(), F.col("result")))


def _events(read: DataFrame) -> DataFrame:
    """One row per call and per result: ``conv_id``, ``call_id``, ``turn``, ``item``, ``is_call``, ``name``, ``arguments`` and ``result``."""
    calls = F.transform("calls.tool_calls", lambda c, i: F.struct(c["id"].alias("call_id"), i.alias("item"), F.lit(True).alias("is_call"), c["name"].alias("name"), c["arguments"].alias("arguments"), F.lit(None).cast("string").alias("result")))
    none = F.lit(None).cast("string")
    result = F.array(F.struct(F.col("result.tool_call_id").alias("call_id"), F.lit(0).alias("item"), F.lit(False).alias("is_call"), none.alias("name"), none.alias("arguments"), F.col("result.content").alias("result")))
    events = read.filter("calls is not null or result is not null").select("conv_id", "turn", F.explode(F.when(F.col("calls").isNotNull(), calls).otherwise(result)).alias("e"))
    return events.select("conv_id", "turn", "e.*")


def _numbered(events: DataFrame) -> DataFrame:
    """Add ``use``, equal for a call and its result, and ``last``, which marks the call that a result of that use belongs to.

    A result belongs to the latest call of its identifier before it. One that
    finds no open call there was logged early and waits for the next call. A
    call that follows an open one takes over its use, and the older stays
    unanswered.
    """
    # In Spark's order false comes first, so a call precedes a result of its own turn.
    order = Window.partitionBy("conv_id", "call_id").orderBy("turn", ~F.col("is_call"), "item")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calls = F.sum(F.col("is_call").cast("long")).over(so_far)
    results = F.sum((~F.col("is_call")).cast("long")).over(so_far)
    counted = events.withColumn("calls", calls).withColumn("results", results)
    taken_over = F.greatest(F.lit(0), F.max(F.col("calls") - F.col("results") - 1).over(so_far))
    use = F.when(F.col("is_call"), F.col("calls") - taken_over).otherwise(F.col("results"))
    numbered = counted.withColumn("use", use).drop("calls", "results")
    # Calls of one use follow each other without a result between, so the next row tells the last one.
    following = F.lead(F.when(F.col("is_call"), F.col("use"))).over(order)
    return numbered.withColumn("last", F.col("is_call") & ~following.eqNullSafe(F.col("use")))


def _argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls`` with ``errors``, in which they break their tool's schema."""
    tools = schemas.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("parameters"))
    checked = calls.join(tools, "name", "left").withColumn("given", F.from_json("arguments", "map<string, variant>"))
    accepts = F.create_map(*[x for k, v in ACCEPTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])

    def problem(p: Column) -> Column:
        value = F.element_at("given", p["parameter"])
        return (
            F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["parameter"]))
            .when(value.isNotNull() & ~F.array_contains(F.element_at(accepts, p["type"]), _type_name(value)), F.concat(F.lit("wrong type "), p["parameter"]))
        )

    known = F.transform("parameters", lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys("given"), known), lambda k: F.concat(F.lit("unknown "), k))
    errors = (
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.sort_array(F.concat(F.array_compact(F.transform("parameters", problem)), unknown)))
    )
    return checked.withColumn("errors", errors).drop("parameters", "given")


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, per result without a call, and per ordinary turn.

    ``messages`` holds ``conv_id``, ``turn``, ``role`` and ``text``: assistant
    texts may be ``{"content", "tool_calls": [{"id", "name", "arguments"}]}``
    and texts of role ``tool`` are ``{"tool_call_id", "content"}``. ``schemas``
    lists ``name``, ``parameter``, ``type`` and ``required``.

    Returns ``conv_id``, ``call_id``, ``status`` (linked, unanswered, orphan or
    turn), ``errors`` (empty when the arguments fit the schema), ``call_place``
    and ``result_place`` and ``message``, canonical JSON with sorted keys. The
    places are (turn, step, item) and sort a conversation so that each result
    follows its call: a result logged too early moves right behind it.
    Ordinary turns have their place in ``call_place`` and no ``call_id``; text
    beside calls comes before them. An identifier may be used again: each
    result belongs to the latest call before it that is open. Null messages
    are left out. Other columns are ignored.
    """
    read = _read(messages)
    events = _numbered(_events(read))
    calls = _argument_errors(events.filter("is_call").drop("is_call", "result"), schemas)
    # A call that another took over keeps its row but meets no result.
    calls = calls.withColumn("use", F.when(F.col("last"), F.col("use"))).drop("last")
    results = events.filter("not is_call").select("conv_id", "call_id", "use", F.col("turn").alias("result_turn"), "result")
    linked = calls.join(results, ["conv_id", "call_id", "use"], "full")

    called, answered = F.col("turn").isNotNull(), F.col("result_turn").isNotNull()
    early = called & (F.col("result_turn") <= F.col("turn"))

    def place(turn: Column, step: Column, item: Column) -> Column:
        return F.struct(turn.cast("long").alias("turn"), step.cast("int").alias("step"), item.cast("int").alias("item"))

    # Parsing to a variant and back sorts the keys of objects at every depth.
    arguments = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct(F.col("arguments").alias("text"))))
    message = F.to_json(F.struct(F.when(called, arguments).alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    no_errors = F.array().cast("array<string>")
    tools = linked.select(
        "conv_id",
        "call_id",
        F.when(called & answered, "linked").when(called, "unanswered").otherwise("orphan").alias("status"),
        F.coalesce("errors", no_errors).alias("errors"),
        F.when(called, place(F.col("turn"), F.lit(0), F.col("item"))).alias("call_place"),
        F.when(answered, place(F.when(early, F.col("turn")).otherwise(F.col("result_turn")), F.when(early, 1).otherwise(0), F.coalesce("item", F.lit(0)))).alias("result_place"),
        message.alias("message"),
    )
    content = F.when(F.col("calls").isNull(), F.col("text")).otherwise(F.nullif(F.col("calls.content"), F.lit("")))
    turns = read.filter("result is null").withColumn("content", content).filter("content is not null")
    turns = turns.select(
        "conv_id",
        F.lit(None).cast("string").alias("call_id"),
        F.lit("turn").alias("status"),
        no_errors.alias("errors"),
        place(F.col("turn"), F.lit(-1), F.lit(0)).alias("call_place"),
        F.lit(None).cast(tools.schema["result_place"].dataType).alias("result_place"),
        F.to_json(F.struct("content", "role")).alias("message"),
    )
    return tools.unionByName(turns)
