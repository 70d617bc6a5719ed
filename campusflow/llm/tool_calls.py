"""Tool calls in chats: link results, order calls by what they need, check and serialise them.

An argument may name the result of another call as ``$result:<call id>``; that
call then has to come first. The order is found in rounds over the links that
are still open. Each round also halves the chains of calls that need one other
call, so long chains take few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.session import stored

# A JSON text that is a reference and no key, or any other text, so that quotes within texts aren't taken for their ends.
REFERENCE = r'"\$result:([^"\\]++)"(?!\s*+:)|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
CALL = ["conv_id", "call_id"]

# Type names of arguments, and how Spark names the types of parsed values.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT",
         "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*"}


def call_steps(links: DataFrame) -> DataFrame:
    """(conv_id, call_id, step, latest) of every call that needs another, from (conv_id, call_id, needs, turn).

    A call's step is one more than the largest step among what it needs; calls
    that need nothing are at step 0 and aren't returned. ``latest`` is the largest
    ``turn`` of the calls that it needs, directly or through others. Calls on a
    cycle, or behind one, get no step.
    """
    # A row says that a call comes at least ``above`` steps after the one it needs or, if that is null, after the start.
    waiting = stored(links.select(*CALL, "needs", F.col("turn").alias("latest")).distinct()
                     .withColumn("above", F.lit(1).cast("long")), "call-links")
    blocked = lambda: waiting.where("needs IS NOT NULL").select(*CALL).distinct().count()
    longest, left, before = waiting.count(), blocked(), None
    needs, above = F.col("needs"), F.col("above")
    while left and left != before:
        needed = waiting.groupBy("conv_id", F.col("call_id").alias("needs")).agg(
            F.count("needs").alias("open"), F.max("needs").alias("next"), F.max(F.when(needs.isNotNull(), above)).alias("to_next"),
            F.max(F.when(needs.isNull(), above)).alias("to_start"), F.max("latest").alias("later"))
        # What needs only one other call is skipped: the link goes on to that one. No chain is longer than there are links.
        later = F.greatest("latest", "later").alias("latest")
        start = F.struct(F.lit(None).cast(links.schema["needs"].dataType).alias("needs"), (above + F.coalesce("to_start", F.lit(0))).alias("above"), later)
        onward = F.struct(F.col("next").alias("needs"), F.least(above + F.col("to_next"), F.lit(longest)).alias("above"), later)
        same = F.struct(needs, above, F.col("latest"))
        ways = (F.when(needs.isNull() | (F.col("open") > 1), F.array(same))
                .when(F.col("open") == 1, F.array(onward, start)).otherwise(F.array(start)))
        waiting = stored(waiting.join(needed, ["conv_id", "needs"], "left").select(*CALL, F.explode(ways).alias("way"))
                         .groupBy(*CALL, "way.needs").agg(F.max("way.above").alias("above"), F.max("way.latest").alias("latest")), "call-links")
        before, left = left, blocked()
    return waiting.groupBy(*CALL).agg(F.when(F.count("needs") == 0, F.max("above")).cast("int").alias("step"), F.max("latest").alias("latest"))


def _problems(given: Column, expected: Column) -> Column:
    """What is wrong with the arguments (map of values) by the tool's schema (array of its arguments)."""
    is_reference = lambda v: F.try_variant_get(v, "$", "string").startswith("$result:")
    patterns = F.create_map(*[F.lit(x) for name, kinds in TYPES.items() for x in (name, f"^({kinds})$")])
    fits = lambda a: F.rlike(F.schema_of_variant(given[a["argument"]]), patterns[a["type"]])
    named = lambda what, of: F.transform(of, lambda a: F.concat(F.lit(what), a["argument"]))
    missing = F.filter(expected, lambda a: a["required"] & ~F.map_contains_key(given, a["argument"]))
    wrong = F.filter(expected, lambda a: F.map_contains_key(given, a["argument"]) & ~F.coalesce(
        fits(a) | is_reference(given[a["argument"]]), F.lit(False)))
    unknown = F.array_except(F.map_keys(given), F.transform(expected, lambda a: a["argument"]))
    return F.concat(named("missing ", missing), named("wrong type of ", wrong),
                    F.transform(unknown, lambda a: F.concat(F.lit("unknown "), a)))


def format_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame, turns: DataFrame | None = None) -> DataFrame:
    """One canonical JSON message per call, in an order that (conv_id, place, step, turn, call_id) gives.

    The order is that of the conversation, but a call comes after all that it
    needs: its ``place`` is the latest turn among itself and those.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` conv_id, call_id and content; ``schemas`` name, argument, type
    and required. Canonical JSON has sorted keys, no white space and plain
    numbers. Rows that repeat an id count as one call, the first by turn; of
    several results the smallest text counts. Results without a call, calls
    without a result, with faulty arguments or on a cycle are returned too, with
    ``problems`` that say so. Rows without a conversation or call id are left out.

    ``turns`` (conv_id, turn, role, text) are what else was said, such as the
    opening of a chat. Each gives a message with its role and text, at its own
    turn and without a call id.
    """
    known = [F.col(c).isNotNull() for c in CALL]
    once = stored(calls.where(known[0] & known[1]).groupBy(*CALL)
                  .agg(F.min(F.struct("turn", "name", "arguments")).alias("call"), F.count("*").alias("times"))
                  .select(*CALL, "call.*", "times"), "calls")
    answers = results.where(known[0] & known[1]).groupBy(*CALL).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    tools = stored(schemas.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("argument", "type", "required"))).alias("expected")), "tools")

    needs = once.select(*CALL, F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1)).alias("needs")).where("needs != ''")
    present = once.select("conv_id", F.col("call_id").alias("needs"), "turn")
    lost = needs.join(present, ["conv_id", "needs"], "left_anti").select(*CALL).distinct().withColumn("lost", F.lit(True))
    steps = call_steps(needs.join(present, ["conv_id", "needs"])).withColumn("linked", F.lit(True))

    rows = (once.withColumn("called", F.lit(True)).join(answers, CALL, "full").join(tools, "name", "left")
            .join(steps, CALL, "left").join(lost, CALL, "left")
            .withColumn("parsed", F.try_parse_json("arguments"))
            .withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>")))
    called = F.col("called").isNotNull()
    if_so = lambda condition, problem: F.when(condition, F.array(F.lit(problem))).otherwise(F.array().cast("array<string>"))
    problems = F.concat(
        if_so(~called, "no call"), if_so(called & F.col("answered").isNull(), "no result"), if_so(F.col("times") > 1, "repeated id"),
        if_so(F.col("linked").isNotNull() & F.col("step").isNull(), "cycle"), if_so(F.col("lost").isNotNull(), "unknown reference"),
        if_so(called & F.col("expected").isNull(), "unknown tool"), if_so(called & F.col("given").isNull(), "arguments are no object"),
        F.coalesce(_problems(F.col("given"), F.col("expected")), F.array().cast("array<string>")))
    content = F.coalesce(F.try_parse_json("content"), F.to_variant_object(F.array("content")))
    message = F.to_json(F.to_variant_object(F.struct(
        F.col("call_id").alias("id"), "name", F.col("parsed").alias("arguments"), content.alias("result"))))
    messages = rows.select(
        *CALL, "turn", F.greatest("turn", "latest").alias("place"), F.when(F.col("linked").isNull(), F.lit(0)).otherwise(F.col("step")).alias("step"),
        (F.size(problems) == 0).alias("valid"), F.array_join(problems, "; ").alias("problems"), message.alias("message"))
    if turns is None:
        return messages
    said = F.to_json(F.to_variant_object(F.struct("role", "text")))
    return messages.unionByName(turns.select(
        "conv_id", F.lit(None).cast("string").alias("call_id"), "turn", F.col("turn").alias("place"), F.lit(0).alias("step"), F.lit(True).alias("valid"),
        F.lit("").alias("problems"), said.alias("message")))
