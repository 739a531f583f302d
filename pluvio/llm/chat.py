"""Chat logs folded into final conversations and rendered as training text.

A log holds events: a `message` starts a message with its text, a `delta` adds text to
it as it streams in, an `edit` replaces its text, and `regenerate` discards the text so
that later deltas write it anew. Everything here is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates, after their first character.
CONTROL = r"/?s>|\|\w+\|>|/?INST\]|</?SYS>>"
#: In a role, the mark that stands for a line break counts too.
ROLE_CONTROL = CONTROL + "|br>"


def escape(value: Column, control: str = CONTROL) -> Column:
    """Puts a tilde into each control string, behind those that stand there already."""
    return F.regexp_replace(value, f"([<\\[]~*+)(?={control})", "$1~")


def unescape(value: Column, control: str = CONTROL) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(value, f"([<\\[]~*)~(?={control})", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: conv_id, position (from 0), role, text.

    `events` has conv_id, seq, message_id, kind, role and text. Events apply in order of
    seq; equal seq is ordered by role and text. An event without message_id is a message
    of its own. A message stands where its first event stands and has the last role given.
    Text that is NULL counts as empty, and so does a role that no event gives.
    """
    by_conversation = Window.partitionBy("conv_id")
    events = events.select("conv_id", "seq", "message_id", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    events = events.withColumn("at", F.row_number().over(by_conversation.orderBy("seq", "role", "text", "kind")))
    own = F.when(F.col("message_id").isNull(), F.col("at"))
    event = F.struct("at", (F.coalesce("kind", F.lit("message")) != "delta").alias("anew"), "role", "text")
    messages = events.groupBy("conv_id", "message_id", own.alias("own")).agg(
        F.min("at").alias("first"), F.array_sort(F.collect_list(event)).alias("events"))
    last = F.array_max(F.transform("events", lambda e, k: F.when(e.anew, k).otherwise(0)))
    kept = F.slice("events", last + 1, F.size("events"))
    roles = F.filter("events.role", lambda r: r.isNotNull())
    return messages.select(
        "conv_id", (F.row_number().over(by_conversation.orderBy("first")) - 1).alias("position"),
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e.text), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and the spans to train on.

    `loss` lists start and length, in characters of the formatted text, of what assistants
    said. Control strings inside messages are escaped, so only the template's own remain.
    """
    role = F.replace(escape(F.col("role"), ROLE_CONTROL), F.lit("\n"), F.lit("<br>"))
    parts = messages.select(
        "conv_id", "position", (F.col("role") == "assistant").alias("assistant"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"))
    whole = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(whole)).over(before), F.lit(0)) + F.length("head")
    rows = parts.select(
        "conv_id", "position", whole.alias("whole"),
        F.when(F.col("assistant"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))).alias("span"))
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "whole"))), lambda x: x.whole), "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Messages read back from rendered text: conv_id, position, role, text, and `trained`,
    the part of the text that the loss spans cover (NULL if none begins there)."""
    pieces = formatted.select("conv_id", F.posexplode(F.split("formatted", END.replace("|", r"\|"), -1)).alias("position", "piece"))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.length("piece") + len(END)).over(before), F.lit(0))
    head = F.instr("piece", "\n")
    turns = pieces.withColumn("offset", offset).filter("piece != ''").select(
        "conv_id", "position", (F.col("offset") + head).alias("start"),
        F.substring("piece", F.lit(len(START) + 1), head - len(START) - 1).alias("role"),
        F.substring("piece", head + 1, F.length("piece")).alias("body"))
    spans = formatted.select("conv_id", F.inline("loss"))
    role = unescape(F.replace("role", F.lit("<br>"), F.lit("\n")), ROLE_CONTROL)
    trained = F.when(F.col("length").isNotNull(), F.substring("body", F.lit(1), F.col("length").cast("int")))
    return turns.join(spans, ["conv_id", "start"], "left").select(
        "conv_id", "position", role.alias("role"), unescape(F.col("body")).alias("text"), unescape(trained).alias("trained"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What rendered conversations hold, as counts and SHA-256 digests for comparison with their source."""
    turns = read_turns(formatted).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("position", "role", "text", "trained"))).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join(F.transform("turns", lambda t: F.coalesce(t.trained, F.lit(""))), "")
    return turns.select(
        "conv_id", "n_turns", F.sha2(told, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
    ).join(formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars")), "conv_id")
