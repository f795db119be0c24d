"""Rebuild conversations from event logs and format them for chat training.

A chat service logs events: a message begins, streamed pieces are added to it,
its text is edited, or it is generated anew.  The final messages follow from
the events in their order.  Each conversation is rendered as segments of text,
of which those under the loss mask are the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Strings that steer a model in common chat templates, as a pattern of their
#: first character and the rest.
CONTROL = r"([<\[])(\\*)(\|im_start\||\|im_end\||\|endoftext\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string.

    Control strings that already have backslashes there get one more, so that
    `unescape` restores every text exactly.
    """
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold the events of each message into its final text.

    Takes `conv_id`, `sequence` (order of events in a conversation), `message`
    (number of the message), `event`, `role` and `text`.  The events are
    `message` (begins with this role and text), `delta` (adds text), `edit`
    (replaces the text) and `regenerate` (drops the text and all that followed
    in the conversation; deltas after it build the new answer).  Returns
    `conv_id`, `message`, `role` and `text`, one row per message that is left.

    Null texts count as empty.  Events of equal sequence are taken by kind and
    text.  A message without a `message` event has a null role.
    """
    event = F.struct("sequence", "event", F.coalesce("text", F.lit("")).alias("text"), "role")
    messages = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("events"))
    starts_anew = F.array_max(F.transform(
        F.filter("events", lambda e: e["event"].isin("edit", "regenerate")), lambda e: e["sequence"]))
    live = F.filter("events", lambda e: F.col("reset").isNull() | (e["sequence"] >= F.col("reset")))
    folded = messages.withColumn("reset", starts_anew).select(
        "conv_id", "message",
        F.array_max(F.transform("events", lambda e: e["role"])).alias("role"),
        F.array_join(F.transform(live, lambda e: F.when(e["event"] == "regenerate", "").otherwise(e["text"])),
                     "").alias("text"),
        F.array_min(F.transform("events", lambda e: e["sequence"])).alias("begun"))
    redone = (events.where("event = 'regenerate'").groupBy("conv_id")
              .agg(F.collect_set(F.struct("message", "sequence")).alias("redone")))
    # A regeneration voids the later messages that had begun before it.
    void = F.exists("redone", lambda r: (r["message"] < F.col("message")) & (r["sequence"] > F.col("begun")))
    return (folded.join(redone, "conv_id", "left").where(~F.coalesce(void, F.lit(False)))
            .select("conv_id", "message", "role", "text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Render the messages of each conversation in order.

    Returns `conv_id` and `segments`, an array of (`text`, `loss`).  The
    segments joined are the conversation in the template; `loss` marks those
    that the model learns to write, which are the assistant's texts.  Control
    strings within texts are escaped, and roles are percent-encoded.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    turn = F.struct(
        F.col("message"), F.concat(F.lit(BEGIN), role, F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"))
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["head"].alias("text"), F.lit(False).alias("loss")),
        F.struct(t["body"].alias("text"), t["loss"].alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))))
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", parts.alias("segments")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Recover turns and trained text from formatted conversations.

    Returns `conv_id`, `turns` (array of `role` and `text`, parsed from the
    joined template text), `loss_text` (all text under the loss mask, without
    escapes) and `formatted` (the template text itself).
    """
    def parse(turn: Column) -> Column:
        line = F.instr(turn, "\n")
        return F.struct(
            F.url_decode(F.substring(turn, F.lit(1), line - 1)).alias("role"),
            unescape(F.substring(turn, line + 1, F.length(turn) - line - len(END) - 1)).alias("text"))

    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    begin = BEGIN.replace("|", r"\|")
    return (formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
            .select("conv_id",
                    F.transform(F.filter(F.split("formatted", begin), lambda _, i: i > 0), parse).alias("turns"),
                    F.array_join(trained, "").alias("loss_text"), "formatted"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of what `read_conversations` returns.

    `turns_sha256` covers role, line feed, text and line feed of every turn;
    `loss_chars` and `loss_sha256` cover the text under the loss mask.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
