"""Chat transcripts from event logs, rendered as training text with a loss mask.

A chat service logs events, not messages: a message may arrive in streamed pieces, be
edited, or be generated again.  ``final_messages`` folds the log into what each message
said in the end, and ``rendered`` turns every conversation into one text:

    [INST]role[/INST]text</s>[INST]role[/INST]text</s>...

A marker that stands in a role or text gets a backslash after its first character
(``</s>`` becomes ``<\\/s>``), one more if it has some already; ``unescaped`` takes it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
LEARNT_ROLE = "assistant"
_TAIL = r"(\\*(?:/?INST\]|/s>))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])" + _TAIL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\" + _TAIL, "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) from events (conv_id, message, seq, kind, role, text).

    Events of a message apply by ``seq`` (of equals, by kind and text).  ``message`` begins
    it, ``delta`` appends, ``edit`` replaces the text, and ``regenerate`` drops it, so that
    the deltas after it write it anew.  The role is that of the first event which has
    one; null roles and texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    log = F.sort_array(F.collect_list(F.struct("seq", "kind", text.alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(
        log.alias("log"), F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] == "delta", 0).otherwise(i)))
    kept = F.slice("log", last + 1, F.size("log"))
    said = F.array_join(F.transform(kept, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "")
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), said.alias("text"))


def rendered(messages: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, loss_spans): each conversation in the order of ``message``.

    ``loss_spans`` are (start, length) in characters of ``formatted``: the texts that a
    model shall learn to write, which are the assistant's."""
    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(CLOSE))
    so_far = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = (messages.withColumns({"head": head, "body": escaped(F.col("text"))})
             .withColumn("turn", F.concat("head", "body", F.lit(END)))
             .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(so_far), F.lit(0)) + F.length("head")))
    span = F.when(F.col("role") == LEARNT_ROLE, F.struct("start", F.length("body").cast("long").alias("length")))
    listed = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "turn", span.alias("span")))).alias("turns"))
    return listed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The (role, text) structs of a rendered conversation."""
    turns = F.array_remove(F.split(formatted, END), "")
    part = lambda turn, n: unescaped(F.regexp_extract(turn, r"(?s)^\[INST\](.*?)\[/INST\](.*)$", n))
    return F.transform(turns, lambda turn: F.struct(part(turn, 1).alias("role"), part(turn, 2).alias("text")))


def under_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    cut = lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return F.array_join(F.transform(loss_spans, cut), "")
