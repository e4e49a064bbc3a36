"""Rebuild conversations from messages that quote each other.

Lines that begin with quote marks are quotations; the number of marks is their
level.  A message's own lines are those without marks.  Every own line and every
own text as a whole is normalised (letter case, runs of white space) and hashed.
The quotations of level one are hashed in the same way and joined to the nearest
earlier message that says the same.  Deeper levels repeat what that message quoted
itself, so they tell apart messages that say the same in different conversations: the
message that agrees over the most levels comes first, else the one that holds the most
quoted characters in equal lines.

The links form trees.  Each message learns its first message and its distance
from it by doubling its reach every round, so long threads take few rounds; messages
that have arrived take no part in later ones.

Only DataFrame functions run here.  The nearest original is looked up inside a range
of message ids, else in the summary of the ranges before, so a phrase that everybody
writes links every quotation to one message, never multiplies rows and is spread over
many tasks.

Nulls and odd rows: a null text has no lines and starts a conversation of its
own; messages link only to smaller ids (ids follow time); rows that repeat an id
count once; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.sinks import store_table

MARKS = "^(?:[ \\t]*>)+"
#: Message ids of one range, as a power of two.
RANGE_BITS = 12


def _hash(text: str | Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), "\\s+", " ")), F.lit(1))


def quote_levels(messages: DataFrame) -> DataFrame:
    """One row per line: message_id, line number, quote level and words of the line."""
    lines = messages.select("message_id", F.posexplode(F.split("text", "\\r?\\n"))
                            .alias("line", "raw"))
    marks = F.regexp_extract("raw", MARKS, 0)
    return lines.select("message_id", "line", F.length(F.regexp_replace(marks, "[^>]", ""))
                        .alias("level"), F.regexp_replace("raw", MARKS + "[ \\t]?", "").alias("said"))


def find_replies(messages: DataFrame) -> DataFrame:
    """(message_id, reply_to) of messages whose quotation has an earlier original."""
    shown = quote_levels(messages).where("trim(said) != ''")
    lines = shown.where("level < 2").select(
        "message_id", "level", F.lit(0).cast("long").alias("levels"), _hash("said").alias("passage"),
        F.length("said").alias("size"))
    texts = (shown.groupBy("message_id", "level")
             .agg(F.sort_array(F.collect_list(F.struct("line", "said"))).alias("all"))
             .select("message_id", "level", _hash(F.array_join("all.said", " ")).alias("text")))
    # What a message says and quotes, and what it quotes alone: a passage for the levels down
    # to each one, and one more that also tells that nothing follows.
    downwards = Window.partitionBy("message_id").orderBy("level")
    so_far = downwards.rowsBetween(Window.unboundedPreceding, 0)
    chains = []
    for top in range(2):
        inside = F.col("level") >= top
        passage = F.bit_xor(F.when(inside, F.xxhash64(F.col("level") - top, "text"))).over(so_far)
        passage = F.when(F.max(F.col("level") == top).over(so_far), passage)
        levels = F.count(F.when(inside, 1)).over(so_far)
        last = F.lead("level").over(downwards).isNull()
        chains += [F.struct(F.lit(top).alias("level"), levels.alias("levels"), passage.alias("passage")),
                   F.struct(F.lit(top).alias("level"), (levels + 1).alias("levels"),
                            F.when(last & passage.isNotNull(), F.xxhash64(passage)).alias("passage"))]
    texts = (texts.select("message_id", F.array(*chains).alias("chains"))
             .select("message_id", F.inline("chains")).where("passage is not null")
             .withColumn("size", F.lit(0)))
    passages = store_table(lines.unionByName(texts).withColumn(
        "range", F.shiftright("message_id", RANGE_BITS)), "quotation_passages")

    original = F.when(F.col("level") == 0, F.col("message_id"))
    before = (Window.partitionBy("passage").orderBy("range")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (passages.groupBy("passage", "range")
              .agg(F.max(original).alias("newest"), F.max("level").alias("quoted"))
              .withColumn("older", F.max("newest").over(before))
              .where("quoted = 1 and coalesce(newest, older) is not null")
              .select("passage", "range", "older"))
    inside = (Window.partitionBy("passage", "range").orderBy("message_id")
              .rangeBetween(Window.unboundedPreceding, -1))
    votes = (passages.join(ranges, ["passage", "range"])
             .withColumn("source", F.coalesce(F.max(original).over(inside), "older"))
             .where("level = 1 and source is not null").groupBy("message_id", "source")
             .agg(F.max("levels").alias("levels"), F.sum("size").alias("size")))
    return votes.groupBy("message_id").agg(
        F.max_by("source", F.struct("levels", "size", "source")).alias("reply_to"))


def thread_messages(messages: DataFrame) -> DataFrame:
    """message_id, reply_to, conversation_id, depth and the text without quotations.

    A conversation is named after its first message; ordered by depth and
    message_id, its messages stand in reply order.
    """
    messages = messages.dropDuplicates(["message_id"])
    own = (quote_levels(messages).where("level = 0").groupBy("message_id")
           .agg(F.sort_array(F.collect_list(F.struct("line", "said"))).alias("all"))
           .select("message_id", F.trim(F.array_join("all.said", "\n")).alias("own_text")))
    replies = store_table(find_replies(messages), "quotation_replies")
    reach = replies.select("message_id", F.col("reply_to").alias("first"), F.lit(1).alias("depth"),
                           F.lit(True).alias("moved"))
    while True:
        beyond = reach.drop("moved").toDF("first", "further", "more")
        reach = store_table(reach.where("moved").join(beyond, "first", "left").select(
            "message_id", F.coalesce("further", "first").alias("first"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("further").isNotNull().alias("moved")).unionByName(reach.where("not moved")),
            "quotation_threads")
        if reach.where("moved").isEmpty():
            break
    return (messages.select("message_id").join(replies, "message_id", "left")
            .join(reach, "message_id", "left").join(own, "message_id", "left")
            .select("message_id", "reply_to", F.coalesce("first", "message_id").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.coalesce("own_text", F.lit("")).alias("text")))
