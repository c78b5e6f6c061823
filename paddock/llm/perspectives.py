"""Chats rendered once from the view of each participant.

For every participant the dialogue is written with that speaker as the assistant
and all others as named users, with the spans a model is to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 4096


def header(role: Column, name: Column, perspective: Column) -> Column:
    """The line that opens a message, as seen by one speaker."""
    return (F.when(role == "system", F.lit("<|im_start|>system\n"))
            .when(name == perspective, F.lit("<|im_start|>assistant\n"))
            .otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n"))))


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", turns: int = TURNS) -> DataFrame:
    """Each conversation once from the view of each participant: the rendered text and its mask.

    `mask` lists the (start, end) code points of what the participant said, end
    marks included: what a model trained on the row should learn. Messages by
    "system" are instructions, seen alike by all, and take no view of their own.
    A dialogue is one row, with `part` 0, unless its turn numbers reach `turns`. What
    comes later then follows in parts of as many turn numbers, each of which opens
    with the first instruction again; so no row grows without bound.
    Repeated rows count once. Messages of one turn are ordered by speaker and
    text; a NULL turn counts as turn 0, a NULL speaker is called unknown, a NULL
    text is empty. Marks such as `<|im_end|>` inside a text lose their force.
    """
    rows = messages.select(
        F.col(conversation).alias("_c"), F.coalesce(F.col(turn), F.lit(0)).cast("long").alias("turn"),
        F.coalesce(F.regexp_replace(F.col(speaker), r"[\n<|>]", " "), F.lit("unknown")).alias("name"),
        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text")).distinct()
    instruction = F.when(F.col("name") == "system", F.struct("turn", "name", "text"))
    views = (rows.groupBy("_c").agg(F.collect_set(F.when(F.col("name") != "system", F.col("name"))).alias("speakers"), F.min(instruction).alias("first"))
             .select("_c", "first", F.explode("speakers").alias("perspective")))
    parts = (rows.groupBy("_c", F.floor(F.col("turn") / turns).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "name", "text"))).alias("said")))
    again = F.floor(F.col("first.turn") / turns) < F.col("part")
    messages = F.when(again, F.concat(F.array("first"), F.col("said"))).otherwise(F.col("said"))
    seen = F.transform("messages", lambda m: F.struct(
        header(m["name"], m["name"], F.col("perspective")).alias("open"),
        F.concat(m["text"], F.lit("<|im_end|>\n")).alias("said"),
        ((m["name"] != "system") & (m["name"] == F.col("perspective"))).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done, m):
        begin = done["at"] + F.length(m["open"])
        end = begin + F.length(m["said"])
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return (parts.join(views, parts["_c"].eqNullSafe(views["_c"])).drop(views["_c"])
            .withColumn("messages", messages).withColumn("seen", seen)
            .select(F.col("_c").alias(conversation), "perspective", "part", F.size("said").alias("n_messages"),
                    F.array_join(F.transform("seen", lambda m: F.concat(m["open"], m["said"])), "").alias("text"),
                    F.aggregate("seen", start, add)["spans"].alias("mask")))
