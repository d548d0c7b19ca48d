"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer, each line marked with ">", once
more for every level of quoting. The quoted passages tell who answers whom: they
are normalised, hashed and joined to the messages that first said them. The
result has every message without its quotes, linked to the one it answers.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkids.llm.rows import REST, rest_of, stored, unpack

_MARKS = r"^(?:[ \t]?>)+[ \t]?"
_PASSAGE_END = r"\n\s*\n|(?<=[.!?…])\s+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", ""))


def _passages(text: Column) -> Column:
    """Hashes of the sentences and paragraphs of a text, without regard to case,
    white space and line breaks."""
    plain = F.transform(F.split(text, _PASSAGE_END), lambda p: F.lower(F.trim(F.regexp_replace(p, r"\s+", " "))))
    return F.array_distinct(F.transform(F.filter(plain, lambda p: p != ""), lambda p: F.xxhash64(p)))


def link_quotations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text"
) -> DataFrame:
    """``messages`` with ``text`` free of quoted lines, ``quote_levels`` (the
    deepest level of quoting), ``reply_to`` (the turn of the message answered),
    ``thread`` (the turn that its chain of answers goes back to) and ``depth``
    (the number of answers in between). Sorted by thread, depth and turn, every
    message follows the one it answers.

    A quoted passage belongs to the earliest message of the conversation that
    says it unquoted. A message answers the earlier message with passages at its
    lowest level of quoting; of several, the one quoted most, then the latest.
    Without any, ``reply_to`` is null and the message starts a thread.

    A null text stays null. Rows with a null conversation or turn keep null
    links and ``depth`` 0. Rows that share a turn share their links. Existing
    columns with the name of a new one are replaced.
    """
    lines = F.split(F.col("text"), r"\r?\n")
    own = F.array_join(F.filter(lines, lambda line: _level(line) == 0), "\n")
    rows = messages.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(text).alias("text"), rest_of(messages, text))
    levels = F.array_max(F.transform(lines, _level))
    rows = rows.select("conversation", "turn", REST, lines.alias("lines"), F.btrim(own, F.lit(" \t\r\n")).alias("own"), F.coalesce(levels, F.lit(0)).alias("levels"))

    said = rows.select("conversation", "turn", F.explode(_passages(F.col("own"))).alias("passage"))
    first = said.groupBy("conversation", "passage").agg(F.min("turn").alias("origin"))
    level = F.explode(F.sequence(F.lit(1), "levels")).alias("level")
    quoted = rows.where("levels > 0").select("conversation", "turn", "lines", level)
    unmarked = F.transform("lines", lambda line: F.when(_level(line) == F.col("level"), F.regexp_replace(line, _MARKS, "")).otherwise(""))
    quoted = quoted.select("conversation", "turn", "level", F.explode(_passages(F.array_join(unmarked, "\n"))).alias("passage"))
    links = quoted.join(first, ["conversation", "passage"]).where("origin < turn")
    links = links.groupBy("conversation", "turn", "level", "origin").agg(F.count("*").alias("passages"))
    best = F.max(F.struct(-F.col("level"), "passages", "origin"))["origin"]
    parents = stored(links.groupBy("conversation", "turn").agg(best.alias("reply_to")), "quotations")

    joined = _threads(parents)
    out = rows.join(joined, ["conversation", "turn"], "left").select(
        REST, F.col("own").alias("text"), F.col("levels").alias("quote_levels"), "reply_to",
        F.when(F.col("conversation").isNotNull(), F.coalesce("thread", "turn")).alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )
    return unpack(out.withColumnRenamed("text", text), messages, [text, "quote_levels", "reply_to", "thread", "depth"])


def _threads(parents: DataFrame) -> DataFrame:
    """Follow the answers up to each thread's first message. Every step doubles
    the distance covered, so long chains take few steps."""
    links = parents.withColumns({"thread": F.col("reply_to"), "depth": F.lit(1)})
    while True:
        up = links.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        both = links.join(up, ["conversation", "thread"], "left")
        if both.where("higher is not null").isEmpty():
            return links
        depth = (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        links = stored(both.select("conversation", "turn", "reply_to", F.coalesce("higher", "thread").alias("thread"), depth), "quotations")
