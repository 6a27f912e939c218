"""Conversations from messages that quote each other.

Lines that start with ``>`` marks are quotations, one level deeper for each mark; the rest
is a message's own text. Each line is hashed without regard to case, punctuation and white
space and looked up among the lines that earlier messages of the same scope (a mailing
list, say) wrote themselves. A message replies to the one that most lines of its outermost
matching level come from, the earliest in a tie.

Result: one row for each message with ``reply_to`` and ``opening`` (null and itself where
nothing earlier is quoted), ``depth`` below the opening message, and its own ``text``.
Ordered by scope, opening and depth, every message follows the one it answers. Null texts
are empty messages. Of rows that repeat a scope and number the largest text counts.
Messages without a scope or number answer nothing. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.llm.tables import Workspace

_MARKS = r"^[ \t]*((?:>[ \t]*)+)"
# "Ann wrote:" and the like, directly above a quotation.
_INTRODUCTION = r"(?m)^[^>\n]*\b(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]*\n(?=\s*>)"


def _lines(text: Column) -> Column:
    """Structs of quotation level, line without marks and hash of its words."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 1)
        bare = F.regexp_replace(line, _MARKS, "")
        words = F.trim(F.regexp_replace(F.lower(bare), r"[^\p{L}\p{N}]+", " "))
        return F.struct(
            F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), bare.alias("line"),
            F.when(words != "", F.xxhash64(words)).alias("hash"),
        )

    return F.transform(F.split(F.regexp_replace(text, _INTRODUCTION, ""), "\r?\n"), parsed)


def linked_messages(space: Workspace, messages: DataFrame) -> DataFrame:
    """Link ``messages(scope, number, text)``; see the module's text."""
    parsed = space.save(
        messages.groupBy("scope", "number").agg(F.max("text").alias("text"))
        .select("scope", "number", _lines(F.coalesce("text", F.lit(""))).alias("lines")),
        "parsed",
    )
    lines = parsed.where("scope is not null and number is not null").select(
        "scope", "number", F.explode("lines").alias("l")
    ).select("scope", "number", "l.level", "l.hash").where("hash is not null")
    # One writer for each line keeps the join as long as its quotations.
    written = space.save(
        lines.where("level = 0").groupBy("scope", "hash").agg(F.min("number").alias("source")), "written"
    )
    votes = (
        lines.where("level > 0").join(written, ["scope", "hash"]).where("source < number")
        .groupBy("scope", "number", "level", "source").agg(F.count("*").alias("n"))
    )
    replies = votes.groupBy("scope", "number").agg(
        F.min_by("source", F.struct("level", -F.col("n"), "source")).alias("reply_to")
    )
    # Each round doubles how far up a message knows the one it descends from.
    above = space.save(
        parsed.select("scope", "number").join(replies, ["scope", "number"], "left").select(
            "scope", "number", "reply_to", F.coalesce("reply_to", "number").alias("opening"),
            F.col("reply_to").isNotNull().cast("int").alias("depth"),
        ),
        "above",
    )
    while True:
        higher = above.where("depth > 0").select(
            F.col("scope").alias("of"), F.col("number").alias("via"),
            F.col("opening").alias("top"), F.col("depth").alias("more"),
        )
        after = space.save(
            above.join(higher, (F.col("scope") == F.col("of")) & (F.col("opening") == F.col("via")), "left")
            .select(
                "scope", "number", "reply_to", F.coalesce("top", "opening").alias("opening"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("via").isNotNull().alias("moved"),
            ),
            "above",
        )
        done = after.where("moved").isEmpty()
        space.drop(above)
        above = after.drop("moved")
        if done:
            break
    own = F.transform(F.filter("lines", lambda l: l["level"] == 0), lambda l: l["line"])
    text = F.trim(F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", ""))
    texts = parsed.select(F.col("scope").alias("of"), F.col("number").alias("via"), text.alias("text"))
    same = F.col("scope").eqNullSafe(F.col("of")) & F.col("number").eqNullSafe(F.col("via"))
    return above.join(texts, same).select("scope", "number", "reply_to", "opening", "depth", "text")
