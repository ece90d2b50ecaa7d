"""Conversations from messages that quote each other.

Replies carry what they answer as quotations, nested level by level. Each message is split into
its own words and the passages it quotes; passages are normalised and hashed, and the hash leads
to the message that first said them. Following these links upwards gives every message its
conversation and its place in it, and the quotations can go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.tables import checkpointed, map_texts, stored

_QUOTE = re.compile(r"^((?:[ \t]*>)+) ?(.*)$")
#: Lines that mail programs put above a quotation.
_INTRO = re.compile(r"^.{0,200}\b(wrote|writes|schrieb|escribió|a écrit)\s*:\s*$")


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its quoted passages with their levels, in order."""
    own, passages = [], []
    for line in text.split("\n"):
        quoted = _QUOTE.match(line)
        if quoted:
            while own and (_INTRO.match(own[-1]) or not own[-1].strip() and len(own) > 1 and _INTRO.match(own[-2])):
                own.pop()
            level = quoted[1].count(">")
            if passages and passages[-1][0] == level:
                passages[-1][1].append(quoted[2])
            else:
                passages.append((level, [quoted[2]]))
        else:
            own.append(line)
            if passages and line.strip():
                passages.append((0, []))  # the next quotation is a passage of its own
    return "\n".join(own).strip(), [(level, "\n".join(lines)) for level, lines in passages if level]


def passage_hash(text: str) -> int | None:
    """Hash of a passage without regard to case, spacing and punctuation; None if no word is left."""
    words = re.findall(r"\w+", text.lower())
    return int.from_bytes(blake2b(" ".join(words).encode(), digest_size=8).digest(), "big", signed=True) if words else None


def link_quotations(messages: DataFrame) -> DataFrame:
    """Build conversations from message_id, sent, role and text.

    Returns conversation_id (the first message's id), depth (replies above this one), sent,
    message_id, parent_id, role and text without quotations; sort a conversation by depth and
    sent for reading. A reply belongs to the latest earlier message whose own text, whole or in
    one paragraph, is its first outermost quoted passage that is known; if none of that level is, the
    next deeper level decides. Messages that quote nothing known start a conversation. Null texts are empty; rows that repeat a message_id count
    once, and rows without one are left out.
    """
    def rows(source) -> Iterator[tuple]:
        for message_id, sent, role, raw in source:
            own, passages = split_quotes((raw or b"").decode())
            said = {passage_hash(part) for part in (own, *re.split(r"\n\s*\n", own))} - {None}
            outermost_first = sorted(passages, key=lambda passage: passage[0])
            quoted = [h for _, part in outermost_first if (h := passage_hash(part)) is not None]
            yield message_id, sent, role and role.decode(), own, sorted(said), quoted

    parsed = map_texts(messages.where("message_id is not null").dropDuplicates(["message_id"]), rows, (
        "message_id long, sent long, role string, text string, said array<long>, quoted array<long>"),
        ("message_id", "sent", "role", "text"))
    parsed = stored(parsed, "messages")
    parents = checkpointed(_parents(parsed))
    placed = _roots(parents)
    return parsed.select("message_id", "sent", "role", "text").join(placed, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent", "message_id", "parent_id", "role", "text")


def _parents(parsed: DataFrame) -> DataFrame:
    """The latest earlier message that said what each reply quotes: message_id, parent_id.

    Sayings and quotations of a passage are put in order of time in two steps, within periods and
    over the periods' last sayings, so that a passage which everybody says or quotes is no one
    task's work.
    """
    said = parsed.select(F.explode("said").alias("passage"), "sent", "message_id", F.lit(None).cast("int").alias("nth"))
    quoted = parsed.select(F.posexplode("quoted").alias("nth", "passage"), "sent", "message_id").select(
        "passage", "sent", "message_id", "nth")
    known = said.join(quoted.select("passage").distinct(), "passage", "left_semi")
    span = parsed.agg(((F.max("sent") - F.min("sent")) / 1000 + 1).cast("long")).first()[0] or 1
    events = known.union(quoted).withColumn("period", F.floor(F.col("sent") / span))
    saying = F.when(F.col("nth").isNull(), F.struct("sent", "message_id"))
    last = events.groupBy("passage", "period").agg(F.max(saying).alias("last"))
    earlier = last.select("passage", "period", F.max("last").over(
        Window.partitionBy("passage").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    # What a message quotes comes before what it says, for it may repeat the quotation.
    order = Window.partitionBy("passage", "period").orderBy("sent", "message_id", F.col("nth").isNull()).rowsBetween(
        Window.unboundedPreceding, -1)
    found = events.withColumn("latest", F.max(saying).over(order)).where("nth is not null").join(
        earlier, ["passage", "period"]).withColumn("source", F.coalesce("latest", "earlier")["message_id"])
    return found.where("source is not null and source <> message_id").groupBy("message_id").agg(
        F.min(F.struct("nth", "source"))["source"].alias("parent_id"))


def _roots(parents: DataFrame) -> DataFrame:
    """First message and depth of every reply; each round doubles the distance looked up."""
    at = parents.select("message_id", "parent_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth"))
    moving = at
    while True:
        up = at.select(F.col("message_id").alias("root"), F.col("root").alias("above"), F.col("depth").alias("more"))
        moved = checkpointed(moving.join(up, "root").select(
            "message_id", "parent_id", F.col("above").alias("root"), (F.col("depth") + F.col("more")).alias("depth")))
        if moved.isEmpty():
            return at
        at = checkpointed(at.join(moved.select("message_id"), "message_id", "left_anti").union(moved))
        moving = moved
