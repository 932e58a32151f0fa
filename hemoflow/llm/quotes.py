"""Conversations rebuilt from messages that quote each other.

Replies carry the text they answer in lines that start with `>`, once per
level. Each quoted line is hashed in a normal form and joined to the latest
earlier message that has it as a line of its own; the message most nearest
quotes come from is the one answered. Following the answers back gives each
message its conversation. Quotes whose source was found are left out, with the line that
announces them; all other lines stay, also those that start with `>` and quote nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.llm.columns import named
from hemoflow.llm.scratch import stored
from hemoflow.operators.scans import row_number

# Blanks and marks up to the last mark. One class of characters, as a repeated group would take stack for every mark.
_MARKS = r"^([ \t>]*>)"
_BLANKS = " \t\n\r\x0b\x0c"
# The line some mail programs put above a quote.
_LEAD_IN = r"(?i)^\s*(on\b.{0,200}\bwrote|.{0,200}\bschrieb|le\b.{0,200}\ba écrit|el\b.{0,200}\bescribió)\s*:\s*$"


def _normal(line: Column) -> Column:
    """Letters and digits in lower case, so that re-wrapped blanks or changed marks don't matter."""
    return F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")


def identified(messages: DataFrame) -> DataFrame:
    """The messages' scope, role and text with an `id`: the place and a hash of role and text, which tells
    different messages of one place apart. Rows that repeat a message in full have its id."""
    # A hash passes over nulls, so they count as flags of their own.
    key = F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    return messages.select(F.col("scope").cast("bigint").alias("scope"),
                           F.struct(F.col("place").cast("bigint").alias("place"), key.alias("key")).alias("id"),
                           "role", "text")


def own_text(text: Column, quoted: Column) -> Column:
    """A message's text without the quotes whose lines `quoted` holds, as hashes of their normal form, and the lines
    that announce them. Lines of marks alone go with the other quotes."""

    def is_quote(line: Column) -> Column:
        words = _normal(line)
        return line.rlike(_MARKS) & ((words == "") | F.array_contains(quoted, F.xxhash64(words)))

    def without_quotes(lines: Column) -> Column:
        def without(gone: Column) -> Column:
            # An announcement stands right above the quote, or an empty line before it.
            announced = lambda i: F.coalesce(F.get(gone, i + 1), F.lit(False)) | (
                (F.trim(F.coalesce(F.get(lines, i + 1), F.lit("-"))) == "") & F.coalesce(F.get(gone, i + 2), F.lit(False)))
            return F.filter(lines, lambda line, i: ~F.get(gone, i) & ~(line.rlike(_LEAD_IN) & announced(i)))

        return named(F.transform(lines, is_quote), without)

    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    left = F.when(F.size(quoted) > 0, named(lines, without_quotes)).otherwise(lines)
    return F.btrim(F.array_join(left, "\n"), F.lit(_BLANKS))


def message_lines(messages: DataFrame) -> DataFrame:
    """The different lines of (scope, id, text) messages: scope, id, quote depth, and the hash of the line's
    normal form. Lines without letters and digits are left out."""
    lines = messages.select("scope", "id", F.explode(F.split("text", r"\r?\n")).alias("raw"))
    marks = F.regexp_extract("raw", _MARKS, 1)
    normal = _normal(F.col("raw"))
    return lines.where(F.length(normal) > 0).select(
        "scope", "id", F.length(F.regexp_replace(marks, r"[^>]", "")).alias("depth"),
        F.xxhash64(normal).alias("passage")).distinct()


def quoted_lines(lines: DataFrame) -> DataFrame:
    """The lines that quote an earlier message: scope, id, depth, passage, and source, the message quoted."""
    own = F.col("depth") == 0
    order = Window.partitionBy("scope", "passage").orderBy("id.place")
    # Each quoted line gets one candidate, however often the line was written before. Where several messages
    # of one place have it, it says less about which of them is quoted than a line that only one has.
    written = lines.withColumn("alone", -F.count(F.when(own, 1)).over(order.rangeBetween(0, 0)))
    source = F.max(F.when(own, F.struct("id.place", "alone", "id.key"))).over(order.rangeBetween(Window.unboundedPreceding, -1))
    return written.withColumn("source", source).where("depth > 0 AND source IS NOT NULL").drop("alone")


def answered(quotes: DataFrame) -> DataFrame:
    """The message each message answers: scope, id, parent (its id), quoted_lines, and the passages quoted from any."""
    votes = quotes.groupBy("scope", "id", "depth", "source.place").agg(
        F.count(F.lit(1)).alias("quoted_lines"), F.collect_list("passage").alias("passages"), F.max(F.struct("source.alone", "source.key")).alias("source"))
    best = F.max(F.struct((-F.col("depth")).alias("near"), "quoted_lines", "place", "source"))
    return votes.groupBy("scope", "id").agg(best.alias("best"), F.flatten(F.collect_list("passages")).alias("passages")).select(
        "scope", "id", F.struct("best.place", "best.source.key").alias("parent"), "best.quoted_lines", "passages")


def conversation_roots(links: DataFrame) -> DataFrame:
    """The first message behind each answering message, by following links twice as far each round."""
    reached = stored(links.select("scope", "id", F.col("parent").alias("root")))
    while True:
        onward = reached.select("scope", F.col("id").alias("root"), F.col("root").alias("further"))
        step = stored(reached.join(onward, ["scope", "root"], "left"))
        if step.where("further IS NOT NULL").isEmpty():
            return reached
        reached = step.select("scope", "id", F.coalesce("further", "root").alias("root"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations of messages (scope, place, role, text): `place` is a message's order in time within
    its scope, such as a mailing list or a channel.

    Returns scope, place, role, root (the place that starts its conversation), parent (the place it
    answers; null for a start), position (from 1, answers after what they answer), quoted_lines and
    text without quotes. A quote that no earlier message holds links nothing.

    Rows that repeat a message in full count once. Different messages may share a place: `key` tells them
    apart, and `root_key` and `parent_key` say which of them is meant, so that scope, root and root_key
    name a conversation. Messages without a scope or a place have no order, and each is a conversation of
    its own."""
    messages = identified(messages)
    placed = F.col("scope").isNotNull() & F.col("id.place").isNotNull()
    links = stored(answered(quoted_lines(message_lines(messages.where(placed)))))
    roots = conversation_roots(links)
    texts = messages.distinct()
    joined = texts.where(placed).join(links, ["scope", "id"], "left").join(roots, ["scope", "id"], "left").withColumn(
        "root", F.coalesce("root", "id"))
    numbered = row_number(joined, ["scope", "root"], [F.col("id")],
                          {"stretch": F.floor(F.col("id.place") / 65536)}, "position")
    alone = texts.where(~placed).withColumns({"root": F.col("id"), "position": F.lit(1)})
    return numbered.unionByName(alone, allowMissingColumns=True).select(
        "scope", "id.place", "role", F.col("root.place").alias("root"), F.col("parent.place").alias("parent"), "position",
        F.coalesce("quoted_lines", F.lit(0)).alias("quoted_lines"),
        own_text(F.col("text"), F.coalesce("passages", F.array().cast("array<bigint>"))).alias("text"),
        "id.key", F.col("root.key").alias("root_key"), F.col("parent.key").alias("parent_key"))
