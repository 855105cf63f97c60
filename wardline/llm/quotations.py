"""Rebuild conversations from messages that quote what they answer.

Mail and forum replies carry earlier messages as lines that start with one ``>`` for
each level.  The lines of one level, put together, are mostly what one earlier message
said.  Their normalised text is hashed and joined to the hashes of what messages
themselves say, which names the message that each reply answers.  Where a level holds
only a part of a message, or several messages, its paragraphs and lines are looked up
one by one.  Quotes are then dropped, and every conversation is listed in reply order.

Only built-in expressions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.graph import find_roots
from wardline.llm.ranges import largest_ahead, running_totals
from wardline.session import checkpoint_dir

_MARKS = r"^\s?(?:>\s?)+"
_ATTRIBUTION = r"^.{0,200}\b(wrote|writes|schrieb|a écrit|escribió)\s?:\s*$"


def _level_text(lines: str, level: int) -> Column:
    """The lines of one quote level without their marks."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x.level == level), lambda x: x.words), "\n")


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _digest(text: Column) -> Column:
    """Hash of a text without case and spacing; null for one without words."""
    plain = _plain(text)
    return F.when(plain != "", F.unhex(F.md5(plain)))


def _parts(lines: str, level: int) -> Column:
    """Size and digest of each paragraph and each line of one quote level; other levels end a paragraph."""
    text = F.array_join(F.transform(lines, lambda x: F.when(x.level == level, x.words).otherwise("")), "\n")
    plain = F.array_distinct(F.transform(F.concat(F.split(text, r"\n\s*\n"), F.split(text, r"\n")), _plain))
    return F.transform(F.filter(plain, lambda x: x != ""), lambda x: F.struct(F.length(x).alias("size"), F.unhex(F.md5(x)).alias("digest")))


def unquote(messages: DataFrame) -> DataFrame:
    """Split each text into what the message says and digests of the two nearest quote levels and of their parts."""
    line = F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", "")).alias("level"), F.regexp_replace(x, _MARKS, "").alias("words")))
    spoken = F.filter("lines", lambda x: ~((x.level == 0) & x.words.rlike(_ATTRIBUTION)))
    parts = messages.select("message_id", line.alias("lines")).withColumn("lines", F.when(F.exists("lines", lambda x: x.level > 0), spoken).otherwise(F.col("lines")))
    return parts.select(
        "message_id", F.regexp_replace(_level_text("lines", 0), r"^\s+|\s+$", "").alias("text"), _digest(_level_text("lines", 0)).alias("says"),
        _digest(_level_text("lines", 1)).alias("quotes"), _digest(_level_text("lines", 2)).alias("requotes"),
        _parts("lines", 0).alias("said_parts"), _parts("lines", 1).alias("quoted_parts"))


def _exact(passage: Column, before: str) -> Column:
    """A passage together with what was quoted before it."""
    return F.concat(passage, F.coalesce(F.col(before), F.unhex(F.lit("00"))))


def _answers_by_parts(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """The message that each of ``replies`` quotes in part: message_id and part_answers.

    Greetings and signatures are said by many, so a part counts only if one message
    alone said it before the reply.  The longest such part decides.
    """
    kind = rows.schema["message_id"].dataType
    both = lambda before: F.explode(F.array(F.struct(F.lit(False).alias("exact"), F.col("part.digest").alias("passage")), F.struct(F.lit(True).alias("exact"), _exact(F.col("part.digest"), before).alias("passage"))))
    listed = lambda table, parts, before, speaker: table.select("message_id", before, F.explode(parts).alias("part")).select(
        "message_id", speaker.alias("speaker"), F.col("part.size").alias("size"), both(before).alias("key")).select("message_id", "speaker", "size", "key.exact", "key.passage")
    asked = listed(replies, "quoted_parts", "requotes", F.lit(None).cast(kind)).checkpoint()
    said = listed(rows, "said_parts", "quotes", F.col("message_id")).join(asked.select("passage").distinct(), "passage", "left_semi").select(asked.columns)
    order = ["message_id", "speaker"]
    counted = running_totals(said.union(asked).withColumn("speaks", F.col("speaker").isNotNull().cast("long")), "passage", order, "speaks").withColumnRenamed("before", "speakers")
    found = largest_ahead(counted, "passage", order, "speaker").filter("speaker is null and speakers = 1")
    return found.groupBy("message_id").agg(F.max(F.struct("size", "exact", "before")).alias("best")).select("message_id", F.col("best.before").alias("part_answers"))


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (message_id, text), whose ids grow with time.

    Returns conversation_id (its first message), position from 0 in reply order
    (answers after what they answer, then by id), message_id, answers (the message it
    replies to, or null) and text without quotes.  A reply answers the latest message
    before it that says what it quotes and itself quoted the same; if none did, the
    latest that says it.  If no message says all of it, the reply answers the one that
    alone said the longest paragraph or line of it.  Only earlier messages can be answered, so replies never form a circle.
    Null and empty texts answer nothing and nothing answers them.  Rows with a null
    message_id are left out, and of rows that repeat one the smallest text counts.
    Other columns are ignored.  An empty table gives an empty result.
    """
    checkpoint_dir(messages.sparkSession)
    rows = messages.filter("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    rows = unquote(rows).checkpoint()
    # Each passage lists who says it and who quotes it, with and without what was quoted
    # before.  Ordered by id, the last speaker ahead of a reply is the one it answers.
    said = rows.filter("says is not null").select("message_id", F.col("message_id").alias("speaker"), F.explode(F.array("says", _exact(F.col("says"), "quotes"))).alias("passage"))
    asked = rows.filter("quotes is not null").select("message_id", F.lit(None).cast(rows.schema["message_id"].dataType).alias("speaker"), F.explode(F.array("quotes", _exact(F.col("quotes"), "requotes"))).alias("passage"))
    # A message that says what it quotes does not answer itself: null speakers come first.
    found = largest_ahead(said.union(asked), "passage", ["message_id", "speaker"], "speaker").filter("speaker is null")
    alone = F.length("passage") == 16
    answers = found.groupBy("message_id").agg(F.coalesce(F.max(F.when(~alone, F.col("before"))), F.max(F.when(alone, F.col("before")))).alias("answers"))
    wholes = rows.join(answers, "message_id", "left").checkpoint()
    parts = _answers_by_parts(rows, wholes.filter("quotes is not null and answers is null"))
    linked = wholes.join(parts, "message_id", "left").select("message_id", "text", F.coalesce("answers", "part_answers").alias("answers")).checkpoint()

    parents = linked.select(F.col("message_id").alias("node"), F.coalesce("answers", "message_id").alias("parent"))
    roots = find_roots(parents, count="depth")
    placed = roots.select(F.col("node").alias("message_id"), F.col("parent").alias("conversation_id"), "depth", F.lit(1).cast("long").alias("one"))
    placed = running_totals(placed, "conversation_id", ["depth", "message_id"], "one")
    return placed.join(linked, "message_id").select("conversation_id", F.col("before").alias("position"), "message_id", "answers", "text")
