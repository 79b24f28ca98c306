"""Conversations from messages that quote each other.

A reply quotes earlier text behind ``>`` marks, one more for each level.  Every paragraph of a
message, and every line of a longer paragraph, is hashed as a passage, on each level.  A quoted
passage is linked to the latest earlier message with that passage in its own text.  The parent
is the message that covers most of the outermost quote; if less than half of that quote
(``least_known``) is known, the next inner level decides.  So a greeting that many messages share
links nothing by itself.

Equal texts are told apart by what they answer, as a passage is also hashed together with the
quote one level deeper above it, then by being the whole text of a message; else the latest counts.

The result has a row per message: its conversation (the id of the first message), its
``position`` in reply order (by depth, then id), the own text without quotes, and that text as a
chat turn.  A message that quotes nothing, or nothing known, begins a conversation.  Null texts
read as empty, a null role as ``user``.  Of rows that repeat an id one stays; rows without an id
are left out, as nothing can refer to them.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import stored, text_of
from reelrank.operators.ranking import rank_within_groups

MARK = r"^\s*>\s?"
MARKS = re.compile(r"(?:\s*>)*")
#: What a hash stands for: a passage, a passage with the quote that it answers, all text of a message
#: (of one that only quotes, the quote).
PASSAGE, ANSWER, WHOLE = range(3)
#: ``block`` is the number of the paragraph, from 1, negative for one of its lines and 0 for all text; ``share``
#: is the part of the level's text that the passage makes up.
PASSAGES = "array<struct<level: int, kind: int, high: long, low: long, block: int, size: long, share: double>>"
LINKS = "part int, message_id long, level int, high long, low long, block int, share double, parent_id long, state int"
#: States of a link: found, to be looked up in earlier partitions, and the last original of a partition.
FOUND, OPEN, LAST = range(3)


def paragraphs(text: str) -> list[tuple[int, list[str]]]:
    """The level (0: own text) and the lines of each paragraph, without case and spare white space."""
    found, going_on = [], False
    for line in re.split(r"\r?\n", text):
        marks = MARKS.match(line).group()
        level, words = marks.count(">"), " ".join(line[len(marks):].lower().split())
        if words and going_on and found[-1][0] == level:
            found[-1][1].append(words)
        elif words:
            found.append((level, [words]))
        going_on = bool(words)
    return found


def passages(text: str) -> list[tuple[int, int, int, int, int, int, float]]:
    """``level, kind, high, low, block, size, share`` of each different passage; ``high`` and ``low`` are its hash."""
    found, above, total = {}, {}, {}
    parts = paragraphs(text)
    for level, lines in parts:
        total[level] = total.get(level, 0) + sum(map(len, lines))

    def add(level: int, kind: int, words: str, size: int, block: int = 0, covers: int = 0) -> None:
        key = level, kind, *struct.unpack("<qq", hashlib.blake2b(f"{kind} {words}".encode(errors="replace"), digest_size=16).digest()), block
        before = found.get(key, (0, 0.0))
        found[key] = before[0] + size, before[1] + covers / total.get(level, 1)

    for block, (level, lines) in enumerate(parts, 1):
        words, covers = " ".join(lines), sum(map(len, lines))
        add(level, PASSAGE, words, len(words) * (2 if len(lines) == 1 else 1), block, covers)
        for line in lines if len(lines) > 1 else []:  # a single line counted twice above, as longer paragraphs do
            add(level, PASSAGE, line, len(line), -block, len(line))
        if level + 1 in above:
            add(level, ANSWER, f"{above[level + 1]}\n{words}", len(words))
        above[level] = words
    for level in (0, 1):
        of = lambda deep: " ".join(line for at, lines in parts if at == deep for line in lines)
        whole = of(level) or of(level + 1) and ">" + of(level + 1)
        if whole:
            add(level, WHOLE, whole, len(whole), covers=total.get(level, 1))
    return [(*key, size, share) for key, (size, share) in found.items()]


def parse(messages: DataFrame, id_column: str, role: str, text: str) -> DataFrame:
    """``message_id, role, text, passages``: each message with its own text and its hashed passages."""
    own = F.array_join(F.filter(F.split("text", r"\r?\n"), lambda line: ~line.rlike(MARK)), "\n")
    return messages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("message_id"), F.struct(text_of(text).alias("text"), F.coalesce(F.col(role).cast("string"), F.lit("user")).alias("role")).alias("m"),
    ).groupBy("message_id").agg(F.min("m").alias("m")).select("message_id", "m.*").select(
        "message_id", "role", F.trim(own).alias("text"), F.udf(passages, PASSAGES, useArrow=False)("text").alias("passages"))


def latest_originals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link sorted quotes to the last original with the same hash above them in the partition."""
    part, key, original, first = TaskContext.get().partitionId(), None, None, None
    for rows in batches:
        if rows.empty:
            continue
        high, low, ids, own = rows["high"].to_numpy(), rows["low"].to_numpy(), rows["message_id"].to_numpy(), rows["level"].to_numpy() == 0
        at = np.arange(len(rows))
        first = first or (high[0], low[0])
        if key != (high[0], low[0]):
            original = None
        new = np.append(False, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        start = np.maximum.accumulate(np.where(new, at, 0))
        last = np.maximum.accumulate(np.where(own, at, -1))
        here, carried = last >= start, (start == 0) & (original is not None)
        parent = np.where(here, ids[last], original or 0)
        state = np.where(here | carried, FOUND, OPEN)
        wanted = ~own & ((state == FOUND) | ((high == first[0]) & (low == first[1])))
        yield rows[["message_id", "level", "high", "low", "block", "share"]].assign(part=part, parent_id=parent, state=state)[wanted]
        key, original = (high[-1], low[-1]), parent[-1] if state[-1] == FOUND else None
    if original is not None:
        yield pd.DataFrame({"part": [part], "message_id": [0], "level": [0], "high": [key[0]], "low": [key[1]], "block": [0], "share": [0.0], "parent_id": [original], "state": [LAST]})


def links(parsed: DataFrame) -> DataFrame:
    """``message_id, level, block, share, parent_id``: for each quoted passage the latest earlier message that has it.

    Quotes and originals are sorted together by hash and id over all tasks, so a text that very
    many messages share is split as well.  Where it goes on in the next partition, the last
    original of the partitions before is handed on.
    """
    keys = ["high", "low", "message_id", F.desc("level")]
    rows = parsed.select("message_id", F.explode("passages").alias("p")).select("message_id", "p.level", "p.high", "p.low", "p.block", "p.share")
    found = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInPandas(latest_originals, LINKS), "quoted-passages")
    edges = found.where(F.col("state") != FOUND).select("part", "high", "low", F.when(F.col("state") == LAST, F.col("parent_id")).alias("last")).groupBy("part", "high", "low").agg(F.max("last").alias("last"))
    before = Window.partitionBy("high", "low").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = edges.select("part", "high", "low", F.max("last").over(before).alias("earlier")).where("earlier is not null")
    still_open = found.where(F.col("state") == OPEN).join(F.broadcast(handed_on), ["part", "high", "low"]).select("message_id", "level", "block", "share", F.col("earlier").alias("parent_id"))
    return found.where(F.col("state") == FOUND).select("message_id", "level", "block", "share", "parent_id").unionByName(still_open)


def known_levels(found: DataFrame, least_known: float) -> DataFrame:
    """``message_id, level, parents``: the quote levels of which enough is known, from the links of their passages."""
    lines = F.sum(F.when(F.col("block") < 0, F.col("share")).otherwise(0.0))
    whole = F.max(F.when(F.col("block") >= 0, F.col("share")).otherwise(0.0))
    blocks = found.repartition("message_id").groupBy("message_id", "level", F.abs("block").alias("block")).agg(F.greatest(lines, whole).alias("known"), F.collect_set("parent_id").alias("parents"))
    levels = blocks.groupBy("message_id", "level").agg(F.sum("known").alias("known"), F.array_distinct(F.flatten(F.collect_list("parents"))).alias("parents"))
    return levels.where(F.col("known") >= least_known - 1e-9).drop("known")


def answered(parsed: DataFrame, least_known: float = 0.5) -> DataFrame:
    """``message_id, parent_id``: the earlier message that each one answers, if known."""
    outermost = known_levels(links(parsed), least_known).groupBy("message_id").agg(F.min(F.struct("level", "parents")).alias("m")).select("message_id", "m.*")
    quoted = stored(outermost, "quoted-messages")
    found = quoted.where(F.size("parents") == 1).select("message_id", F.col("parents")[0].alias("parent_id"))
    several = quoted.where(F.size("parents") > 1)
    if not several.isEmpty():
        each = parsed.select("message_id", F.explode("passages").alias("p")).select("message_id", "p.*")
        originals = each.where("level = 0").select(F.col("message_id").alias("parent_id"), "high", "low")
        shared = several.select("message_id", "level", F.explode("parents").alias("parent_id")).join(each, ["message_id", "level"]).join(originals, ["parent_id", "high", "low"])
        covered = [F.sum(F.when(F.col("kind") == kind, F.col("size")).otherwise(0)).alias(f"of_{kind}") for kind in (PASSAGE, ANSWER, WHOLE)]
        best = F.max(F.struct("of_0", "of_1", "of_2", "parent_id"))["parent_id"]
        found = found.unionByName(shared.groupBy("message_id", "parent_id").agg(*covered).groupBy("message_id").agg(best.alias("parent_id")))
    return parsed.select("message_id").join(found, "message_id", "left")


def roots(parents: DataFrame) -> DataFrame:
    """``message_id, parent_id, root, depth``; each pass doubles how far the messages that are not at a first one yet see upwards."""
    seen = stored(parents.select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("root"), F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNotNull().alias("moved")), "reply-links")
    done, waiting = seen.where("not moved"), seen.where("moved")
    while not waiting.isEmpty():
        above = done.unionByName(waiting).select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        seen = stored(waiting.join(above, "root").select("message_id", "parent_id", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved")), "reply-links")
        done, waiting = done.unionByName(seen.where("not moved")), seen.where("moved")
    return done.drop("moved")


def conversations(messages: DataFrame, id_column: str = "message_id", role: str = "role", text: str = "text", least_known: float = 0.5) -> DataFrame:
    parsed = stored(parse(messages, id_column, role, text), "parsed-messages")
    placed = rank_within_groups(roots(answered(parsed, least_known)), ["root"], [("depth", "asc"), ("message_id", "asc")], "position")
    turn = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("\n"))
    return placed.join(parsed.select("message_id", "role", "text"), "message_id").select(
        F.col("root").alias("conversation_id"), "position", "message_id", "parent_id", "depth", "role", "text", turn.alias("turn"))
