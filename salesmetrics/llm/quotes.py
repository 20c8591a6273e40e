"""Conversations from mail-style messages, linked by the passages that replies quote."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.tables import stored
from salesmetrics.operators.running import with_earlier

QUOTE = re.compile(r"\s*((?:>\s?)+)")
INTRODUCTION = re.compile(r"wrote:\s*$")
PARSED = "message_id long, text string, passages array<struct<level: int, hash: long, with_next: long, chars: int>>"
# Message ids per window in which earlier writers are looked up.
NEARBY = 1 << 14


def conversations(messages: DataFrame) -> DataFrame:
    """Links each reply to the message that it quotes, and drops the quotes.

    ``messages`` needs ``message_id`` (long, rising with time) and ``text``; other columns are
    ignored. Lines that begin with ``>`` are quotes, as deep as they have such marks. Passages are
    compared without regard to case and white space. A reply's parent wrote its least deeply
    quoted passage that an earlier message wrote, preferably one that the same passage or deeper
    quote follows in both, then the longest. Of several such messages it is the latest, so that
    conversations which open with the same words stay apart.

    Returns ``conversation_id`` (its first message), ``message_id``, ``parent_id`` (null if
    none) and ``text`` without quotes and the line that introduces them, ordered by
    conversation and message, so replies follow what they answer. A message without known
    quotes starts a conversation. Null texts count as empty, rows with a null or repeated
    message_id are kept each, and an empty table gives no rows.
    """
    parsed = messages.select("message_id", "text").mapInArrow(_parsed, PARSED)
    parents = stored(_parents(parsed.where("message_id is not null").select("message_id", F.inline("passages"))))
    linked = parsed.drop("passages").join(with_first_message(parents), "message_id", "left")
    threads = linked.select(F.coalesce("first_id", "message_id").alias("conversation_id"), "message_id", "parent_id", "text")
    return threads.orderBy("conversation_id", "message_id")


def _parents(passages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of the messages that quote an earlier one."""
    keys = F.array(F.struct(F.lit(0).alias("alone"), F.col("with_next").alias("key")), F.struct(F.lit(1).alias("alone"), F.col("hash").alias("key")))
    rows = stored(passages.select("message_id", "level", "chars", F.inline(keys), F.when(F.col("level") == 0, F.col("message_id")).alias("writer")))
    # Quotes come before what their own message writes, so no message answers itself.
    order = [F.col("message_id"), F.desc("level")]
    found = with_earlier(rows.withColumn("nearby", F.floor(F.col("message_id") / NEARBY)), ["key"], "nearby", order, written=("max", "writer"))
    best = F.min(F.struct("level", "alone", -F.col("chars"), -F.col("written"), F.col("written").alias("parent_id")))
    return found.where("level > 0 and written is not null").groupBy("message_id").agg(best.alias("best")).select("message_id", "best.parent_id")


def with_first_message(parents: DataFrame) -> DataFrame:
    """Adds ``first_id``, where the chain of parents of each ``message_id`` begins.

    Chains of nearby messages shrink in one pass in order of their ids. Then every round
    doubles the distance that a message sees, so a thousand links left take ten rounds.
    Parents have smaller ids than their replies, so chains end.
    """
    ordered = parents.select(F.col("message_id").cast("long"), F.col("parent_id").cast("long")).sort("message_id")
    seen, moving = stored(ordered.mapInArrow(_shortened, "message_id long, parent_id long, first_id long")), True
    while moving:
        earlier = seen.select(F.col("message_id").alias("first_id"), F.col("first_id").alias("earlier_id"))
        joined = stored(seen.join(earlier, "first_id", "left"))
        moving = not joined.where("earlier_id is not null").isEmpty()
        seen = joined.select("message_id", "parent_id", F.coalesce("earlier_id", "first_id").alias("first_id"))
    return seen


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the earliest message that each one's parents lead to within the batch."""
    for batch in batches:
        first: dict[int, int] = {}
        for message, parent in zip(batch["message_id"].to_pylist(), batch["parent_id"].to_pylist()):
            first[message] = first.get(parent, parent)
        yield batch.append_column("first_id", pa.array(first.values(), pa.int64()))


def parse(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The text without quotes, and all passages with their quote level, 0 for the writer's own.

    A passage ends at a blank line or where the level changes.
    """
    own, passages, last = [], [], None
    for line in text.split("\n"):
        mark = QUOTE.match(line)
        level = mark[1].count(">") if mark else 0
        words = " ".join(line[mark.end() if mark else 0 :].split())
        if level and not last and own and INTRODUCTION.search(own[-1]):
            own.pop()
            if passages:
                passages[-1][1].pop()
        if not level:
            own.append(line)
        if words and last == level:
            passages[-1][1].append(words)
        elif words:
            passages.append((level, [words]))
        last = level if words else None
    return "\n".join(own).strip("\n"), [(level, " ".join(lines).lower()) for level, lines in passages if lines]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"level": pa.int32(), "hash": pa.int64(), "with_next": pa.int64(), "chars": pa.int32()}))
    for batch in batches:
        texts, found = [], []
        for text in batch["text"].to_pylist():
            own, passages = parse(text or "")
            texts.append(own)
            after = [f"\n{below - n}\n{y}" for (n, _), (below, y) in zip(passages, passages[1:])] + [""]
            number = lambda x: xxhash.xxh64_intdigest(x) - (1 << 63)
            found.append([{"level": n, "hash": number(x), "with_next": number(f"\n{x}{y}"), "chars": len(x)} for (n, x), y in zip(passages, after)])
        yield pa.record_batch({"message_id": batch["message_id"].cast(pa.int64()), "text": pa.array(texts, pa.string()), "passages": pa.array(found, kind)})
