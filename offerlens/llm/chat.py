r"""Dialogues of several speakers as training texts, once from each speaker's view.

For every speaker of a dialogue the whole of it is rendered with that speaker as
the assistant and all others as named users. A model is trained on the
assistant's messages only: ``trained`` holds their spans of characters, each with
its end mark. System messages stay as they are and are no speaker's.

A dialogue is one text for each speaker, whatever its length, and is put together by one
task. ``part_turns`` cuts very long ones into parts of so many turn numbers, which spread
over tasks; a later part then lacks the earlier turns. Everything is DataFrame functions.

Speakers have different names in the text: a space is written as ``_``, and an underscore,
a backslash or any other white space as an escape such as ``\_`` or ``\t``.

Nulls: a turn without text is an empty message, one without a role is the
speaker "unknown". A turn without ``conv_id`` is a dialogue of its own. Turns without a
number come first, in the order of speaker and text. Repeated turns are all rendered. A
dialogue of system messages only has no speaker and gives no text. Marks of the chat
format inside a text are broken up by a space, so that no text can pose as a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"

# Characters of names, and how they are written.
_WRITTEN = {"\\": "\\\\", "_": "\\_", " ": "_", "\t": "\\t", "\n": "\\n", "\v": "\\v", "\f": "\\f", "\r": "\\r"}

_BEGIN, _END = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def _name(speaker: Column) -> Column:
    for found, written in _WRITTEN.items():
        speaker = F.replace(speaker, F.lit(found), F.lit(written))
    return speaker


def _header(speaker: Column, view: Column) -> Column:
    """The line that opens a message, as the viewing speaker sees it."""
    role = F.when(speaker == SYSTEM, SYSTEM).when(speaker == view, "assistant").otherwise(F.concat(F.lit("user name="), _name(speaker)))
    return F.concat(F.lit(_BEGIN), role, F.lit("\n"))


def perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text`` and ``trained`` (spans with ``start`` and ``end``)."""
    speaker, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    unnamed = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", speaker, text)).otherwise(0)
    part = F.floor(F.col("turn") / part_turns) if part_turns else F.lit(0)
    said = turns.select(
        "conv_id",
        unnamed.alias("unnamed"),
        F.coalesce(part.cast("long"), F.lit(-1)).alias("part"),
        F.struct("turn", speaker.alias("speaker"), _plain(text).alias("text")).alias("message"),
    )
    key = F.struct("conv_id", "unnamed").alias("dialogue")
    speakers = said.where(F.col("message.speaker") != SYSTEM).groupBy(key).agg(F.collect_set("message.speaker").alias("speakers"))
    parts = said.groupBy(key, "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    views = parts.join(speakers.withColumnRenamed("dialogue", "of"), F.col("dialogue").eqNullSafe(F.col("of")))

    bodies = F.transform("messages", lambda m: F.struct(_header(m["speaker"], F.col("view")).alias("header"), F.concat(m["text"], F.lit(_END)).alias("body"), (m["speaker"] == F.col("view")).alias("own")))
    rendered = views.withColumn("view", F.explode("speakers")).withColumn("messages", bodies)
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, message: Column) -> Column:
        start = state["length"] + F.length(message["header"])
        end = start + F.length(message["body"])
        spans = F.when(message["own"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    return rendered.select(
        "dialogue.conv_id",
        "part",
        F.col("view").alias("speaker"),
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["header"], m["body"])), "").alias("text"),
        F.aggregate("messages", F.struct(F.lit(0).alias("length"), none.alias("spans")), add, lambda state: state["spans"]).alias("trained"),
    )
