"""Chat transcripts for training, rebuilt from event logs.

A log has one row per event: ``conv_id``, ``message`` (the message's place in its
conversation), ``seq`` (order of events), ``kind``, ``role`` and ``text``.  ``message``,
``edit`` and ``regenerate`` events (re)start a message with their text, ``delta`` events
append to it.  :func:`fold_events` gives the final messages, :func:`render` the training
text of each conversation with the parts to learn, and :func:`read_back` undoes it.

A turn is written as ``<|role|>``, a line end, the text, ``<|end|>`` and a line end.
Inside roles and texts ``\\`` becomes ``\\b`` and ``|`` becomes ``\\p``, so no text can
imitate a marker and every text can be restored.

Everything runs as DataFrame operations.  Events are first gathered by message, so a very
long conversation meets in one row only as its finished text.

Defined cases: null texts and roles are empty; a message whose log starts with deltas begins
empty; equal ``seq`` values are ordered by the other columns; rows without ``conv_id``
form one conversation; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The role whose texts are learned.
LEARNED_ROLE = "assistant"
_END = "<|end|>\n"
_HEAD_END = "|>\n"


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role`` and final ``text`` of every message in the log."""
    event = F.struct("seq", "kind", "role", "text")
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    starts = F.filter("log", lambda x: ~x["kind"].eqNullSafe("delta"))
    logs = logs.withColumn("start", F.try_element_at(starts, F.lit(-1)))
    valid = F.filter("log", lambda x: F.col("start").isNull() | (x["seq"] > F.col("start")["seq"]))
    rest = F.array_join(F.transform(valid, lambda x: F.coalesce(x["text"], F.lit(""))), "")
    first_role = F.element_at("log", 1)["role"]
    return logs.select(
        "conv_id",
        "message",
        F.coalesce(F.col("start")["role"], first_role, F.lit("")).alias("role"),
        F.concat(F.coalesce(F.col("start")["text"], F.lit("")), rest).alias("text"),
    )


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` (``start``, ``length`` in characters)."""
    head = F.concat(F.lit("<|"), _escape(F.coalesce("role", F.lit(""))), F.lit(_HEAD_END))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), _escape(F.coalesce("text", F.lit(""))).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(_END)))
    earlier = Window.partitionBy("conv_id").orderBy("message", "turn").rowsBetween(Window.unboundedPreceding, -1)
    place = F.coalesce(F.sum(F.char_length("turn")).over(earlier), F.lit(0))
    turns = turns.select(
        "conv_id",
        F.struct(
            place.alias("at"),
            "turn",
            (place + F.char_length("head")).alias("start"),
            F.char_length("body").cast("bigint").alias("length"),
            (F.col("role") == LEARNED_ROLE).alias("learned"),
        ).alias("turn"),
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    learned = F.filter("turns", lambda x: x["learned"])
    return gathered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda x: x["turn"]), "").alias("formatted"),
        F.transform(learned, lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss_spans"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted``, its ``turns`` (``role``, ``text``) and ``loss_text``, all the text to learn."""
    parts = F.split("formatted", r"<\|end\|>\n")
    turn = lambda x: F.struct(
        _unescape(F.substring(F.substring_index(x, _HEAD_END, 1), 3, 2**31 - 1)).alias("role"),
        _unescape(F.substring(x, F.char_length(F.substring_index(x, _HEAD_END, 1)) + 4, F.char_length(x))).alias("text"),
    )
    part = lambda x: F.substring(F.col("formatted"), (x["start"] + 1).cast("int"), x["length"].cast("int"))
    return rendered.select(
        "conv_id",
        "formatted",
        F.transform(F.slice(parts, 1, F.size(parts) - 1), turn).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda x: _unescape(part(x))), "").alias("loss_text"),
    )
