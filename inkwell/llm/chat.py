"""Conversations rebuilt from event logs and rendered as training text with a loss mask.

Everything is a DataFrame expression; each log is grouped by message, then by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>\n"
# Strings that a tokenizer or this template may read as control marks, with backslashes inside.
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|\|)"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|\|)"


def escaped(text: Column) -> Column:
    """Put one backslash into every control string of ``text``."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of event logs with columns conv_id, seq, message, kind, role, text.

    Kinds: ``message`` opens a message with its text, ``delta`` appends to it, ``edit`` and
    ``regenerate`` replace all of its text so far; later deltas go on from there. Events of one
    message are taken by ``seq``, equal ones by role and text. Two ``message`` events with one
    number are two messages, so repeated rows stay. Null text is empty, a null role is taken
    from the message's other events, else empty. Returns conv_id, message, part, role, text.
    """
    order = W.partitionBy("conv_id", "message").orderBy("seq", "role", "text")
    count = lambda *kinds: F.sum(F.col("kind").isin(*kinds).cast("long")).over(order.rowsBetween(W.unboundedPreceding, 0))
    events = events.select("conv_id", "message", "seq", "role", F.coalesce("text", F.lit("")).alias("text"), "kind")
    numbered = events.select("*", count("message").alias("part"), count("message", "edit", "regenerate").alias("version"), F.row_number().over(order).alias("at"))
    parts = F.collect_list(F.struct("at", "version", "text"))
    folded = numbered.groupBy("conv_id", "message", "part").agg(parts.alias("parts"), F.max("version").alias("last"), F.max_by("role", F.when(F.col("role").isNotNull(), F.col("at"))).alias("role"))
    kept = F.filter(F.array_sort("parts"), lambda x: x["version"] == F.col("last"))
    return folded.select("conv_id", "message", "part", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(kept, lambda x: x["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``segments`` (text, loss) and ``formatted``, which joins their texts.

    A message is ``<s>role``, a line feed, its text and ``</s>`` with a line feed. Control
    strings inside texts get a backslash, which ``read_back`` removes. Only segments with
    ``loss`` are learned: the texts of assistants, without any marks.
    """
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "part", "role", "text"))).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
                piece(escaped(t["text"]), t["role"] == "assistant"),
                piece(F.lit(CLOSE), F.lit(False)),
            ),
        )
    )
    return turns.select("conv_id", segments.alias("segments")).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    pieces = F.filter(F.split(formatted, CLOSE, -1), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.url_decode(F.substring_index(F.substring(p, len(OPEN) + 1, 2**31 - 1), "\n", 1)).alias("role"),
            unescaped(F.regexp_replace(p, r"\A[^\n]*\n", "")).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Render ``conversations`` (conv_id, turn, role, text) and describe what the output holds."""
    events = conversations.select("conv_id", F.col("turn").alias("message"), F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    out = render(fold_events(events)).withColumn("turns", read_back(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), told.alias("told"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id",
        "n_turns",
        F.sha2(F.col("told").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
