"""Conversations as single training strings, and back, in Spark expressions only.

A message starts with ``<|start:role|>`` and closes with ``<|end|>``. Neighbouring turns of
one role become one message, with ``<|join|>`` between their texts. In texts and roles an
``&`` is put into each ``<|``, and in roles into each ``|>`` too; where some ``&`` stand
there already, it is one more. So every text comes back exactly, and most stay untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, JOIN, END = "<|start:", "|>", "<|join|>", "<|end|>"
TRAINED_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(&*)\|", "<&$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<&(&*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``formatted`` is the whole string; ``segments`` are its pieces in order, each with
    ``trained``, which marks the texts of the assistant as those a loss counts. Turns are
    ordered by turn, role and text, nulls first; repeated rows are kept. A null role or text
    is empty, and null conversation ids form one conversation.
    """
    role = _escaped(F.coalesce(F.col("role").cast("string"), F.lit("")))
    said = F.struct(
        "turn",
        F.regexp_replace(role, r"\|(&*)>", "|&$1>").alias("role"),
        _escaped(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"),
    )
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    first = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"]),
    )
    starts = collected.withColumn("starts", first)

    def message(start: Column, k: Column) -> Column:
        after = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        return F.struct(
            F.get("turns", start)["role"].alias("role"),
            F.transform(F.slice("turns", start + 1, after - start), lambda t: t["text"]).alias("texts"),
        )

    merged = starts.select("conv_id", F.transform("starts", message).alias("messages"))

    def piece(text: Column | str, trained: Column | bool) -> Column:
        text = F.lit(text) if isinstance(text, str) else text
        return F.struct(text.alias("text"), (F.lit(trained) if isinstance(trained, bool) else trained).alias("trained"))

    def pieces(m: Column) -> Column:
        texts = F.transform(
            m["texts"],
            lambda text, i: F.array(
                piece(F.when(i == 0, F.concat(F.lit(START), m["role"], F.lit(ROLE_END))).otherwise(JOIN), False),
                piece(text, m["role"] == TRAINED_ROLE),
            ),
        )
        return F.concat(F.flatten(texts), F.array(piece(END, False)))

    segments = merged.select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return segments.select("conv_id", joined.alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""

    def turns(message: Column) -> Column:
        role = F.substring_index(message, ROLE_END, 1)
        body = F.replace(F.substr(message, F.length(role) + len(ROLE_END) + 1), F.lit(END), F.lit(""))
        plain = unescaped(F.regexp_replace(role, r"\|&(&*)>", "|$1>"))
        return F.transform(
            F.split(body, r"\Q" + JOIN + r"\E"),
            lambda text: F.struct(plain.alias("role"), unescaped(text).alias("text")),
        )

    messages = F.split(formatted, r"\Q" + START + r"\E")
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what a reader of ``format_conversations`` gets back.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256``
    the trained texts, one after another.
    """
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"])), ""
        ).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
