r"""Write conversations as training text, and read them back.

A conversation becomes one string.  Neighbouring turns of one role share a
header, and their texts stay apart:

    <|turn|>user<|text|>first question<|next|>second question<|end|><|turn|>assistant<|text|>answer<|end|>

Texts and roles may hold such marks themselves.  One backslash is put into
every ``<|`` of theirs, and one more into ``<\|`` and so on, so that no mark
can be forged and every text comes back unchanged.  Everything runs in Spark's
own expressions, in time proportional to the number of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, rf"\Q{mark}\E")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted, segments.

    Rows are ordered by turn (NULL first), then role and text; repeated rows
    are turns of their own.  A NULL role or text counts as empty, a NULL
    conv_id is a conversation.  ``segments`` (text, loss) add up to
    ``formatted``; ``loss`` is true for the texts of ``trained_role``, which a
    model learns to write, and false for marks and all other texts.  Other
    columns are ignored.
    """
    said = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", said("role"), said("text")))).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    firsts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    chats = chats.select("conv_id", "turns", firsts.alias("firsts"))
    until = lambda k: F.coalesce(F.get("firsts", k + 1), F.size("turns"))
    merged = F.transform(
        "firsts",
        lambda i, k: F.struct(role(i).alias("role"), F.slice("turns", i + 1, until(k) - i)["text"].alias("texts")),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    mark = lambda *parts: F.array(segment(F.concat(*parts), F.lit(False)))

    def written(m: Column) -> Column:
        texts = F.transform(
            m["texts"],
            lambda t, k: F.concat(
                F.when(k == 0, mark(F.lit(TURN), escaped(m["role"]), F.lit(TEXT))).otherwise(mark(F.lit(NEXT))),
                F.array(segment(escaped(t), m["role"] == trained_role)),
            ),
        )
        return F.concat(F.flatten(texts), mark(F.lit(END)))

    chats = chats.select("conv_id", merged.alias("merged"))
    chats = chats.select("conv_id", F.flatten(F.transform("merged", written)).alias("segments"))
    return chats.select("conv_id", _joined(F.col("segments")["text"]).alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was written from, in order."""

    def turns(block: Column) -> Column:
        head = _split(block, TEXT)
        role = unescaped(F.replace(head[0], F.lit(TURN), F.lit("")))
        return F.transform(_split(head[1], NEXT), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.filter(_split(formatted, END), lambda b: b != ""), turns))


def fingerprints(chats: DataFrame) -> DataFrame:
    """What can be read back from each of the formatted ``chats``, in short.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, a line
    end after both), loss_chars and loss_sha256 (of all text a model learns to
    write) and formatted_chars.
    """
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), _joined(learned).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(_joined(lines), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
