"""Rendering conversations as marked-up training text that can be read back exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


def escaped(text: Column) -> Column:
    r"""Break up every ``<|``: it gets a backslash inside, as does what already looks so broken up."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    r"""Undo ``escaped``: take one backslash out of every ``<\|``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _role(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unrole(role: Column) -> Column:
    return unescaped(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation, by the grammar ``(START role \\n text END \\n)*``.

    A turn's role ends at the first line break after START and its text at the
    first END, so any text can be read in one way only.
    """
    parts = F.split(formatted, r"<\|im_start\|>")
    turns = F.slice(parts, F.lit(2), F.size(parts))
    return F.transform(
        turns,
        lambda turn: F.struct(
            _unrole(F.substring_index(turn, "\n", 1)).alias("role"),
            unescaped(F.substring_index(F.regexp_replace(turn, r"\A[^\n]*+\n", ""), END, 1)).alias("text"),
        ),
    )


def _segments(turns: Column, role, text, trained: str) -> Column:
    """Each turn as three pieces of text, of which only a trained role's text bears loss."""
    piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                piece(F.concat(F.lit(START), role(t["role"]), F.lit("\n")), F.lit(False)),
                piece(text(t["text"]), t["role"] == trained),
                piece(F.lit(END + "\n"), F.lit(False)),
            ),
        )
    )


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_conversations(conversations: DataFrame, trained: str = "assistant") -> DataFrame:
    """Render each conversation as text, with a mask of what a model is trained to say.

    Takes rows by turn: ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Null roles and texts count as empty. Turns are ordered
    by ``turn`` (null first), then role and text; repeated turns all stay. Rows
    without a conv_id make up one conversation.

    Returns a row per conversation: ``conv_id``, ``formatted``, ``segments``
    (pieces whose texts, joined, are ``formatted``; ``loss`` marks the trained
    role's texts) and ``turns``, read back from ``formatted``.

    A conversation is first rendered as it is and parsed again. If the turns
    read back differ from the source, for texts hold control strings, it is
    rendered with these escaped, which the parser undoes. A conversation becomes
    one row, as it is one training example, so it must fit into one.
    """
    turns = F.transform(F.array_sort(F.collect_list("row")), lambda r: F.struct(r["role"], r["text"])).cast(TURNS)
    plain = lambda text: text
    return (
        conversations.select(
            "conv_id",
            F.struct(
                F.coalesce("turn", F.lit(-(2**63))).alias("turn"),
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            ).alias("row"),
        )
        .groupBy("conv_id")
        .agg(turns.alias("source"))
        .withColumn("raw", _segments(F.col("source"), plain, plain, trained))
        .withColumn(
            "segments",
            F.when(parse(_joined(F.col("raw"))) == F.col("source"), F.col("raw")).otherwise(
                _segments(F.col("source"), _role, escaped, trained)
            ),
        )
        .withColumn("formatted", _joined(F.col("segments")))
        .select("conv_id", "formatted", "segments", parse(F.col("formatted")).alias("turns"))
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations: of the turns read back and of all text under the loss mask."""
    loss = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), ""
    )
    said = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return format_conversations(conversations).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
