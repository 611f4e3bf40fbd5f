"""Chat conversations as training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only that reply is trainable. Turns are written as
``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Control strings
inside texts are escaped, and :func:`read_examples` restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _escape(text: Column) -> Column:
    """Keep ``<|`` out of a text: ``&`` becomes ``&amp;`` and then ``<|`` becomes ``&lt;|``."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def _escape_role(role: Column) -> Column:
    return F.replace(_escape(role), F.lit("\n"), F.lit("&#10;"))


def _unescape_role(role: Column) -> Column:
    return _unescape(F.replace(role, F.lit("&#10;"), F.lit("\n")))


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), _escape_role(role), F.lit("\n"))


def format_examples(conversations: DataFrame) -> DataFrame:
    """Examples ``conv_id, example, text, loss_start, loss_length``.

    ``conversations`` has ``conv_id, turn, role, text``, a row per turn; other
    columns are ignored. ``example`` is the position of the example's last turn.
    The trainable part is ``loss_length`` characters from ``loss_start``
    (counted from 0) and holds the reply's text alone. Turns after the last
    reply are kept in an example without a trainable part.

    A null role or text counts as empty, null turn numbers come first, and turns
    with equal numbers are ordered by role and text. A conversation is put
    together in one row, as each example holds all its earlier turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"), _head(t["role"]).alias("head"), _escape(t["text"]).alias("text")
            ),
        ).alias("turns"),
    )
    whole = whole.withColumn("written", F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))))
    examples = whole.select("conv_id", "turns", "written", F.posexplode("turns").alias("example", "last"))
    examples = examples.where(F.col("last.reply") | (F.col("example") == F.size("turns") - 1))
    context = F.array_join(F.slice("written", F.lit(1), F.col("example")), "")
    return examples.select(
        "conv_id",
        "example",
        F.array_join(F.slice("written", F.lit(1), F.col("example") + 1), "").alias("text"),
        (F.length(context) + F.length("last.head")).alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.text")).otherwise(0).alias("loss_length"),
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Read examples back: ``conv_id, example, turns`` (array of role and text),
    ``reply`` (the trainable text) and ``size`` (characters of the example)."""
    written = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda t: t != "")
    turns = F.transform(
        written,
        lambda t: F.struct(
            _unescape_role(F.substring_index(F.replace(t, F.lit(START), F.lit("")), "\n", 1)).alias("role"),
            _unescape(F.regexp_replace(t, r"^[^\n]*\n", "")).alias("text"),
        ),
    )
    reply = _unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    return examples.select("conv_id", "example", turns.alias("turns"), reply.alias("reply"), F.length("text").alias("size"))
