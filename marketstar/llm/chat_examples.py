"""Format conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is to be learnt from. A turn reads
``### role: text</turn>`` and a line break. Inside texts a backslash parts the
characters of both marks, so none of them can be forged, and removing it gives
the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
REPLY_ROLE = "assistant"


def escape_marks(text: Column, marks: str = "#(?=##)|<(?=/turn>)") -> Column:
    """Double every backslash and put one behind the first character of each mark."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), marks, r"$0\\")


def restore_marks(text: Column) -> Column:
    """Undo ``escape_marks``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per assistant turn, as (id, example, text, loss_start, loss_end).

    ``text`` holds all turns up to the reply. Its characters from ``loss_start``
    up to ``loss_end``, counted from 0, are the escaped reply, the only part to
    learn from. Turns after the last reply, or a conversation without any, make
    one more example with nothing to learn from, so no turn is lost.

    Turns are ordered by number, null first, and rows with the same number by
    role and text; repeated rows all count. A null role or text is empty. Rows
    without a conversation id belong to no conversation and are left out. The
    turns of a conversation meet in one row, so memory grows with its length,
    and an example is as long as its context.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), empty(role_column).alias("role"), empty(text_column).alias("text"))
    turns = F.transform(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))),
        lambda t: F.struct(
            F.concat(F.lit(START), escape_marks(t["role"], "#(?=##)|<(?=/turn>)|:(?= )"), F.lit(": ")).alias("head"),
            escape_marks(t["text"]).alias("body"), (t["role"] == REPLY_ROLE).alias("reply")))
    turns = rows.groupBy("id").agg(turns.alias("turns"))
    last = turns.select("id", "turns", F.posexplode("turns").alias("place", "turn")).where(
        F.col("turn.reply") | (F.col("place") == F.size("turns") - 1))
    before = F.array_join(F.transform(
        F.slice("turns", 1, F.col("place")), lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    texts = last.select("id", "place", "turn", F.concat(before, "turn.head").alias("before"))
    start = F.length("before").cast("long")
    return texts.select(
        F.col("id").alias(id_column), F.col("place").alias("example"),
        F.concat("before", "turn.body", F.lit(END + "\n")).alias("text"), start.alias("loss_start"),
        (start + F.when(F.col("turn.reply"), F.length("turn.body")).otherwise(0)).alias("loss_end"))


def read_examples(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Conversations read back from their examples, as (id, turns, replies, formatted_chars).

    ``turns`` are (role, text) in order, ``replies`` the texts to learn from, and
    ``formatted_chars`` the length of all examples together.
    """
    loss = F.substring("text", F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int"))
    trained = F.when(F.col("loss_end") > F.col("loss_start"), F.struct("example", restore_marks(loss).alias("reply")))
    whole = examples.groupBy(id_column).agg(
        F.max_by("text", "example").alias("text"), F.sort_array(F.collect_list(trained)).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    pieces = F.filter(F.split("text", END + "\n"), lambda piece: piece != "")
    parted = F.transform(pieces, lambda piece: F.struct(
        restore_marks(F.substr(F.substring_index(piece, ": ", 1), F.lit(len(START) + 1))).alias("role"),
        restore_marks(F.substr(piece, F.instr(piece, ": ") + 2)).alias("text")))
    return whole.select(id_column, parted.alias("turns"), F.col("replies.reply").alias("replies"), "formatted_chars")
