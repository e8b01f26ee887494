"""Turn chats into training examples: one per assistant reply, with all turns before it as context.

Each example is one formatted text and one span of it, the loss mask: only the
characters in the span are trained.  The span holds the reply's text and nothing
else, so every reply of a chat is trained exactly once.  Turns after the last
reply can't be context of any reply; they form a last example with an empty
mask, so that the examples hold the whole chat.

A text can contain the template's own marks or those of other common templates.
A backslash inside such a string makes it plain text, and reading removes it
again, so that formatting loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# What follows the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL = r"(?=\||/?s>|/?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    """Put one backslash after the first character of each control string, before any that stand there already."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per reply of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and one for turns after the last reply.

    Columns: ``conv_id``, ``example`` (counts from 1), ``text``, and the mask's ``loss_start`` and ``loss_end`` in code
    points from 0, the end exclusive.  A chat is ordered by ``turn``, equal turn numbers by role and text.  Null roles and
    texts count as empty.  Rows without ``conv_id`` form one chat.  Extra columns are ignored.
    """
    chat = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = chat.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("said", escaped(F.col("text")))
    piece = F.concat(F.lit(BEGIN), escaped(F.col("role")), F.lit("\n"), F.col("said"), F.lit(END))
    reply = F.col("role") == TRAINED_ROLE
    told = marked.select(
        "conv_id",
        reply.alias("reply"),
        F.length("said").alias("said_chars"),
        F.collect_list(piece).over(so_far).alias("pieces"),
        F.sum(F.length(piece)).over(so_far).alias("chars"),
        F.sum(reply.cast("int")).over(so_far).alias("replies"),
        F.lead(F.lit(True)).over(chat).isNull().alias("last"),
    )
    end = F.col("chars") - len(END)
    return told.where("reply or last").select(
        "conv_id",
        (F.col("replies") + (~F.col("reply")).cast("int")).alias("example"),
        F.array_join("pieces", "").alias("text"),
        F.when(F.col("reply"), end - F.col("said_chars")).otherwise(F.col("chars")).alias("loss_start"),
        F.when(F.col("reply"), end).otherwise(F.col("chars")).alias("loss_end"),
    )


def trained_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """The reply under an example's mask as it was before formatting."""
    return unescaped(F.substring(text, loss_start + 1, loss_end - loss_start))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, in order, as an array of structs of ``role`` and ``text``."""
    pieces = F.split(text, r"<\|im_start\|>")
    return F.transform(
        F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda piece: F.struct(
            unescaped(F.substring_index(piece, "\n", 1)).alias("role"),
            unescaped(F.regexp_extract(piece, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def chat_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each chat hold, read back from their texts and masks.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text and newline of each turn), ``loss_chars``,
    ``loss_sha256`` (all trained text in order), ``formatted_chars`` and ``n_examples``.
    """
    trained = trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    chats = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    said = F.transform(read_turns(F.col("whole")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("trained.text", "")
    return chats.select(
        "conv_id",
        F.size(said).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
        "n_examples",
    )
