"""Chat formatting that can be read back exactly.

A turn is written as a start mark, the role, a separator, the text and an end mark. Every
turn is formatted plainly first, parsed back and compared with its source; if anything
differs, because the text holds a control string, say, its control strings are escaped.
The escape puts one backslash more after the first character of each control string, and
parsing takes one away, so that escaped texts are always recovered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character ("<" or "[") of a control string, here and in common
#: chat formats whose tokenizers would read it as a control token.
TAILS = r"(?:\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\]|\|endoftext\|>)"

CONTROL = rf"[<\[]{TAILS}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{TAILS})", "$1$2")


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """Array of (role, text) from a formatted conversation.

    Control strings inside a role or text would be read as tokens, not as text, and are
    therefore not part of what is recovered.
    """
    def plain(part: Column) -> Column:
        return unescape(F.regexp_replace(part, CONTROL, ""))

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|im_sep\|>", 2)
        return F.struct(plain(halves[0]).alias("role"),
                        plain(F.coalesce(F.get(halves, 1), F.lit(""))).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>")
    return F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by number,
    equal numbers by role and text, and repeated rows stay. A null role or text is empty.
    ``loss_spans`` lists start and length, in characters of ``formatted``, of the texts of
    role ``learn_from``: the places where a model learns. Turns of a null ``conv_id`` form one
    conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(F.col("role"), F.col("text")))
    written = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("piece", format_turn(F.col("role"), F.col("text")))
        .withColumn("escaped", ~parse_turns(F.col("piece")).eqNullSafe(source))
        .withColumn("piece", F.when(F.col("escaped"), format_turn(escape(F.col("role")), escape(F.col("text"))))
                    .otherwise(F.col("piece")))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    body = F.length("piece") - F.instr("piece", SEPARATOR) - len(SEPARATOR) + 1 - len(END)
    placed = (
        written.withColumn("nth", F.row_number().over(order))
        .withColumn("until", F.sum(F.length("piece")).over(
            order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("span", F.when(F.col("role") == learn_from, F.struct(
            (F.col("until") - len(END) - body).alias("start"), body.cast("long").alias("length")))))
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("nth", "piece", "span"))).alias("all"))
        .select("conv_id", F.array_join("all.piece", "").alias("formatted"),
                F.filter("all.span", lambda s: s.isNotNull()).alias("loss_spans")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of what can be read back from formatted conversations."""
    turns = parse_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("turns", turns)
        .withColumn("learnt", loss_text(F.col("formatted"), F.col("loss_spans")))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(said, 256).alias("turns_sha256"),
                F.length("learnt").cast("long").alias("loss_chars"),
                F.sha2("learnt", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars")))
