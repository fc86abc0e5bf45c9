"""Exact duplicates by 128-bit content hash, with collisions told apart by the bytes.

Texts are equal when they are identical after each run of white space is replaced by one
space; a null text counts as an empty one. Copies are grouped by the hash *and* the text
itself, so two texts that merely share a hash stay apart. Groups are reduced before the
shuffle, so that even a text that makes up a third of all rows sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def content_hash(text: Column) -> Column:
    """128-bit MD5 of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    ``keep_id`` is the smallest id among equal texts. Rows that share both text and id are
    one document: they stay or go together. Among equal texts a null id never stays, unless
    all their ids are null; then ``keep_id`` is null and they all stay.
    """
    rows = documents.select("doc_id", normalised().alias("_text"))
    groups = (
        rows.groupBy(content_hash(F.col("_text")).alias("_hash"), "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keyed = rows.select("doc_id", content_hash(F.col("_text")).alias("_hash"),
                        F.sha2("_text", 256).alias("text_sha256"))
    return keyed.join(groups, ["_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each text, all columns unchanged: the one with the smallest id.

    A row without an id stays only if all rows of its text lack one. Where several rows have
    the smallest id, any one of them stays.
    """
    text = F.struct("text")
    others = [c for c in documents.columns if c != "text"]
    # The text travels once: as it was only where that differs from its normalised form.
    rows = documents.select(
        normalised().alias("_text"), F.struct(F.col("doc_id").isNull(), "doc_id").alias("_order"),
        F.struct(*others, F.when(~F.col("text").eqNullSafe(normalised()), text).alias("_other")).alias("_row"))
    kept = rows.groupBy(content_hash(F.col("_text")).alias("_hash"), "_text").agg(
        F.min_by("_row", "_order").alias("_row"))
    as_it_was = F.when(F.col("_row._other").isNull(), F.col("_text")).otherwise(F.col("_row._other.text"))
    return kept.select(*[as_it_was.alias(c) if c == "text" else F.col("_row")[c].alias(c)
                         for c in documents.columns])
