"""Removal of passages repeated across a corpus, by windows of lines and of words.

Every three consecutive lines form a window. A window found before, in a document with a
smaller id or further up in the same one, marks its lines; marked lines are removed. A text
of fewer lines is one window as a whole, if it is long enough not to be a common phrase.

Passages that do not follow lines are found by windows of 32 words. Of every 19 consecutive
ones the one with the smallest hash is compared (winnowing), so two places that share 50 words
always share a compared window, wherever the passage begins. Compared windows of a longer
passage overlap, so that all of it is cut but for at most 18 words at either end.

Every removed line or word keeps an earlier copy somewhere, since marks always point to an
earlier place.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
SHORT_TEXT_WORDS = 20

#: Repeats of at least this many words are always found; a power of two of them is compared.
PASSAGE_WORDS = 50
COMPARED_WORDS = 32

WORD = re.compile(r"[ \t\n\r\x0b\x0c]*[^ \t\n\r\x0b\x0c]+")


def compared_passages(text: str | None) -> tuple[np.ndarray, bytes]:
    """First word of each compared window of words, and their 16-byte hashes in a row."""
    words = (text or "").encode("utf-8", "replace").split()
    if len(words) < PASSAGE_WORDS:
        return np.empty(0, "int32"), b""
    mixed = np.fromiter(map(crc32, words), "uint64", len(words))
    size = 1
    while size < COMPARED_WORDS:
        mixed = mixed[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + mixed[size:]
        mixed ^= mixed >> np.uint64(29)
        size *= 2
    spans = np.lib.stride_tricks.sliding_window_view(mixed, PASSAGE_WORDS - COMPARED_WORDS + 1)
    at = np.unique(spans.argmin(axis=1) + np.arange(len(spans))).astype("int32")
    return at, b"".join(
        xxhash.xxh3_128_digest(b" ".join(words[i:i + COMPARED_WORDS])) for i in at.tolist())


def cut_text(text: str, lines: list[int], passages: list[int], window: int) -> tuple[str, list[int]]:
    """The text without the marked windows, and the positions of lines that are gone.

    ``lines`` and ``passages`` are where windows of lines and of words begin.
    """
    rows = text.split("\n")
    filled = [i for i, row in enumerate(rows) if row.strip(" \t\r")]
    gone = {i for first in lines for i in filled[first:first + window]}
    marked = {i for first in passages for i in range(first, first + COMPARED_WORDS)}
    at, kept = 0, []
    for i, row in enumerate(rows):
        words = WORD.findall(row)
        stay = [word for n, word in enumerate(words, at) if n not in marked]
        if words and not stay:
            gone.add(i)
        elif len(stay) < len(words):
            row = "".join(stay) if at not in marked else "".join(stay).lstrip()
        at += len(words)
        if i not in gone:
            kept.append(row)
    return "\n".join(kept), sorted(gone)


def repeated_places(documents: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``doc_id``, ``lines`` and ``passages``: where windows begin that stand earlier too.

    ``lines`` counts filled lines and ``passages`` words, both from 0.
    """
    @F.pandas_udf("at array<int>, hashes binary")
    def compared(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compared_passages(t) for t in texts], columns=["at", "hashes"])

    filled = F.expr("filter(transform(split(text, '\\n'), x -> btrim(x, ' \\t\\r')), x -> x != '')")
    # 128 bits per window: at a million million windows 64 would already collide.
    windows = F.expr(f"""
        if(size(filled) >= {window}
              or size(filled) > 0 and regexp_count(text, '[^ \\t\\r\\n]+') >= {SHORT_TEXT_WORDS},
           transform(sequence(0, greatest(size(filled) - {window}, 0)), i -> struct(
               i as at,
               unhex(md5(concat_ws('\\n', slice(filled, i + 1, {window})))) as hash)),
           array())""")
    passages = F.expr("""
        transform(compared.at, (word, i) -> struct(
            -1 - word as at, substring(compared.hashes, 16 * i + 1, 16) as hash))""")
    # Words are counted as -1, -2, ... here. Both uses below read the same three columns, so
    # that the windows are computed and shuffled once.
    placed = (
        documents.where("doc_id is not null and text is not null")
        .select("doc_id", "text", filled.alias("filled"), compared("text").alias("compared"))
        .select("doc_id", F.explode(F.concat(windows, passages)).alias("w"))
        .select("doc_id", "w.*").repartition("hash"))
    first = (
        placed.groupBy("hash")
        .agg(F.min(F.struct("doc_id", F.abs("at"))).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("hash", "first"))
    later = placed.join(first, "hash").where(F.struct("doc_id", F.abs("at")) > F.col("first"))
    return later.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("at") >= 0, F.col("at"))).alias("lines"),
        F.collect_set(F.when(F.col("at") < 0, -1 - F.col("at"))).alias("passages"))


def drop_repeated_lines(documents: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """All documents, with repeated passages cut from ``text``.

    Adds ``n_lines`` (filled lines before) and ``removed_lines`` (positions in the original
    text, from 0, of the lines removed as a whole; others may have lost some of their words).
    White space around a line or between words does not tell passages apart; empty lines are
    neither compared nor removed. Null texts and rows without an id stay as they are. Rows
    that repeat an id are compared as if they were one document's copies.
    """
    @F.pandas_udf("text string, gone array<int>")
    def cut(texts: pd.Series, lines: pd.Series, passages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [(None, None) if text is None or at is None else cut_text(text, list(at), list(words), window)
             for text, at, words in zip(texts, lines, passages)], columns=["text", "gone"])

    places = repeated_places(documents, window).withColumnsRenamed(
        {"lines": "_lines", "passages": "_passages"})
    marked = F.when(F.col("_lines").isNotNull(), F.col("text"))  # only these travel to Python
    return (
        documents.join(places, "doc_id", "left")
        .withColumn("_cut", cut(marked, "_lines", "_passages"))
        .withColumn("_filled", F.expr(
            "size(filter(split(text, '\\n'), x -> btrim(x, ' \\t\\r') != ''))"))
        .withColumn("text", F.coalesce("_cut.text", "text"))
        .select(*[c for c in documents.columns if c not in ("n_lines", "removed_lines")],
                F.when(F.col("_filled") > 0, F.col("_filled")).otherwise(0).alias("n_lines"),
                F.coalesce("_cut.gone", F.expr("cast(array() as array<int>)")).alias("removed_lines")))
