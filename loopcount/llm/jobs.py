"""Ready-made jobs over a folder of stored tables: each operator on its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopcount.llm import (chat, exact_dedup, html_text, language_model, licences, line_dedup, mixing, packing,
                           quality_model, quality_rules, simhash)
from loopcount.sources.tables import read_table


def _part_of(parts: int):
    """Remainder of a document's id, by which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in a mix of sources with tempered weights."""
    return mixing.mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled ones outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_part_of(5) != 0)
    trees = quality_model.learn_quality(documents, labels)
    return quality_model.score_quality(documents, trees).select(
        "doc_id", (_part_of(5) == 0).alias("held_out"), "score",
        (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document.

    The four plain names are counted and labelled apart; ``score`` is the covered share of
    the best-covered notice, 1 where a licence is named in full.
    """
    plain = ["gpl", "apache", "cc-by", "mit"]
    found = licences.scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("names", lambda n: n["label"].isin(plain))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("names.label", "spans.label")).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(
            F.least(F.lit(1.0), F.coalesce(F.array_max("spans.covered"), F.lit(0.0)))).alias("score"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digest of what can be read back from the formatted conversations."""
    return chat.digest_conversations(chat.format_conversations(turns))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from those outside the held-out tenth."""
    held_out = _part_of(10) == 0
    return language_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    cutoffs = quality_rules.calibrate(documents, read_table(spark, data_dir, "labels"))
    return quality_rules.judge(documents, cutoffs).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
