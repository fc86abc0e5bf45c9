"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept. Its result is written to the shared
checkpoint folder and read again, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopcount.llm import exact_dedup, mixing, packing, quality_rules, simhash
from loopcount.session import scratch_path
from loopcount.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs learnt from the labels."""
    cutoffs = quality_rules.calibrate(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_rejected(docs, cutoffs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in an order in which every stretch has the target mix of sources."""
    return mixing.mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training sequences in the order of the mix.

    That order is the one of the stored files and of the rows in them, so ``docs`` must have
    been read from files. Words are forgotten after each task, as other stages need the memory.
    """
    place = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return packing.pack(place.repartitionByRange("_file", "_row").sortWithinPartitions("_file", "_row"), keep_words=False)


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
