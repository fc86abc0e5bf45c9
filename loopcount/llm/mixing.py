"""Interleaving of sources in proportion to target weights (Pfair scheduling).

Each source is a stream of blocks of about the same number of characters. With weight w (its
share of all slots), block k is released at slot floor(k / w) and due by ceil((k + 1) / w);
each slot goes to the released block with the earliest deadline. Up to every slot, each
source that still has blocks then lies within one block of its exact share.

Weights are whole parts of a period, after which the pattern of slots repeats. So the
pattern is worked out once, over one period, and every block finds its slot by arithmetic.
All documents are kept; once a source has run out, its slots stay empty and the others go on
in proportion.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 20_000

#: Parts of a period at least, and for each source on average, so that small weights keep their ratio.
PERIOD_PARTS = 200
PARTS_A_SOURCE = 10

TEMPERATURE = 0.7


def tempered_parts(documents: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """``source`` and ``parts``: weights that even out sizes, as whole parts of a period.

    A source's weight is its number of characters to the power ``temperature``: 1 keeps
    natural shares, 0 gives all the same. Every source gets at least one part; the period
    grows with the number of sources.
    """
    sizes = documents.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.pow(F.sum(F.coalesce(F.length("text"), F.lit(0))) + 1, F.lit(temperature)).alias("w"))
    every = Window.partitionBy()  # one row per source
    share = F.col("w") / F.sum("w").over(every)
    total = F.greatest(F.lit(PERIOD_PARTS), PARTS_A_SOURCE * F.count("*").over(every))
    return sizes.select("source", F.greatest(F.lit(1), F.round(share * total)).cast("long").alias("parts"))


def slot_pattern(parts: DataFrame) -> DataFrame:
    """Per source: ``parts``, ``period`` and ``slots``, the slots of its blocks in one period.

    ``parts`` has one row per source. The work grows with sources times period, both given
    by the weights, not by the documents.
    """
    waiting = """transform(s.served, (k, i) -> struct(
        ((k + 1) * period + parts[i] - 1) div parts[i] as deadline, i as i,
        (k * period) div parts[i] as release, k as k))"""
    chosen = f"array_min(filter({waiting}, x -> x.release <= t and x.k < parts[x.i])).i"
    turns = F.expr(f"""
        aggregate(sequence(0L, period - 1),
            struct(transform(parts, p -> 0L) as served, cast(array() as array<int>) as turns),
            (s, t) -> transform(array({chosen}), c -> struct(
                transform(s.served, (k, i) -> if(i = c, k + 1, k)) as served,
                concat(s.turns, array(c)) as turns))[0]).turns""")
    return (
        parts.agg(F.array_sort(F.collect_list(F.struct("source", "parts"))).alias("all"))
        .select(F.col("all.source").alias("sources"), F.col("all.parts").alias("parts"),
                F.expr("aggregate(all.parts, 0L, (a, p) -> a + p)").alias("period"))
        .where("period > 0")
        .withColumn("turns", turns)
        .select("period", "parts", "turns", F.posexplode("sources").alias("i", "source"))
        .select("source", F.expr("parts[i]").alias("parts"), "period",
                F.expr("filter(sequence(0L, period - 1), t -> turns[cast(t as int)] = i)").alias("slots")))


def _placed(documents: DataFrame, parts: DataFrame | None, block_chars: int) -> DataFrame:
    """The documents with ``_block``, ``_slot`` and ``_start``."""
    buckets = isqrt(documents.count()) + 1
    source = F.coalesce("source", F.lit(""))
    sized = documents.withColumns({
        "_source": source, "_size": F.greatest(F.lit(1), F.coalesce(F.length("text"), F.lit(0))),
        "_order": F.xxhash64("doc_id", "text")}).withColumn(
        "_bucket", F.pmod(F.col("_order"), F.lit(buckets)))
    if parts is None:
        parts = tempered_parts(documents)
    else:
        present = documents.select(source.alias("source")).distinct()
        parts = present.join(parts, "source", "left").select(
            "source", F.coalesce("parts", F.lit(1)).cast("long").alias("parts"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (
        sized.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
        .withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .join(slot_pattern(parts).withColumnsRenamed(
            {"source": "_source", "parts": "_parts", "period": "_period", "slots": "_slots"}), "_source")
        .drop("_sum"))
    within = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        sized.join(offsets, ["_source", "_bucket"])
        .withColumn("_start", F.col("_offset") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
        .withColumn("_block", F.floor(F.col("_start") / block_chars))
        .withColumn("_slot", F.expr(
            "(_block div _parts) * _period + _slots[cast(_block % _parts as int)]")))


def mix(documents: DataFrame, parts: DataFrame | None = None,
        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All documents with their place in the mix: ``slot``, then ``start``.

    Adds ``block`` (number within the source), ``slot`` and ``start`` (characters of the
    source before this document), in place of existing columns of these names. A document
    belongs to the block in which it starts; one longer than a block takes up the slots of
    several. A null source counts as '', a null or empty text as one character. ``parts``
    gives the target weights (``source``, ``parts``); sources that it lacks get one part
    each. By default weights are tempered sizes.

    Within a source the order is shuffled by hash. Its running total is taken in two steps,
    within about sqrt(rows) buckets and across them, so that no task handles a whole source.
    """
    added = ["block", "slot", "start"]
    return _placed(documents, parts, block_chars).select(
        *[c for c in documents.columns if c not in added],
        *[F.col(f"_{c}").alias(c) for c in added])


def mixed_order(documents: DataFrame, parts: DataFrame | None = None,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The same documents and columns, laid out in the order of the mix."""
    order = ["_slot", "_start"]
    return (_placed(documents, parts, block_chars).repartitionByRange(*order)
            .sortWithinPartitions(*order).select(*documents.columns))
