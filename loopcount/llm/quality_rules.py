"""Quality rules whose cutoffs carry a guarantee on false rejections.

A document first has to pass two fixed checks (enough words, not mostly repeated). Beyond
them, each rule turns a text into a level from 0 to 100 and rejects levels above a cutoff.
Cutoffs are chosen per stratum (a language, say) from labelled documents, so that with
probability ``1 - error`` no stratum loses more than ``allowed`` of its good documents.

What is tested is the joint verdict of a set of rules. Their cutoffs are one multiple of the
levels in ``USUAL_LIMITS``, so each set has a single fixed order from lenient to strict. An exact
binomial test certifies a multiple if it rejects at most the allowed share of good documents;
the order is followed until the first one fails, which costs no further chance of error. Half
the chance of error goes to the set of all rules, the rest is divided among the other sets, so
that a rule that is of no use in some stratum does not hold back the others there.

Of the certified cutoffs those are taken that best separate bad from good documents, with as
few rules as possible. As a cutoff does the same anywhere between two levels that occur, it is
put halfway between them. Strata with too few good documents to certify anything are
calibrated together, and the guarantee then holds for them as a whole. If even that does not
suffice, or no document is labelled in a stratum, the fixed checks alone apply.
"""

from __future__ import annotations

from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopcount.llm.text_stats import text_counts
from loopcount.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEVELS = 100

#: Levels that ordinary prose rarely exceeds; cutoffs keep this proportion to each other.
USUAL_LIMITS = {"symbols": 3, "capitals": 30, "marks": 20, "repeated_lines": 30, "repeated_words": 30}

#: Losing a good document weighs as much as catching this many bad ones (as shares).
GOOD_WEIGHT = 10.0

#: Cutoff tables up to this many rows are sent to every executor; larger ones are joined.
BROADCAST_ROWS = 10_000


def _share(part: str, whole: str, scale: float = 1.0) -> Column:
    ratio = F.try_divide(F.col(f"_counts.{part}") * scale, F.col(f"_counts.{whole}"))
    return F.least(F.lit(LEVELS), F.ceil(F.coalesce(ratio, F.lit(0.0)) * LEVELS)).cast("int")


def rule_levels() -> dict[str, Column]:
    """Level 0..100 of each rule, higher being worse, from the column ``_counts``."""
    return {
        "symbols": _share("n_symbols", "n_words", 0.25),
        "capitals": _share("n_upper", "word_chars"),
        "marks": _share("n_marks", "word_chars"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
    }


def binomial_tail(rejected: int, total: int, share: float) -> float:
    """Exact P(X <= rejected) for X binomial(total, share).

    Small values refute that ``share`` or more of all good documents are rejected.
    """
    if rejected >= total * share:
        return 1.0
    i = np.arange(rejected)
    steps = np.log((total - i) / (i + 1.0)) + np.log(share / (1 - share))
    logs = total * np.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(np.exp(logs).sum())


def least_good(allowed: float, error: float) -> int:
    """Good documents from which on a cutoff that rejects none of them is certified."""
    return ceil(log(error) / log1p(-allowed))


def calibrate(documents: DataFrame, labels: DataFrame, stratum: str = "lang",
              allowed: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per stratum with certified cutoffs: ``stratum``, ``cutoffs`` (rule -> level).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with other values, or of
    unknown documents, are ignored. Without labels the table is empty.
    """
    levels = rule_levels()
    n_sets = 2 ** len(levels) - 1  # sets of rules are numbered by their bits; the last has all
    multiples = F.array(*[level / F.lit(USUAL_LIMITS[name]) for name, level in levels.items()])
    judged = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counted = cut_lineage(
        documents.select("doc_id", F.col(stratum).alias("stratum"),
                         text_counts("text").alias("_counts"))
        .where(~base_failed())
        .join(judged, "doc_id")
        .select("stratum", "quality", multiples.alias("multiples"))
        .select("stratum", "quality", F.explode(F.expr(f"""
            transform(sequence(1, {n_sets}), rules -> struct(rules, array_max(transform(multiples,
                (x, i) -> if(shiftright(rules, i) % 2 = 1, x, 0D))) as level))""")).alias("r"))
        .groupBy("stratum", "r.rules", "r.level")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))

    # Strata with enough good documents stand alone, all others form one pool.
    sizes = counted.where(F.col("rules") == n_sets).groupBy("stratum").agg(F.sum("good").alias("n_good"))
    alone = F.col("n_good") >= least_good(allowed, error / 2 / max(1, sizes.count()))
    pools = cut_lineage(sizes.select(
        F.col("stratum").alias("member"), (~alone).alias("pooled"), F.when(alone, F.col("stratum")).alias("pool")))
    n_pools = max(1, pools.select("pooled", "pool").distinct().count())

    # A cutoff at this level rejects what lies above it. Few levels occur, so windows are small.
    of_set = Window.partitionBy("pooled", "pool", "rules")
    down = of_set.orderBy(F.desc("level"))
    above = down.rowsBetween(Window.unboundedPreceding, -1)
    tests = (
        counted.join(pools, F.col("stratum").eqNullSafe(F.col("member")))
        .groupBy("pooled", "pool", "rules", "level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .select("pooled", "pool", "rules", ((F.col("level") + F.lag("level").over(down)) / 2).alias("level"),
                F.sum("good").over(of_set).alias("n_good"), F.sum("bad").over(of_set).alias("n_bad"),
                F.sum("good").over(above).alias("good_above"), F.sum("bad").over(above).alias("bad_above")))

    @F.pandas_udf("boolean")
    def certified(rejected: pd.Series, total: pd.Series, rules: pd.Series) -> pd.Series:
        return pd.Series([
            binomial_tail(int(k), int(n), allowed)
            <= error / n_pools / 2 / (1 if which == n_sets else n_sets - 1)
            for k, n, which in zip(rejected, total, rules)], dtype=bool)

    gain = (F.try_divide("bad_above", "n_bad")
            - GOOD_WEIGHT * F.try_divide("good_above", "n_good"))
    cutoffs = F.map_from_entries(F.array_compact(F.array(*[
        F.when(F.shiftright("best.rules", i) % 2 == 1,
               F.struct(F.lit(name).alias("rule"), (F.col("best.level") * USUAL_LIMITS[name]).alias("cutoff")))
        for i, name in enumerate(levels)])))
    best = (
        tests.withColumn("gain", gain).where("gain > 0")
        .where(certified("good_above", "n_good", "rules"))
        .groupBy("pooled", "pool")
        .agg(F.max(F.struct("gain", (-F.bit_count("rules")).alias("few"), "level", "rules")).alias("best"))
        .select(F.col("pooled").alias("_pooled"), F.col("pool").alias("_pool"), cutoffs.alias("cutoffs")))
    return cut_lineage(
        pools.join(best, (F.col("pooled") == F.col("_pooled")) & F.col("pool").eqNullSafe(F.col("_pool")))
        .select(F.col("member").alias("stratum"), "cutoffs"))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    words = F.col("_counts.n_words")
    return ((words < MIN_WORDS)
            | (100 * F.col("_counts.n_repeat_words") > MAX_REPEATED_PERCENT * words))


def _judged(documents: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """The documents with ``_counts``, ``_base_failed`` and ``_kept``."""
    n_strata = cutoffs.count()
    small = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    small = F.broadcast(small) if n_strata <= BROADCAST_ROWS else small
    rejected = F.lit(False)
    for name, level in rule_levels().items():
        rejected = rejected | F.coalesce(level > F.col("_cutoffs")[name], F.lit(False))
    return (
        documents.withColumn("_counts", text_counts("text"))
        .join(small, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("_base_failed", base_failed())
        .withColumn("_kept", ~F.col("_base_failed") & ~rejected))


def judge(documents: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """All documents with ``counts``, ``base_failed`` and ``kept``.

    Every input row comes back once, also repeated ones and those with a null id. A null or
    empty text has no words and fails. Existing columns of these three names are replaced.
    """
    added = ["counts", "base_failed", "kept"]
    return _judged(documents, cutoffs, stratum).select(
        *[c for c in documents.columns if c not in added],
        *[F.col(f"_{c}").alias(c) for c in added])


def drop_rejected(documents: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass all rules, all columns unchanged."""
    return _judged(documents, cutoffs, stratum).where("_kept").select(*documents.columns)
