"""Blocked pairwise computation over per-site vectors.

All-pairs measures (correlation, cosine, silhouette distances) are a Gram
matrix of site vectors. Sites are hashed into B blocks; every site row is
replicated to the B block pairs it takes part in, Spark shuffles by block
pair, and each task multiplies two dense blocks with NumPy. The shuffle volume
is (rows x B) and each task holds two blocks, so memory per task is bounded
by the block size, not by the number of sites or by any one hot key. The
block count is derived from the number of sites (a one-number aggregate).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SITES = 1024


def block_count(sites: DataFrame, block_sites: int = DEFAULT_BLOCK_SITES) -> int:
    """Number of blocks so that a block holds about ``block_sites`` sites."""
    n = sites.select("site_id").distinct().count()
    return max(1, math.ceil(n / block_sites))


def replicate_to_block_pairs(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Tag each site row with every block pair (lo, hi) its block belongs to.

    Adds ``blk`` (the row's own block), ``lo``, ``hi``. With one block this
    is a projection.
    """
    blk = F.pmod(F.xxhash64("site_id"), F.lit(n_blocks)).cast("int")
    tagged = rows.withColumn("blk", blk)
    if n_blocks == 1:
        return tagged.withColumn("lo", F.lit(0)).withColumn("hi", F.lit(0))
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner")
    return (tagged.select("*", partner)
            .select("*", F.least("blk", "partner").alias("lo"), F.greatest("blk", "partner").alias("hi"))
            .drop("partner"))
