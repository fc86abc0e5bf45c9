"""Site clusters by daily shape: k-means, nearest-centre assignment,
silhouette scores and the per-cluster summaries a dashboard shows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopcount.operators.blocks import DEFAULT_BLOCK_SITES, block_count, replicate_to_block_pairs

MAX_CLUSTERS = 8
N_STARTS = 10
SEED = 42


def _sq_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, x: acc + x)


def assign_nearest(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest centre by squared Euclidean distance, ties to the smallest cluster id.

    ``centres`` (cluster_id, centre) holds k rows, k being the number of
    clusters (a handful), so it enters the plan as one scalar array; each
    site is paired with the k centres by a generator, scored, and keeps the
    smallest (distance, id), a partial aggregate per site.
    """
    arr = centres.agg(F.collect_list(F.struct(
        F.col("cluster_id").cast("int").alias("cid"), F.col("centre").alias("centre")))).scalar()
    scored = (profiles.select("site_id", "profile", F.explode(arr).alias("c"))
              .select("site_id", _sq_distance(F.col("profile"), F.col("c.centre")).alias("dist"),
                      F.col("c.cid").alias("cid")))
    best = scored.groupBy("site_id").agg(F.min(F.struct("dist", "cid")).alias("b"))
    return best.select("site_id", F.col("b.cid").alias("cluster_id"), F.col("b.dist").alias("distance"))


SIL_PART_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("own_cluster", T.IntegerType()),
    T.StructField("other_cluster", T.IntegerType()),
    T.StructField("dist_sum", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def _distance_sums(rows_a: pd.DataFrame, rows_b: pd.DataFrame) -> pd.DataFrame:
    """For each site of A: sum of Euclidean distances to B's members per B cluster."""
    a = np.vstack([np.asarray(v, dtype=np.float64) for v in rows_a["profile"]])
    b = np.vstack([np.asarray(v, dtype=np.float64) for v in rows_b["profile"]])
    cb = rows_b["cluster_id"].to_numpy(dtype=np.int64)
    labels, inv = np.unique(cb, return_inverse=True)
    onehot = np.zeros((len(cb), len(labels)))
    onehot[np.arange(len(cb)), inv] = 1.0
    sums = np.zeros((len(a), len(labels)))
    step = 64
    for s in range(0, len(a), step):
        d = np.sqrt(((a[s:s + step, None, :] - b[None, :, :]) ** 2).sum(axis=2))
        sums[s:s + step] = d @ onehot
    counts = onehot.sum(axis=0)
    ids = rows_a["site_id"].to_numpy(dtype=np.int64)
    own = rows_a["cluster_id"].to_numpy(dtype=np.int64)
    return pd.DataFrame({
        "site_id": np.repeat(ids, len(labels)),
        "own_cluster": np.repeat(own, len(labels)).astype(np.int32),
        "other_cluster": np.tile(labels, len(ids)).astype(np.int32),
        "dist_sum": sums.reshape(-1),
        "n": np.tile(counts, len(ids)).astype(np.int64),
    })


def _silhouette_block_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    lo_blk = pdf["lo"].iloc[0]
    hi_blk = pdf["hi"].iloc[0]
    left = pdf[pdf["blk"] == lo_blk].drop_duplicates("site_id")
    if lo_blk == hi_blk:
        if len(left) == 0:
            return pd.DataFrame(columns=[f.name for f in SIL_PART_SCHEMA.fields])
        return _distance_sums(left, left)
    right = pdf[pdf["blk"] == hi_blk].drop_duplicates("site_id")
    if len(left) == 0 or len(right) == 0:
        return pd.DataFrame(columns=[f.name for f in SIL_PART_SCHEMA.fields])
    return pd.concat([_distance_sums(left, right), _distance_sums(right, left)], ignore_index=True)


def silhouette_per_site(profiles: DataFrame, clusters: DataFrame,
                        block_sites: int = DEFAULT_BLOCK_SITES) -> DataFrame:
    """Euclidean silhouette of each site's cluster membership.

    a = mean distance to the other members of the site's cluster, b = the
    smallest mean distance to another cluster's members, s = (b - a) / max(a, b).
    Distance sums per (site, cluster) are computed block pair by block pair and
    then summed, so no site-by-site table is ever materialised. A site alone in
    its cluster scores 0; with fewer than 2 clusters, or as many clusters as
    sites, every site scores 0.
    """
    members = profiles.select("site_id", "profile").join(
        clusters.select("site_id", F.col("cluster_id").cast("int").alias("cluster_id")), "site_id")
    n_blocks = block_count(members, block_sites)
    tagged = replicate_to_block_pairs(members, n_blocks)
    parts = tagged.groupBy("lo", "hi").applyInPandas(_silhouette_block_pair, SIL_PART_SCHEMA)
    sums = parts.groupBy("site_id", "own_cluster", "other_cluster").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n"))
    per_site = sums.groupBy("site_id", "own_cluster").agg(
        F.max(F.when(F.col("other_cluster") == F.col("own_cluster"), F.col("n"))).alias("own_n"),
        F.max(F.when(F.col("other_cluster") == F.col("own_cluster"), F.col("dist_sum"))).alias("own_sum"),
        F.min(F.when(F.col("other_cluster") != F.col("own_cluster"),
                     F.col("dist_sum") / F.col("n"))).alias("b"))
    n_sites = members.select(F.count_distinct("site_id")).scalar()
    n_clusters = members.select(F.count_distinct("cluster_id")).scalar()
    a = F.col("own_sum") / (F.col("own_n") - 1)
    mx = F.greatest(a, F.col("b"))
    s = (F.when((n_clusters < 2) | (n_clusters >= n_sites), 0.0)
         .when(F.col("own_n") <= 1, 0.0)
         .when(F.col("b").isNull(), 0.0)
         .when(mx == 0, 0.0)
         .otherwise((F.col("b") - a) / mx))
    return per_site.select("site_id", F.col("own_cluster").alias("cluster_id"),
                           s.alias("silhouette_score"))


def cluster_mean_profile(profiles: DataFrame, clusters: DataFrame) -> DataFrame:
    """Element-wise mean of the member profiles of each cluster, hour order."""
    members = profiles.join(clusters.select("site_id", F.col("cluster_id").cast("int")), "site_id")
    exploded = members.select("cluster_id", F.posexplode("profile").alias("hour", "share"))
    means = exploded.groupBy("cluster_id", "hour").agg(F.avg("share").alias("share"))
    return (means.groupBy("cluster_id")
            .agg(F.array_sort(F.collect_list(F.struct("hour", "share"))).alias("p"))
            .select("cluster_id", F.transform("p", lambda x: x["share"]).alias("profile")))


def profile_shape(cluster_profiles: DataFrame) -> DataFrame:
    """Morning (hours 6-9) and evening (16-19) share of each cluster's profile, and its peak hour."""
    p = F.col("profile")
    total = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x)
    am = F.aggregate(F.slice(p, 7, 4), F.lit(0.0), lambda acc, x: acc + x)
    pm = F.aggregate(F.slice(p, 17, 4), F.lit(0.0), lambda acc, x: acc + x)
    return cluster_profiles.select(
        "cluster_id",
        F.when(total != 0, am / total).alias("am_share"),
        F.when(total != 0, pm / total).alias("pm_share"),
        (F.array_position(p, F.array_max(p)) - 1).cast("int").alias("peak_hour"))


def profile_by_hour(cluster_profiles: DataFrame, n_clusters: int = MAX_CLUSTERS) -> DataFrame:
    """Chart table: one row per hour, one column c0..c{k-1} per cluster, in percent (1 decimal).

    A cluster without members has a NULL column.
    """
    exploded = cluster_profiles.select("cluster_id", F.posexplode("profile").alias("hour", "share"))
    wide = (exploded.groupBy(F.col("hour").cast("int").alias("hour"))
            .pivot("cluster_id", list(range(n_clusters)))
            .agg(F.first(F.round(F.col("share") * 100, 1))))
    return wide.select("hour", *[F.col(str(c)).cast("double").alias(f"c{c}") for c in range(n_clusters)])


def cluster_summary(clusters: DataFrame, silhouettes: DataFrame, daily: DataFrame) -> DataFrame:
    """Per cluster: sites, mean silhouette (3 decimals), mean of member average volumes (whole number).

    Daily totals are reduced per site first, then joined to the small
    cluster table.
    """
    site_avg = daily.groupBy("site_id").agg(F.avg("total_volume").alias("avg_volume"))
    members = (clusters.select("site_id", F.col("cluster_id").cast("int"))
               .join(silhouettes.select("site_id", "silhouette_score"), "site_id", "left")
               .join(site_avg, "site_id", "left"))
    return members.groupBy("cluster_id").agg(
        F.count("*").alias("n_sites"),
        F.round(F.avg("silhouette_score"), 3).alias("avg_silhouette"),
        F.round(F.avg("avg_volume"), 0).alias("avg_volume"))


def cluster_detail(clusters: DataFrame, silhouettes: DataFrame, daily: DataFrame,
                   cluster_id: int) -> DataFrame:
    """Members of one cluster with their average daily volume (whole number) and silhouette."""
    members = clusters.where(F.col("cluster_id") == cluster_id).select("site_id")
    site_avg = (daily.join(members, "site_id", "left_semi")
                .groupBy("site_id").agg(F.avg("total_volume").alias("avg_volume")))
    return (members.join(site_avg, "site_id", "left")
            .join(silhouettes.select("site_id", "silhouette_score"), "site_id", "left")
            .select("site_id", F.round("avg_volume", 0).alias("avg_volume"), "silhouette_score"))


def kmeans_sites(profiles: DataFrame, max_k: int = MAX_CLUSTERS, n_starts: int = N_STARTS,
                 seed: int = SEED) -> DataFrame:
    """Cluster sites by profile with Spark ML k-means (k = min(max_k, sites)).

    Spark's k-means has one start per fit, so ``n_starts`` seeds are fitted
    and the lowest training cost kept. Cluster ids are then renumbered by the
    sorted centre vectors, so the same data give the same ids whatever the
    start. Returns site_id, cluster_id, profile, silhouette_score.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = profiles.select("site_id", "profile", array_to_vector("profile").alias("features"))
    data = data.persist()
    n = data.count()
    k = min(max_k, n)
    if k < 2:
        out = data.select("site_id", F.lit(0).alias("cluster_id"), "profile")
        return out.join(silhouette_per_site(profiles, out), ["site_id", "cluster_id"], "left") \
            .select("site_id", "cluster_id", "profile", F.coalesce("silhouette_score", F.lit(0.0))
                    .alias("silhouette_score"))
    best = None
    for i in range(n_starts):
        model = KMeans(k=k, seed=seed + i, featuresCol="features", predictionCol="raw").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    model = best[1]
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    order = sorted(range(len(centres)), key=lambda i: centres[i][1])
    relabel = {old: new for new, old in enumerate(order)}
    mapping = F.create_map(*[x for old, new in relabel.items() for x in (F.lit(old), F.lit(new))])
    assigned = model.transform(data).select(
        "site_id", mapping[F.col("raw")].cast("int").alias("cluster_id"), "profile")
    sil = silhouette_per_site(profiles, assigned)
    out = assigned.join(sil.select("site_id", "silhouette_score"), "site_id", "left")
    return out.select("site_id", "cluster_id", "profile", "silhouette_score")


def cluster_centres(assigned: DataFrame) -> DataFrame:
    """Mean profile of each cluster, as (cluster_id, centre)."""
    return cluster_mean_profile(assigned.select("site_id", "profile"),
                                assigned.select("site_id", "cluster_id")) \
        .withColumnRenamed("profile", "centre")
