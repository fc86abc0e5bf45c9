"""Completeness of the site-day panel: the calendar grid, holes, imputation, detector outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopcount.functions.columns import SLOT_COLUMNS, most_frequent, round_half_even_long
from loopcount.operators.aggregates import DAILY_COLUMNS


def site_calendar_grid(site_days: DataFrame) -> DataFrame:
    """Every site times every calendar day from the first to the last day.

    ``site_days`` holds (site_id, date) rows, repeats allowed (the volume table
    or the daily table). The global bounds are scalar subqueries; each site row
    generates its own days, so no cross join is planned. present marks the
    site-days that have rows.
    """
    keys = site_days.select("site_id", "date")
    lo = keys.agg(F.min("date")).scalar()
    hi = keys.agg(F.max("date")).scalar()
    sites = keys.select("site_id").distinct()
    grid = sites.select("site_id", F.explode(F.sequence(lo, hi)).alias("date"))
    present = keys.distinct().withColumn("present", F.lit(True))
    return (grid.join(present, ["site_id", "date"], "left")
            .select("site_id", "date", F.coalesce("present", F.lit(False)).alias("present")))


def missing_days(site_days: DataFrame) -> DataFrame:
    """Grid site-days with no row: the holes imputation fills."""
    keys = site_days.select("site_id", "date")
    lo = keys.agg(F.min("date")).scalar()
    hi = keys.agg(F.max("date")).scalar()
    sites = keys.select("site_id").distinct()
    grid = sites.select("site_id", F.explode(F.sequence(lo, hi)).alias("date"))
    return grid.join(keys.distinct(), ["site_id", "date"], "left_anti")


def cluster_day_mean(daily: DataFrame, clusters: DataFrame) -> DataFrame:
    """Mean daily total of each cluster's member sites per day.

    Sites without a cluster (absent from ``clusters`` or NULL cluster) join no
    group.
    """
    members = clusters.select("site_id", "cluster_id").where(F.col("cluster_id").isNotNull())
    return (daily.select("site_id", "date", "total_volume")
            .join(members, "site_id")
            .groupBy("cluster_id", "date")
            .agg(F.avg("total_volume").alias("cluster_mean_volume")))


def impute_missing_days(daily: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rows for the missing site-days of the daily table.

    value = the site's cluster mean that day, else the site's mean, else 0;
    total_volume = value rounded half to even, peak_hour_volume = value / 24
    rounded the same way, detector_count 0 marks the row as imputed, region
    is the site's usual daily region ('UNK' without one).
    """
    holes = missing_days(daily)
    site_stats = daily.groupBy("site_id").agg(
        F.avg("total_volume").alias("site_mean"),
        most_frequent(F.col("region")).alias("site_region"))
    members = clusters.select("site_id", "cluster_id").where(F.col("cluster_id").isNotNull())
    means = cluster_day_mean(daily, clusters)
    filled = (holes
              .join(members, "site_id", "left")
              .join(means, ["cluster_id", "date"], "left")
              .join(site_stats, "site_id", "left"))
    value = F.coalesce(F.col("cluster_mean_volume"), F.col("site_mean"), F.lit(0.0))
    return filled.select(
        "site_id",
        "date",
        F.coalesce(F.col("site_region"), F.lit("UNK")).alias("region"),
        round_half_even_long(value).alias("total_volume"),
        F.lit(0).cast("int").alias("detector_count"),
        F.lit(0).cast("int").alias("peak_hour"),
        round_half_even_long(value / 24).alias("peak_hour_volume"),
    ).select(*DAILY_COLUMNS)


def detector_outages(volumes: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a detector counted no traffic, from its first to its last day.

    A day is dead without any row, or without a slot above 0 in any of its rows. Counts are
    reduced to one row per detector and day first, so repeated rows do not matter, and a
    detector's window is as long as its history at most.
    """
    counted = F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in SLOT_COLUMNS]) > 0
    days = volumes.groupBy("site_id", "detector", "date").agg(F.max(counted).alias("alive"))
    detector = Window.partitionBy("site_id", "detector")
    runs = (days.select("*", F.count_if("alive").over(detector.orderBy("date")).alias("run"),
                        F.min("date").over(detector).alias("first"), F.max("date").over(detector).alias("last"))
            .groupBy("site_id", "detector", "run").agg(
                F.max(F.when(F.col("alive"), F.col("date"))).alias("alive_on"), F.count_if(~F.col("alive")).alias("n_dead"),
                F.first("first").alias("first"), F.first("last").alias("last")))
    next_alive = F.lead("alive_on").over(detector.orderBy("run"))
    spans = runs.select("site_id", "detector", F.coalesce(F.date_add("alive_on", 1), "first").alias("start_date"),
                        F.coalesce(F.date_sub(next_alive, 1), "last").alias("end_date"), "n_dead")
    n_days = F.date_diff("end_date", "start_date") + 1
    return spans.where(n_days > 0).select("site_id", "detector", "start_date", "end_date", n_days.cast("long").alias("n_days"),
                                          (n_days - F.col("n_dead")).cast("long").alias("n_missing_days"))
