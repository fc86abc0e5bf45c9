"""Aggregates over the wide volume rows and the daily table.

The wide table is aggregated directly: hourly sums are generated column
expressions, so a site-day is reduced in one hash aggregate with map-side
combining, never through the 96x larger long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.functions.columns import (
    HOURS_PER_DAY,
    first_max_position,
    hour_records,
    hour_sum_sql,
    most_frequent,
    slot_stats,
)

HOUR_COLS = [f"h{h:02d}" for h in range(HOURS_PER_DAY)]
_HOUR_TOTAL_SQL = " + ".join(HOUR_COLS)
_HOUR_ARRAY_SQL = "array(" + ", ".join(HOUR_COLS) + ")"
DAILY_COLUMNS = ["site_id", "date", "region", "total_volume", "detector_count",
                 "peak_hour", "peak_hour_volume"]

#: Wide rows whose hourly records, 24 each, are added up in one task.
HOURLY_ROWS_PER_TASK = 25_000


def site_day_hours(volumes: DataFrame) -> DataFrame:
    """Per site-day: the 24 hourly sums over all rows, usual region, detectors.

    Columns site_id, date, h00..h23 (long), region, detector_count.

    One hash aggregate with map-side combining and a single shuffle on
    (site, date). The detector count is the size of the site-day's detector
    set, which is bounded by the site's physical detectors; a distinct count
    would add a second shuffle keyed by detector.
    """
    return volumes.groupBy("site_id", "date").agg(
        *[F.expr(f"sum({hour_sum_sql(h)})").alias(HOUR_COLS[h]) for h in range(HOURS_PER_DAY)],
        most_frequent(F.col("region")).alias("region"),
        F.size(F.collect_set("detector")).cast("int").alias("detector_count"),
    )


def daily_volumes(volumes: DataFrame) -> DataFrame:
    """Per site and day: total volume, peak hour and its volume, detectors, region.

    All rows count (repeats and late rows too). The peak hour is the first hour
    reaching the largest hourly sum; a site-day whose slots are all empty gets
    totals 0 and peak hour 0.
    """
    hours = site_day_hours(volumes)
    arr = F.expr(_HOUR_ARRAY_SQL)
    return hours.select(
        "site_id",
        "date",
        "region",
        F.expr(_HOUR_TOTAL_SQL).alias("total_volume"),
        "detector_count",
        first_max_position(arr).alias("peak_hour"),
        F.array_max(arr).alias("peak_hour_volume"),
    )


def hourly_volumes(volumes: DataFrame) -> DataFrame:
    """Per site, day, hour and detector: sum, mean, max and min of the readings.

    Each wide row yields one small record per hour (count, sum, max, min of its
    non-empty slots), so the reduction runs on 24 records per row rather than
    96 readings. The usual region is weighted by readings: records are first
    reduced per region, then the region with most readings wins, ties to the
    smallest string.

    Both reductions are keyed by (site, date, detector, ...), so the wide rows are
    hash-partitioned on these once, before the 24-fold expansion: one
    shuffle of the input rows instead of two of the hourly records, and
    a site with very many detectors spreads over all tasks. The number of
    partitions follows the number of rows, so that the records of a task
    fit into memory and are never spilled.
    """
    from loopcount.functions.columns import SLOT_COLUMNS

    n_parts = volumes.count() // HOURLY_ROWS_PER_TASK + 1
    records = (volumes
               .select("site_id", "date", "detector", "region", *SLOT_COLUMNS)
               .repartition(n_parts, "site_id", "date", "detector")
               .select("site_id", "date", "detector", "region", F.inline(hour_records()))
               .where(F.col("n") > 0))
    keys = ["site_id", "date", "hour", "detector"]
    per_region = records.groupBy(*keys, "region").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"),
        F.max("mx").alias("mx"), F.min("mn").alias("mn"))
    out = per_region.groupBy(*keys).agg(
        most_frequent(F.col("region"), F.col("n")).alias("region"),
        F.sum("s").alias("volume_sum"),
        F.sum("n").alias("n"),
        F.max("mx").alias("volume_max"),
        F.min("mn").alias("volume_min"),
    )
    return out.select(
        "site_id", "date", F.col("hour").cast("int").alias("hour"), "detector", "region",
        "volume_sum",
        (F.col("volume_sum") / F.col("n")).alias("volume_avg"),
        F.col("volume_max").cast("short").alias("volume_max"),
        F.col("volume_min").cast("short").alias("volume_min"),
    )


def site_dimension(volumes: DataFrame, existing_sites: DataFrame | None = None) -> DataFrame:
    """One row per site: usual region, detectors ever seen, first and last day.

    ``existing_sites`` (a previous site table) keeps coordinates and names set
    earlier, so a rebuild never loses geocoding.
    """
    dim = volumes.groupBy("site_id").agg(
        most_frequent(F.col("region")).alias("region"),
        F.size(F.collect_set("detector")).cast("int").alias("detector_count"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    )
    if existing_sites is None:
        return dim.select(
            "*",
            F.lit(None).cast("double").alias("latitude"),
            F.lit(None).cast("double").alias("longitude"),
            F.lit(None).cast("string").alias("intersection_name"),
        )
    coords = existing_sites.select("site_id", "latitude", "longitude", "intersection_name")
    return dim.join(coords, "site_id", "left").select(
        "site_id", "region", "detector_count", "first_seen", "last_seen",
        F.col("latitude").cast("double"), F.col("longitude").cast("double"),
        F.col("intersection_name").cast("string"))


def hourly_profile(volumes: DataFrame) -> DataFrame:
    """Each site's mean daily shape: share of traffic in each hour, summing to 1.

    mean_h / sum of means equals S_h / sum of S over the site's rows (the day
    count cancels), so one aggregate per site suffices, combined map-side; a
    site with zero traffic gets the uniform 1/24 shape.
    """
    sums = volumes.groupBy("site_id").agg(
        *[F.expr(f"sum({hour_sum_sql(h)})").alias(HOUR_COLS[h]) for h in range(HOURS_PER_DAY)])
    total = F.expr(_HOUR_TOTAL_SQL)
    shares = F.expr("array(" + ", ".join(f"{c} / ({_HOUR_TOTAL_SQL})" for c in HOUR_COLS) + ")")
    uniform = F.array_repeat(F.lit(1.0 / HOURS_PER_DAY), HOURS_PER_DAY)
    return sums.select("site_id", F.when(total == 0, uniform).otherwise(shares).alias("profile"))


def detector_health(volumes: DataFrame) -> DataFrame:
    """Score each site-day for dead or stuck detectors.

    Per detector-day: share of zero readings and population spread of the
    readings (NULL slots dropped). A detector is stuck when its spread is
    below 0.5; the test is done on exact integer sums,
    4 * (n * sum(x^2) - sum(x)^2) < n^2, so no rounding can flip it.

    Per-row statistics are reduced per detector before they are shuffled, then per
    site-day, so that a site with very many detectors never fills one task.
    """
    stats = volumes.select("site_id", "date", "detector", *slot_stats())
    # Empty days are left out after the sums: before them, the filter would count all slots again.
    per_detector = stats.groupBy("site_id", "date", "detector").agg(
        F.sum("n").alias("n"), F.sum("z").alias("z"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2")
    ).where(F.col("n") > 0)
    stuck = (F.lit(4) * (F.col("n") * F.col("s2") - F.col("s1") * F.col("s1"))
             < F.col("n") * F.col("n"))
    per_site_day = per_detector.groupBy("site_id", "date").agg(
        F.count("*").cast("int").alias("detector_count"),
        F.avg(F.col("z") / F.col("n")).alias("zero_interval_pct"),
        F.avg(F.when(stuck, 1.0).otherwise(0.0)).alias("stuck_score"),
    )
    flag = (F.when(F.col("zero_interval_pct") > 0.9, "mostly_zero")
            .when(F.col("stuck_score") > 0.85, "stuck_pattern")
            .otherwise("ok"))
    return per_site_day.select("site_id", "date", "detector_count", "zero_interval_pct",
                               "stuck_score", flag.alias("health_flag"))


def site_avg_volume(daily: DataFrame) -> DataFrame:
    """Per site: mean daily total volume and number of daily rows."""
    return daily.groupBy("site_id").agg(
        F.avg("total_volume").alias("avg_volume"), F.count("*").alias("data_days"))

