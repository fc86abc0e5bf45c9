"""Partial refresh of the daily table after a load.

A load touches the dates of its rows (late rows touch old dates). Only those
dates are recomputed, from all volume rows of those dates, and only those
date partitions of the daily table are overwritten; every other date keeps
its rows. Nothing is dropped for lateness, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.operators.aggregates import daily_volumes


def touched_dates(new_rows: DataFrame) -> DataFrame:
    return new_rows.select("date").distinct()


def recompute_touched_days(volumes: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Daily rows of every date that the new rows touch, from all rows of those dates.

    The touched-date set is at most one row per calendar day of the history,
    a bound independent of the data volume, so it is broadcast into the
    semi-join that selects the volume rows.
    """
    dates = F.broadcast(touched_dates(new_rows))
    return daily_volumes(volumes.join(dates, "date", "left_semi"))


def refresh_daily_table(volumes: DataFrame, new_rows: DataFrame, daily_path: str) -> DataFrame:
    """Overwrite only the touched date partitions of a daily table stored by date.

    Returns the recomputed rows.
    """
    fresh = recompute_touched_days(volumes, new_rows)
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(daily_path))
    return fresh
