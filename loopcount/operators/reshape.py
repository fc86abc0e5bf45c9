"""Reshape wide 96-slot rows: long readings, hourly sums, and back to wide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.functions.columns import (
    SLOT_COLUMNS,
    SLOTS_PER_DAY,
    day_sum,
    hour_array,
    slot_start_time,
    slot_timestamp,
)


def readings_long(volumes: DataFrame) -> DataFrame:
    """One row per detector and quarter-hour reading; empty (NULL) slots dropped.

    A generator over the slots of each row; the NULL filter sits straight on top of it, so
    nothing is materialised for empty slots. Repeated input rows give repeated readings.
    Each half of the day is read by itself: with all 96 slots and the keys a row has more than
    100 columns, from which on Spark by default no longer compiles a plan.
    """
    half = SLOTS_PER_DAY // 2
    return _readings_of(volumes, 0, half).unionAll(_readings_of(volumes, half, SLOTS_PER_DAY))


def _readings_of(volumes: DataFrame, start: int, end: int) -> DataFrame:
    """The readings of the slots from ``start`` up to, but not including, ``end``."""
    exploded = volumes.select(
        "site_id", "date", "detector", "region", "source_file",
        F.posexplode(F.array(*SLOT_COLUMNS[start:end])).alias("n", "volume"),
    ).where(F.col("volume").isNotNull())
    interval_num = F.col("n") + start
    return exploded.select(
        "site_id",
        "date",
        "detector",
        "region",
        interval_num.alias("interval_num"),
        slot_timestamp(F.col("date"), interval_num).alias("ts"),
        "volume",
        "source_file",
    )


def hour_sums(volumes: DataFrame) -> DataFrame:
    """Per wide row: the 24 hourly sums (NULL slots as 0) and their day total."""
    return volumes.select(
        "source_file",
        "site_id",
        "date",
        "detector",
        hour_array().alias("h"),
        day_sum().alias("day_sum"),
    )


def interval_times(slots: DataFrame, slot_col: str = "interval_num") -> DataFrame:
    """Slot number to its 'HH:MM' start time; NULL outside 0..95."""
    return slots.select(
        F.col(slot_col).cast("int").alias("interval_num"),
        slot_start_time(F.col(slot_col).cast("int")).alias("start_time"),
    )


def readings_wide(readings: DataFrame) -> DataFrame:
    """Inverse of ``readings_long``: one wide row per (site, date, detector, region).

    Slots without a reading come back as NULL. A reading that comes again counts once; of
    different ones for a slot the largest stays. All slots are filled in one aggregate, which
    puts readings together before they are shuffled, so that wide rows travel, not readings.
    """
    return readings.groupBy("site_id", "date", "detector", "region").agg(
        *[F.expr(f"max(CASE WHEN interval_num = {n} THEN volume END)").cast("short").alias(c)
          for n, c in enumerate(SLOT_COLUMNS)])
