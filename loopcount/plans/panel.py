"""Jobs over the volume table: daily and hourly aggregates, long readings,
site dimension, profiles, detector health and the site-day calendar.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the stored tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopcount.functions.columns import SLOT_COLUMNS
from loopcount.operators import aggregates, quality, reshape
from loopcount.plans.sql import DAILY_CTE, PROFILE_CTE, ROW_HOURS_CTE
from loopcount.sources.tables import read_volumes


def daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day totals, peak hour, detectors and region."""
    return aggregates.daily_volumes(read_volumes(spark, data_dir))


DAILY_VOLUMES_SQL = "WITH " + DAILY_CTE + " SELECT * FROM daily"


def readings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty quarter-hour reading."""
    return reshape.readings_long(read_volumes(spark, data_dir))


READINGS_LONG_SQL = (
    "SELECT nb_scats_site AS site_id, qt_interval_count AS date, nb_detector AS detector, "
    "nm_region AS region, interval_num::INT AS interval_num, "
    "qt_interval_count::TIMESTAMP + to_minutes(interval_num * 15) AS ts, volume, source_file "
    "FROM (SELECT *, unnest(generate_series(0, 95)) AS interval_num, unnest(["
    + ", ".join(SLOT_COLUMNS) + "]) AS volume FROM detector_volumes) WHERE volume IS NOT NULL"
)


def readings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings put back into one row per detector and day, repeated deliveries merged."""
    return reshape.readings_wide(readings_long(spark, data_dir))


READINGS_WIDE_SQL = (
    "SELECT nb_scats_site AS site_id, qt_interval_count AS date, nb_detector AS detector, nm_region AS region, "
    + ", ".join(f"max({c}) AS {c}" for c in SLOT_COLUMNS)
    + " FROM detector_volumes GROUP BY ALL HAVING " + " OR ".join(f"max({c}) IS NOT NULL" for c in SLOT_COLUMNS)
)


def hour_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wide row: its 24 hourly sums and day total."""
    return reshape.hour_sums(read_volumes(spark, data_dir))


HOUR_SUMS_SQL = (
    "WITH " + ROW_HOURS_CTE.replace("AS region, ", "AS region, source_file, ")
    + " SELECT source_file, site_id, date, detector, ["
    + ", ".join(f"h{h:02d}" for h in range(24)) + "] AS h, ("
    + " + ".join(f"h{h:02d}" for h in range(24)) + ")::BIGINT AS day_sum FROM row_hours"
)


def hourly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, day, hour and detector: sum, mean, max and min of readings."""
    return aggregates.hourly_volumes(read_volumes(spark, data_dir))


HOURLY_VOLUMES_SQL = (
    "WITH r AS (" + READINGS_LONG_SQL + "), "
    "rc AS (SELECT site_id, date, interval_num // 4 AS hour, detector, region, count(*) AS c "
    "FROM r GROUP BY ALL), "
    "rr AS (SELECT site_id, date, hour, detector, first(region ORDER BY c DESC, region) AS region "
    "FROM rc GROUP BY ALL) "
    "SELECT site_id, date, (interval_num // 4)::INT AS hour, detector, rr.region, "
    "sum(volume)::BIGINT AS volume_sum, avg(volume) AS volume_avg, max(volume) AS volume_max, "
    "min(volume) AS volume_min FROM r JOIN rr USING (site_id, date, detector) "
    "WHERE rr.hour = r.interval_num // 4 GROUP BY site_id, date, r.interval_num // 4, detector, rr.region"
)


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site: usual region, detectors, first and last day seen."""
    return aggregates.site_dimension(read_volumes(spark, data_dir))


SITE_DIMENSION_SQL = (
    "WITH rc AS (SELECT nb_scats_site AS site_id, nm_region AS region, count(*) AS c "
    "FROM detector_volumes GROUP BY ALL), "
    "rr AS (SELECT site_id, first(region ORDER BY c DESC, region) AS region FROM rc GROUP BY ALL) "
    "SELECT site_id, rr.region, count(DISTINCT nb_detector)::INT AS detector_count, "
    "min(qt_interval_count) AS first_seen, max(qt_interval_count) AS last_seen, "
    "NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, NULL::VARCHAR AS intersection_name "
    "FROM detector_volumes v JOIN rr ON rr.site_id = v.nb_scats_site GROUP BY site_id, rr.region"
)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's mean 24-hour shape, summing to one."""
    return aggregates.hourly_profile(read_volumes(spark, data_dir))


HOURLY_PROFILE_SQL = "WITH " + PROFILE_CTE + " SELECT site_id, profile FROM profiles"


def detector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day: detectors seen, zero share, stuck share and a health flag."""
    return aggregates.detector_health(read_volumes(spark, data_dir))


DETECTOR_HEALTH_SQL = (
    "WITH r AS (" + READINGS_LONG_SQL + "), "
    "d AS (SELECT site_id, date, detector, avg(CASE WHEN volume = 0 THEN 1.0 ELSE 0.0 END) AS z, "
    "stddev_pop(volume) AS sd FROM r GROUP BY ALL), "
    "s AS (SELECT site_id, date, count(*)::INT AS detector_count, avg(z) AS zero_interval_pct, "
    "avg(CASE WHEN sd < 0.5 THEN 1.0 ELSE 0.0 END) AS stuck_score FROM d GROUP BY ALL) "
    "SELECT *, CASE WHEN zero_interval_pct > 0.9 THEN 'mostly_zero' "
    "WHEN stuck_score > 0.85 THEN 'stuck_pattern' ELSE 'ok' END AS health_flag FROM s"
)


def site_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site and day between the first and last day, with presence."""
    return quality.site_calendar_grid(read_volumes(spark, data_dir))


GRID_CTE = (
    "bounds AS (SELECT min(qt_interval_count) AS lo, max(qt_interval_count) AS hi FROM detector_volumes), "
    "sites AS (SELECT DISTINCT nb_scats_site AS site_id FROM detector_volumes), "
    "grid AS (SELECT site_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date "
    "FROM sites, bounds), "
    "present AS (SELECT DISTINCT nb_scats_site AS site_id, qt_interval_count AS date FROM detector_volumes)"
)

SITE_CALENDAR_GRID_SQL = (
    "WITH " + GRID_CTE + " SELECT g.site_id, g.date, p.site_id IS NOT NULL AS present "
    "FROM grid g LEFT JOIN present p USING (site_id, date)"
)


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days absent within the global date range."""
    return quality.missing_days(read_volumes(spark, data_dir))


MISSING_DAYS_SQL = (
    "WITH " + GRID_CTE + " SELECT site_id, date FROM grid ANTI JOIN present USING (site_id, date)"
)


def detector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a detector counted nothing."""
    return quality.detector_outages(read_volumes(spark, data_dir))


DETECTOR_OUTAGES_SQL = (
    "WITH d AS (SELECT nb_scats_site AS site_id, nb_detector AS detector, qt_interval_count AS date, "
    "bool_or(greatest(" + ", ".join(f"coalesce({c}, 0)" for c in SLOT_COLUMNS) + ") > 0) AS alive FROM detector_volumes "
    "GROUP BY ALL), span AS (SELECT site_id, detector, min(date) AS lo, max(date) AS hi FROM d GROUP BY ALL), "
    "grid AS (SELECT site_id, detector, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span), "
    "dead AS (SELECT g.*, d.date IS NULL AS missing, g.date - row_number() OVER (PARTITION BY g.site_id, g.detector "
    "ORDER BY g.date)::INT AS run FROM grid g LEFT JOIN d USING (site_id, detector, date) WHERE NOT coalesce(alive, false)) "
    "SELECT site_id, detector, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, "
    "count(*) FILTER (missing) AS n_missing_days FROM dead GROUP BY site_id, detector, run"
)
