"""Feature jobs over the daily table built from the volume table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopcount.operators import aggregates, calendar, features, network
from loopcount.plans.sql import DAILY_CTE
from loopcount.sources.tables import (
    read_local_events,
    read_public_holidays,
    read_school_breaks,
    read_volumes,
    read_weather,
)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.daily_volumes(read_volumes(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site-day's total 1, 7, 14 and 28 rows earlier."""
    return features.lag_features(_daily(spark, data_dir))


LAG_FEATURES_SQL = (
    "WITH " + DAILY_CTE + " SELECT site_id, date, total_volume, "
    + ", ".join(f"lag(total_volume, {k}) OVER (PARTITION BY site_id ORDER BY date) AS lag_{k}"
                for k in features.LAGS)
    + " FROM daily"
)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7/28-row means and 7-row deviation per site-day."""
    return features.rolling_features(_daily(spark, data_dir))


ROLLING_FEATURES_SQL = (
    "WITH " + DAILY_CTE + " SELECT site_id, date, "
    "avg(total_volume) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) "
    "AS rolling_mean_7, "
    "avg(total_volume) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) "
    "AS rolling_mean_28, "
    "stddev_samp(total_volume) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND "
    "1 PRECEDING) AS rolling_std_7 FROM daily"
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each site-day."""
    return features.calendar_features(_daily(spark, data_dir))


CALENDAR_FEATURES_SQL = (
    "WITH " + DAILY_CTE + " SELECT site_id, date, isodow(date)::INT AS day_of_week, "
    "month(date)::INT AS month, day(date)::INT AS day_of_month, week(date)::INT AS week_of_year, "
    "quarter(date)::INT AS quarter, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend FROM daily"
)


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven holiday flags for every day present in the volume table."""
    dates = read_volumes(spark, data_dir).select("date")
    return features.holiday_dimension(dates, read_public_holidays(spark, data_dir),
                                      read_school_breaks(spark, data_dir))


HOLIDAY_FEATURES_SQL = (
    "WITH d AS (SELECT DISTINCT qt_interval_count AS date FROM detector_volumes), "
    "p AS (SELECT DISTINCT holiday_date AS h FROM public_holidays), "
    "s AS (SELECT DISTINCT unnest(generate_series(break_start, break_end, INTERVAL 1 DAY))::DATE AS sd "
    "FROM school_breaks), "
    "ts AS (SELECT (break_end + 1) AS t0 FROM school_breaks), "
    "te AS (SELECT (break_start - 1) AS t0 FROM school_breaks) "
    "SELECT date, "
    "CASE WHEN date IN (SELECT h FROM p) THEN 1 ELSE 0 END AS is_public_holiday, "
    "CASE WHEN date IN (SELECT sd FROM s) THEN 1 ELSE 0 END AS is_school_holiday, "
    "CASE WHEN (date + 1) IN (SELECT h FROM p) THEN 1 ELSE 0 END AS is_day_before_public_holiday, "
    "CASE WHEN (date - 1) IN (SELECT h FROM p) THEN 1 ELSE 0 END AS is_day_after_public_holiday, "
    "CASE WHEN (isodow(date) = 1 AND (date - 3) IN (SELECT h FROM p)) OR "
    "(isodow(date) = 5 AND (date + 3) IN (SELECT h FROM p)) THEN 1 ELSE 0 END AS is_bridge_day, "
    "CASE WHEN EXISTS (SELECT 1 FROM ts WHERE year(ts.t0) = year(d.date) AND "
    "d.date - ts.t0 BETWEEN 0 AND 6) THEN 1 ELSE 0 END AS is_term_start_week, "
    "CASE WHEN EXISTS (SELECT 1 FROM te WHERE year(te.t0) = year(d.date) AND "
    "d.date - te.t0 BETWEEN 0 AND 6) THEN 1 ELSE 0 END AS is_term_end_week FROM d"
)


def external_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and local-event measures per site-day, 0 where unknown."""
    return features.external_features(_daily(spark, data_dir), read_weather(spark, data_dir),
                                       read_local_events(spark, data_dir))


EXTERNAL_FEATURES_SQL = (
    "WITH " + DAILY_CTE + ", "
    "w AS (SELECT DISTINCT ON (site_id, obs_date) * FROM site_weather), "
    "e AS (SELECT DISTINCT ON (site_id, event_date) * FROM local_events) "
    "SELECT d.site_id, d.date, coalesce(rainfall_mm, 0)::DOUBLE AS rainfall_mm, "
    "coalesce(temperature_c, 0)::DOUBLE AS temperature_c, coalesce(wind_kmh, 0)::DOUBLE AS wind_kmh, "
    "coalesce(severe_weather_flag, 0)::INT AS severe_weather_flag, "
    "coalesce(games_count, 0)::INT AS games_count, coalesce(concerts_count, 0)::INT AS concerts_count, "
    "coalesce(city_events_count, 0)::INT AS city_events_count, "
    "coalesce(roadworks_flag, 0)::INT AS roadworks_flag, coalesce(school_zone_flag, 0)::INT AS school_zone_flag "
    "FROM daily d LEFT JOIN w ON w.site_id = d.site_id AND w.obs_date = d.date "
    "LEFT JOIN e ON e.site_id = d.site_id AND e.event_date = d.date"
)


def lead_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets 1, 7, 14 and 28 rows ahead per site-day."""
    return features.lead_target(_daily(spark, data_dir))


LEAD_TARGET_SQL = (
    "WITH " + DAILY_CTE + ", l AS (SELECT site_id, date, "
    + ", ".join(f"lead(total_volume, {h}) OVER (PARTITION BY site_id ORDER BY date) AS t{h}"
                for h in features.HORIZONS)
    + " FROM daily) "
    + " UNION ALL ".join(f"SELECT site_id, date, {h} AS horizon, t{h} AS target FROM l WHERE t{h} IS NOT NULL"
                         for h in features.HORIZONS)
)


def top_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's most correlated other site."""
    pairs = network.daily_correlation(_daily(spark, data_dir), strongest=True)
    return features.top_neighbor(pairs)


def holiday_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public holidays by rule, for all years around the counts."""
    return calendar.public_holidays(calendar.years_around(read_volumes(spark, data_dir)))


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much holidays, weather, events and roadworks raise or lower each site's traffic."""
    daily = _daily(spark, data_dir)
    return features.event_impact(daily, holiday_features(spark, data_dir), external_features(spark, data_dir))


EVENT_IMPACT_SQL = (
    "WITH total AS (SELECT site_id, date, total_volume FROM (" + LAG_FEATURES_SQL + ")), holiday AS ("
    + HOLIDAY_FEATURES_SQL + "), outside AS (" + EXTERNAL_FEATURES_SQL + "), days AS (SELECT site_id, isodow(date) AS weekday, "
    "total_volume, [" + ", ".join(f"CASE WHEN {c} > 0 THEN '{c}' END" for c in features.CONDITIONS) + "] AS conditions "
    "FROM total JOIN holiday USING (date) JOIN outside USING (site_id, date)), usual AS (SELECT site_id, weekday, "
    "median(total_volume) AS usual FROM days WHERE len(list_filter(conditions, lambda c: c IS NOT NULL)) = 0 GROUP BY ALL "
    "HAVING usual > 0) SELECT site_id, condition, count(*) AS n_days, sum(total_volume) / sum(usual) AS volume_ratio FROM "
    "(SELECT *, unnest(conditions) AS condition FROM days JOIN usual USING (site_id, weekday)) WHERE condition IS NOT NULL "
    "GROUP BY ALL"
)
