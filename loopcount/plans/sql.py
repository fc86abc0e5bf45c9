"""Shared pieces of the SQL statements that state each job's result; the tests run them on DuckDB.

Each job module keeps its own full query text next to its code; these are the
common table expressions those texts start from, written against the stored
table names (``detector_volumes``, ``forecast_log``, ...).
"""

from __future__ import annotations

HOURS = range(24)


def _hour_expr(h: int) -> str:
    return " + ".join(f"coalesce(v{4 * h + k:02d}, 0)::BIGINT" for k in range(4))


# Per wide row: keys, region and the 24 hourly sums h00..h23.
ROW_HOURS_CTE = (
    "row_hours AS (SELECT nb_scats_site AS site_id, qt_interval_count AS date, "
    "nb_detector AS detector, nm_region AS region, "
    + ", ".join(f"{_hour_expr(h)} AS h{h:02d}" for h in HOURS)
    + " FROM detector_volumes)"
)

_HOUR_LIST = "[" + ", ".join(f"h{h:02d}" for h in HOURS) + "]"

# The daily table: one row per site-day, as the daily_volumes job builds it.
DAILY_CTE = (
    ROW_HOURS_CTE + ", "
    "daily_hours AS (SELECT site_id, date, "
    + ", ".join(f"sum(h{h:02d}) AS h{h:02d}" for h in HOURS)
    + ", count(DISTINCT detector)::INT AS detector_count FROM row_hours GROUP BY site_id, date), "
    "daily_region_counts AS (SELECT site_id, date, region, count(*) AS c "
    "FROM row_hours GROUP BY site_id, date, region), "
    "daily_region AS (SELECT site_id, date, first(region ORDER BY c DESC, region) AS region "
    "FROM daily_region_counts GROUP BY site_id, date), "
    "daily AS (SELECT d.site_id, d.date, r.region, "
    "(" + " + ".join(f"h{h:02d}" for h in HOURS) + ")::BIGINT AS total_volume, "
    "d.detector_count, "
    f"(list_position({_HOUR_LIST}, list_max({_HOUR_LIST})) - 1)::INT AS peak_hour, "
    f"list_max({_HOUR_LIST})::BIGINT AS peak_hour_volume "
    "FROM daily_hours d JOIN daily_region r USING (site_id, date))"
)

# Per site: mean hourly sums over its site-days, as a 24-element share list.
PROFILE_CTE = (
    DAILY_CTE + ", "
    "site_hour_means AS (SELECT site_id, "
    + ", ".join(f"avg(h{h:02d}) AS m{h:02d}" for h in HOURS)
    + " FROM daily_hours GROUP BY site_id), "
    "profiles AS (SELECT site_id, CASE WHEN ("
    + " + ".join(f"m{h:02d}" for h in HOURS)
    + ") = 0 THEN list_transform(range(24), lambda x: 1.0 / 24) ELSE ["
    + ", ".join(f"m{h:02d} / (" + " + ".join(f"m{k:02d}" for k in HOURS) + ")" for h in HOURS)
    + "] END AS profile FROM site_hour_means)"
)
