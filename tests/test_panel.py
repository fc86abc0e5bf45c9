"""Panel jobs against their SQL statements, on the mid scale and the odd tables."""

import pytest

from loopcount.operators import aggregates
from loopcount.plans import panel
from loopcount.sources.tables import read_volumes
from tests.oracle import assert_same

CASES = [
    (panel.daily_volumes, panel.DAILY_VOLUMES_SQL),
    (panel.readings_long, panel.READINGS_LONG_SQL),
    (panel.readings_wide, panel.READINGS_WIDE_SQL),
    (panel.hour_sums, panel.HOUR_SUMS_SQL),
    (panel.hourly_volumes, panel.HOURLY_VOLUMES_SQL),
    (panel.site_dimension, panel.SITE_DIMENSION_SQL),
    (panel.hourly_profile, panel.HOURLY_PROFILE_SQL),
    (panel.detector_health, panel.DETECTOR_HEALTH_SQL),
    (panel.site_calendar_grid, panel.SITE_CALENDAR_GRID_SQL),
    (panel.missing_days, panel.MISSING_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_panel_job_matches_sql(spark, request, job, sql, where):
    data_dir = request.getfixturevalue(where)
    large = job in (panel.readings_long, panel.hourly_volumes)
    n = assert_same(job(spark, data_dir), sql, data_dir, rel=1e-9, abs_=1e-9, large=large)
    assert n > 0


def test_readings_travel_once_and_as_wide_rows(spark, sf_small, capsys):
    panel.readings_wide(spark, sf_small).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_hourly_records_are_added_up_in_parts_of_bounded_size(spark, sf_small, monkeypatch):
    monkeypatch.setattr(aggregates, "HOURLY_ROWS_PER_TASK", 100, raising=False)
    volumes = read_volumes(spark, sf_small)
    parts = aggregates.hourly_volumes(volumes).rdd.getNumPartitions()
    assert parts == volumes.count() // 100 + 1


def test_readings_are_compiled_with_default_settings(spark, sf_small):
    """Spark compiles no plan whose rows have more columns than ``maxFields``, 100 unless set otherwise."""
    ours = spark.conf.get("spark.sql.codegen.maxFields")
    spark.conf.set("spark.sql.codegen.maxFields", "100")
    try:
        plan = panel.readings_long(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.codegen.maxFields", ours)
    generators = [line for line in plan.splitlines() if "Generate posexplode" in line]
    assert generators and all("*(" in line for line in generators)
