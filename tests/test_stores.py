"""Tables that are written in place, streams of archives, and reports on detectors and days."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopcount.operators import calendar, quality
from loopcount.functions.columns import EXPECTED_HEADER, SLOT_COLUMNS
from loopcount.plans import modelling, serving, sources
from loopcount.sources import ingest, model_tables
from loopcount.streaming import ingest_stream
from tests.test_archives import LOADED, delivered, state


def forecast(model, site, day, predicted, actual):
    return (1, model, site, dt.date(2025, 1, day), 1, predicted, None, None, actual, dt.datetime(2025, 1, 1))


def test_one_model_is_replaced_and_others_stay(spark, tmp_path):
    path, schema = f"file:{tmp_path}/t", "model_id string, v int"

    def table(*rows):
        return spark.createDataFrame(rows, schema)

    def stored():
        return sorted(tuple(r) for r in model_tables.stored_rows(spark, path, schema).collect())

    first = table(("1", 1), ("1", 1), ("2", 5))
    model_tables.replace_for_model(first, first, path)
    others = {f: f.stat().st_mtime_ns for f in (tmp_path / "t/rows/model=2").rglob("*.parquet")}
    for _ in range(2):
        model_tables.replace_for_model(table(("1", 7), ("2", 9)), table(("1", 0)), path)
        assert stored() == [("1", 7), ("2", 5)]
    assert others == {f: f.stat().st_mtime_ns for f in (tmp_path / "t/rows/model=2").rglob("*.parquet")}

    # A run that was stopped before it wrote the number of its version.
    table(("1", 100)).selectExpr("*", "'1' AS model", "4L AS version").write.mode("append").partitionBy(
        "model", "version").parquet(f"{path}/rows")
    assert stored() == [("1", 7), ("2", 5)]
    model_tables.replace_for_model(table(("1", 8)), table(("1", 0)), path)
    assert stored() == [("1", 8), ("2", 5)]
    model_tables.replace_for_model(first.where("false"), table(("1", 0)), path)
    assert stored() == [("2", 5)]


def test_known_totals_reach_stored_forecasts_and_metrics(spark, tmp_path):
    rows = [forecast("old", 1, 1, 10.0, None), forecast("new", 1, 1, 10.0, None), forecast("new", 1, 1, 10.0, None),
            forecast("new", 1, 2, 10.0, 0), forecast("new", 2, 1, 10.0, None), forecast("none", 2, 9, 1.0, 4)]
    log = spark.createDataFrame(rows, serving.FORECAST_SCHEMA)
    daily = spark.createDataFrame([(1, dt.date(2025, 1, 1), 20), (1, dt.date(2025, 1, 2), 30)],
                                  "site_id long, date date, total_volume long")
    store = f"file:{tmp_path}/forecasts"
    model_tables.replace_for_model(log, log, store)
    for _ in range(2):
        filled = serving.backfill_stored(spark, store, daily)
        assert sorted((r.model_id, r.site_id, r.forecast_date.day, r.actual_volume or -1) for r in filled.collect()) == [
            ("new", 1, 1, 20), ("new", 1, 1, 20), ("new", 1, 2, -1), ("new", 2, 1, -1), ("none", 2, 9, 4), ("old", 1, 1, 20)]
    assert not (tmp_path / "forecasts/rows/model=none/version=2").exists()

    runs = spark.createDataFrame([("old", dt.datetime(2025, 1, 1)), ("new", dt.datetime(2025, 1, 2)),
                                  ("untried", dt.datetime(2025, 1, 3))], "model_id string, trained_at timestamp")
    for _ in range(2):
        scores = serving.score_current_model(log, runs, daily, f"file:{tmp_path}/scores")
        assert [tuple(r) for r in scores.collect()] == [("new", 1, 10.0, 10.0, 50.0, 2)]
    assert serving.score_current_model(log, runs.where("false"), daily, f"file:{tmp_path}/scores").count() == 1


def test_archives_arrive_one_by_one(spark, delivered, tmp_path):
    folder, store = tmp_path / "in", f"file:{tmp_path}/store"
    folder.mkdir()
    files = sorted(delivered.collect(), key=lambda r: r.zip_name)
    (folder / "empty.zip").write_bytes(b"")  # nothing to load in the first batch
    assert ingest_stream.stream_archives(spark, f"file:{folder}", store).count() == 0
    for file in files[:2]:
        (folder / file.zip_name).write_bytes(file.content)
    ingest_stream.stream_archives(spark, f"file:{folder}", store)
    for file in files[2:]:
        (folder / file.zip_name).write_bytes(file.content)
    ingest_stream.stream_archives(spark, f"file:{folder}", store)
    assert set(state(spark, store)[0]) == set(LOADED)


def test_stream_goes_on_after_a_batch_without_loadable_files(spark, tmp_path):
    arrivals, out = f"file:{tmp_path}/arrivals", f"file:{tmp_path}/out"
    schema = ("source_zip string, inner_zip string, entry_name string, header array<string>, entry_bytes long, "
              "modified_at timestamp")
    volumes = spark.createDataFrame([("VSDATA_20240101.csv", 5)], "source_file string, v long")
    for name in ("readme.txt", "VSDATA_20240101.csv"):
        row = ("VSDATA_202401.zip", None, name, EXPECTED_HEADER, 1, dt.datetime(2024, 2, 1))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(arrivals)
        kind = spark.read.parquet(arrivals).schema
        found = ingest_stream.stream_ingest(spark, arrivals, kind, volumes, out)
        assert found.count() == (name != "readme.txt")


def test_sites_keep_coordinates_after_a_rebuild(spark, delivered, tmp_path):
    store = f"file:{tmp_path}/store"
    ingest.load_archives(delivered, store)
    volumes = sources.volumes_from_raw(ingest.stored_volumes(spark, store))
    sources.rebuild_tables(volumes, store)
    site = volumes.first().site_id
    given = spark.createDataFrame([(str(site), "-37.5", "145.0", "A St", 1)],
                                  "site_no string, latitude string, longitude string, site_name string, row_order int")
    assert sources.geocode_stored_sites(spark, store, given) == 1
    assert sources.geocode_stored_sites(spark, store, given) == 0
    sources.rebuild_tables(volumes, store)
    kept = sources.stored_sites(spark, store).where(F.col("site_id") == site).first()
    assert (kept.latitude, kept.longitude, kept.intersection_name) == (-37.5, 145.0, "A St")
    assert kept.detector_count > 0 and kept.first_seen is not None


def test_holidays_by_rule(spark):
    """Dates of 2021 (weekend at Christmas), 2022 and 2011 (Easter Monday on 25 April)."""
    years = spark.createDataFrame([(2021,), (2022,), (2011,), (2022,), (None,)], "year int")
    found = {str(r.holiday_date): r.is_substitute for r in calendar.public_holidays(years).collect()}
    in_2022 = {d[5:]: s for d, s in found.items() if d[:4] == "2022"}
    assert in_2022 == {"01-01": 0, "01-03": 1, "01-26": 0, "03-14": 0, "04-15": 0, "04-16": 0, "04-17": 0, "04-18": 0,
                       "04-25": 0, "06-13": 0, "09-30": 0, "11-01": 0, "12-25": 0, "12-26": 0, "12-27": 1}
    assert {d[5:] for d, s in found.items() if s and d[:4] == "2021"} == {"12-27", "12-28"}
    assert found["2021-04-04"] == 0 and found["2011-04-25"] == 0 and sum(d[:4] == "2011" for d in found) == 14
    days = spark.createDataFrame([(dt.date(2024, 5, 1),), (dt.date(2025, 5, 1),)], "date date")
    assert sorted(r.year for r in calendar.years_around(days).collect()) == [2023, 2024, 2025, 2026]
    assert calendar.public_holidays(calendar.years_around(days.limit(0))).count() == 0


def test_outages_of_a_detector(spark):
    counts = {1: 5, 2: 0, 3: None, 6: -1, 7: 4, 8: 4, 10: 0}  # day of the month: what its only slot counted
    rows = [(1, 1, dt.date(2025, 1, d), n) for d, n in counts.items()] * 2 + [(1, 2, dt.date(2025, 1, 1), 0)]
    volumes = spark.createDataFrame(rows, "site_id long, detector short, date date, v00 short").select(
        "*", *[F.lit(None).cast("short").alias(c) for c in SLOT_COLUMNS[1:]])
    found = {(r.detector, r.start_date.day, r.end_date.day, r.n_days, r.n_missing_days)
             for r in quality.detector_outages(volumes).collect()}
    assert found == {(1, 2, 6, 5, 2), (1, 9, 10, 2, 1), (2, 1, 1, 1, 0)}


def test_deployment_copy(spark, sf_mid, tmp_path):
    daily = sources.export_recent(spark, sf_mid, f"file:{tmp_path}/copy")
    last = spark.read.parquet(f"{sf_mid}/detector_volumes.parquet").agg(F.max("qt_interval_count")).first()[0]
    assert daily.agg(F.min("date")).first()[0] >= last - dt.timedelta(days=180)
    assert {p.name for p in (tmp_path / "copy").iterdir()} == {
        "sites", "clusters", "models", "forecasts", "site_metrics", "correlations", "daily"}
    members = spark.read.parquet(f"file:{tmp_path}/copy/clusters")
    assert members.count() == members.select("site_id").distinct().count() > 0


def test_dashboard_answers_as_json(spark, sf_mid, tmp_path):
    written = {r.output: r.n_rows for r in modelling.export_site_json(spark, sf_mid, f"file:{tmp_path}/json").collect()}
    assert set(written) == {"sites", "models", "metrics", "forecasts", "overview", "clusters", "correlations", "site"}
    assert written["overview"] == 1 and written["site"] <= written["sites"]
