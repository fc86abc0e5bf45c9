"""Small rows made up for the tests that each could break one rule of an operator."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopcount.operators import clusters, dashboard, evaluation, features
from loopcount.sources import archives, coords
from loopcount.sources.tables import read_forecast_log, read_model_runs
from loopcount.streaming import ingest_stream


def test_coordinates_with_tabs_and_ids_beyond_64_bits(spark):
    raw = spark.createDataFrame(
        [("\t12 ", " 1.5\t", "2", "\tMain\t"), ("9" * 25, "1", "2", "x"), ("﻿ 7", "1", "-2.", " "),
         ("8", "1,5", "2", "x"), (None, "1", "2", "x")],
        "site_no string, latitude string, longitude string, site_name string")
    assert [tuple(r) for r in coords.read_site_coords(raw).collect()] == [(12, 1.5, 2.0, "Main"), (7, 1.0, -2.0, None)]


def test_header_names_are_trimmed_of_any_white_space(spark):
    header = ["﻿" + archives.EXPECTED_HEADER[0] + "\t", *archives.EXPECTED_HEADER[1:-1],
              " " + archives.EXPECTED_HEADER[-1] + "\r"]
    listing = spark.createDataFrame([("a.zip", None, "x.csv", header), ("a.zip", None, "y.csv", ["odd"])],
                                    "source_zip string, inner_zip string, entry_name string, header array<string>")
    assert {r.entry_name: r.valid for r in archives.validate_header(listing).collect()} == {
        "x.csv": True, "y.csv": False}


SITES = "site_id long, region string, latitude double, longitude double, intersection_name string"


def test_site_features_keep_missing_names(spark):
    sites = spark.createDataFrame([(1, "A", 1.0, 2.0, None), (2, "A", None, 2.0, "x")], SITES)
    feature, = [json.loads(r.feature) for r in dashboard.sites_geojson(sites).collect()]
    assert feature["properties"] == {"site_id": 1, "region": "A", "name": None}
    assert feature["geometry"] == {"type": "Point", "coordinates": [2.0, 1.0]}


@pytest.fixture(scope="module")
def edges(spark):
    rows = [(1, 2, 0.9, 0.9, 15), (2, 3, 0.8, 0.9, -15), (1, 3, 0.95, 1.0, 0), (3, 4, 0.81, 0.9, 45),
            (10, 11, 0.7, 0.9, 0)]
    return spark.createDataFrame(
        rows, "site_a long, site_b long, pearson_daily double, cosine_hourly double, lag_minutes int")


def test_pairs_with_coordinates(spark, edges):
    sites = spark.createDataFrame([(i, "A", float(i), None if i == 4 else 0.0, None) for i in range(1, 5)], SITES)
    listed = dashboard.correlation_list(edges, sites).collect()
    assert [(r.position, r.site_a, r.site_b, r.lat_b) for r in listed] == [
        (1, 1, 3, 3.0), (2, 1, 2, 2.0), (3, 3, 4, 4.0), (4, 2, 3, 3.0)]
    assert dashboard.site_search(sites.na.fill({"intersection_name": "Main St"}), "main").count() == 4


def test_site_metrics_in_the_order_of_any_error(spark, sf_mid):
    # Actuals made up for the test: off by 0 to 18 percent, depending on site and day.
    forecasts = read_forecast_log(spark, sf_mid).withColumn("actual_volume", F.expr(
        "cast(predicted_volume * (1 + pmod(hash(site_id, forecast_date), 10) / 50) as int)"))
    tables = forecasts, read_model_runs(spark, sf_mid)
    for error in ("mae", "rmse", "mape"):
        rows = dashboard.model_site_metrics(*tables, limit=None, by=error).orderBy("position").collect()
        values = [r[error] for r in rows if r[error] is not None]
        assert values and values == sorted(values)


def test_site_choice_has_no_cap(spark):
    first = dt.date(2024, 1, 1)
    rows = spark.range(520).selectExpr(
        "id AS site_id", "explode(sequence(date'2024-01-01', date'2024-01-03')) AS date", "10 AS total_volume")
    assert rows.first().date == first
    assert evaluation.select_sites(rows, min_days=3).count() == 520
    assert evaluation.select_sites(rows, min_days=3, top=5).count() == 5


def test_top_neighbour_and_cluster_means(spark):
    pairs = spark.createDataFrame([(1, 2, 0.5, 200), (1, 3, 0.9, 200), (2, 3, 0.5, 200)],
                                  "site_a long, site_b long, pearson_daily double, n_overlap_days long")
    assert {r.site_id: r.neighbor_id for r in features.top_neighbor(pairs).collect()} == {1: 3, 2: 1, 3: 1}
    daily = spark.createDataFrame([(s, dt.date(2024, 1, d), s * 10 + d) for s in (1, 2, 3) for d in (1, 2)],
                                  "site_id long, date date, total_volume long")
    members = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "site_id long, cluster_id int")
    means = {(r.cluster_id, r.date.day): (r.cluster_mean_volume, r.cluster_lag_1)
             for r in features.cluster_daily_mean(daily, members).collect()}
    assert means == {(0, 1): (16.0, None), (0, 2): (17.0, 16.0), (1, 1): (31.0, None), (1, 2): (32.0, 31.0)}
    scores = spark.createDataFrame([(1, 0.5), (2, 0.25)], "site_id long, silhouette_score double")
    assert {tuple(r) for r in clusters.cluster_summary(members, scores, daily).collect()} == {
        (0, 2, 0.375, 17.0), (1, 1, None, 32.0)}


def test_stream_loads_each_name_once_and_resumes(spark, tmp_path):
    """The same name arrives again, in a later batch and after a restart."""
    header = archives.EXPECTED_HEADER
    schema = ("source_zip string, inner_zip string, entry_name string, header array<string>, "
              "entry_bytes long, modified_at timestamp")
    volumes = spark.createDataFrame([("VSDATA_20240101.csv", 5), ("VSDATA_20240102.csv", 6)],
                                    "source_file string, v long")
    arrivals, out = f"file:{tmp_path}/arrivals", f"file:{tmp_path}/out"

    def arrive(*days):
        rows = [("VSDATA_202401.zip", None, f"VSDATA_2024010{d}.csv", header, 1, dt.datetime(2024, 2, d)) for d in days]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arrivals)

    arrive(1)
    arrive(1, 2)
    kind = spark.read.parquet(arrivals).schema
    first = ingest_stream.stream_ingest(spark, arrivals, kind, volumes, out)
    assert sorted(r.csv_filename for r in first.collect()) == ["VSDATA_20240101.csv", "VSDATA_20240102.csv"]
    arrive(2, 3)
    again = ingest_stream.stream_ingest(spark, arrivals, kind, volumes, out)
    assert sorted((r.csv_filename[-5], r.row_count) for r in again.collect()) == [("1", 1), ("2", 1), ("3", 0)]


def test_cluster_shapes(spark):
    peaked = [0.0] * 24
    peaked[7], peaked[17], peaked[18] = 0.2, 0.4, 0.4
    profiles = spark.createDataFrame([(0, peaked), (3, [0.0] * 24)], "cluster_id int, profile array<double>")
    shapes = {r.cluster_id: tuple(r)[1:] for r in clusters.profile_shape(profiles).collect()}
    assert shapes == {0: (pytest.approx(0.2), pytest.approx(0.8), 17), 3: (None, None, 0)}
    hours = {r.hour: r for r in clusters.profile_by_hour(profiles).collect()}
    assert len(hours) == 24 and (hours[7].c0, hours[7].c3, hours[7].c1) == (20.0, 0.0, None)


def test_pages_of_a_cluster_and_a_site(spark):
    sites = spark.createDataFrame([(1, "A", 1.0, 2.0, "x"), (2, "A", None, None, None), (3, "B", 1.0, 1.0, None)], SITES)
    members = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "site_id long, cluster_id int")
    scores = spark.createDataFrame([(1, 0.5)], "site_id long, silhouette_score double")
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), 10 * d, 8, d) for d in (3, 1, 2)] + [(3, dt.date(2024, 1, 1), 7, 8, 1)],
        "site_id long, date date, total_volume long, peak_hour int, peak_hour_volume long")
    assert {tuple(r) for r in clusters.cluster_detail(members, scores, daily, 1).collect()} == {
        (1, 20.0, 0.5), (2, None, None)}
    profiles = spark.createDataFrame([(1, [1.0])], "site_id long, profile array<double>")
    page, = dashboard.site_detail(sites, members, daily, profiles, 1, days=2).collect()
    assert (page.cluster_id, [r.total_volume for r in page.recent], page.profile) == (1, [20, 30], [1.0])
    page, = dashboard.site_detail(sites, members, daily, profiles, 2).collect()
    assert (page.recent, page.profile) == ([], None)
    assert dashboard.site_detail(sites, members, daily, profiles, 9).count() == 0

    runs = spark.createDataFrame([(None,), (4.5,)], "test_mape double")
    total = dashboard.overview_stats(sites, members, daily, scores, runs, scores.where("false")).first()
    assert tuple(total) == (3, 2, 3, 4, dt.date(2024, 1, 1), dt.date(2024, 1, 3), 1, 2, 4.5, 0)


def test_lines_between_sites(spark):
    pairs = spark.createDataFrame(
        [(1, 2, 0.9, 1.0, 2.0, 3.0, 4.0), (1, 3, 0.9, 1.0, 2.0, None, 4.0)],
        "site_a long, site_b long, pearson_daily double, lat_a double, lon_a double, lat_b double, lon_b double")
    feature, = [json.loads(r.feature) for r in dashboard.pairs_geojson(pairs).collect()]
    assert feature == {"type": "Feature", "properties": {"site_a": 1, "site_b": 2, "pearson_daily": 0.9},
                       "geometry": {"type": "LineString", "coordinates": [[2.0, 1.0], [4.0, 3.0]]}}
