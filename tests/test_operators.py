"""Operators on small rows built here, checked against hand-computed values or brute force."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopcount.functions.columns import SLOT_COLUMNS
from loopcount.operators import aggregates, clusters, evaluation, features, quality
from loopcount.sources import archives, coords

D1 = dt.date(2025, 1, 15)


def wide(spark, rows):
    """Wide volume rows from (site, date, detector, region, slots-list or None) tuples."""
    data = []
    for site, day, det, region, slots in rows:
        vals = list(slots) if slots is not None else [None] * 96
        data.append((f"VSDATA_{day:%Y%m%d}.csv", site, day, det, *vals, region, 96, 0, 0))
    schema = ("source_file string, site_id long, date date, detector short, "
              + ", ".join(f"{c} short" for c in SLOT_COLUMNS)
              + ", region string, ct_records short, qt_volume_24hour int, ct_alarm_24hour short")
    return spark.createDataFrame(data, schema)


def test_detector_health_flags(spark):
    rows = [
        (1, D1, 1, "A", [0] * 96),            # dead detector
        (2, D1, 1, "A", [7] * 96),            # stuck on one value
        (3, D1, 1, "A", list(range(96))),     # healthy
        (3, D1, 2, "A", None),                # no readings: does not exist
    ]
    out = {r["site_id"]: r for r in aggregates.detector_health(wide(spark, rows)).collect()}
    assert out[1]["health_flag"] == "mostly_zero" and out[1]["zero_interval_pct"] == 1.0
    assert out[2]["health_flag"] == "stuck_pattern" and out[2]["stuck_score"] == 1.0
    assert out[3]["health_flag"] == "ok" and out[3]["detector_count"] == 1


def test_daily_volumes_peak_tie_and_empty_row(spark):
    slots = [0] * 96
    slots[8] = 10    # hour 2
    slots[40] = 10   # hour 10, same sum: the earlier hour wins
    rows = [(1, D1, 1, "A", slots), (1, D1, 2, "a ", None), (2, D1, 1, "B", None)]
    out = {r["site_id"]: r for r in aggregates.daily_volumes(wide(spark, rows)).collect()}
    assert out[1]["peak_hour"] == 2 and out[1]["peak_hour_volume"] == 10
    assert out[1]["total_volume"] == 20 and out[1]["detector_count"] == 2
    assert out[1]["region"] == "A"   # tie between 'A' and 'a ' goes to the smaller string
    assert (out[2]["total_volume"], out[2]["peak_hour"]) == (0, 0)


def test_hourly_profile_sums_to_one(spark):
    rows = [(1, D1, 1, "A", [i % 5 for i in range(96)]), (2, D1, 1, "A", [0] * 96)]
    out = {r["site_id"]: r["profile"] for r in aggregates.hourly_profile(wide(spark, rows)).collect()}
    assert math.isclose(sum(out[1]), 1.0)
    assert out[2] == [1 / 24] * 24


def daily_rows(spark, rows):
    return spark.createDataFrame(
        [(s, d, "R", v, 1, 0, 0) for s, d, v in rows],
        "site_id long, date date, region string, total_volume long, detector_count int, "
        "peak_hour int, peak_hour_volume long")


def test_impute_cluster_then_site_mean_half_even(spark):
    d = [D1 + dt.timedelta(days=i) for i in range(3)]
    daily = daily_rows(spark, [(1, d[0], 10), (1, d[2], 11), (2, d[0], 5), (2, d[1], 7), (2, d[2], 9),
                               (3, d[1], 5), (3, d[0], 2)])
    cl = spark.createDataFrame([(1, 0), (2, 0)], "site_id long, cluster_id int")
    out = {(r["site_id"], r["date"]): r for r in quality.impute_missing_days(daily, cl).collect()}
    # site 1 on d1: cluster 0 mean that day = 7 (only site 2 has a row)
    assert out[(1, d[1])]["total_volume"] == 7 and out[(1, d[1])]["detector_count"] == 0
    # site 3 has no cluster: its own mean 3.5 rounds half to even -> 4
    assert out[(3, d[2])]["total_volume"] == 4
    assert len(out) == 2


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    prof = rng.random((9, 24))
    labels = [0, 0, 0, 1, 1, 1, 2, 2, 2]
    profiles = spark.createDataFrame([(i, [float(x) for x in prof[i]]) for i in range(9)],
                                     "site_id long, profile array<double>")
    cl = spark.createDataFrame([(i, labels[i]) for i in range(9)], "site_id long, cluster_id int")
    got = {r["site_id"]: r["silhouette_score"]
           for r in clusters.silhouette_per_site(profiles, cl, block_sites=4).collect()}
    dist = np.sqrt(((prof[:, None, :] - prof[None, :, :]) ** 2).sum(-1))
    for i in range(9):
        own = [j for j in range(9) if labels[j] == labels[i] and j != i]
        a = dist[i, own].mean()
        b = min(dist[i, [j for j in range(9) if labels[j] == c]].mean() for c in {0, 1, 2} - {labels[i]})
        assert got[i] == pytest.approx((b - a) / max(a, b), abs=1e-9)


def test_regression_metrics_hand_values(spark):
    fc = spark.createDataFrame(
        [("m", 1, D1, 110.0, 100), ("m", 1, D1, 190.0, 200), ("m", 1, D1, 310.0, 300), ("m", 1, D1, 380.0, 400),
         ("z", 1, D1, 10.0, 0), ("z", 1, D1, 5.0, 0), ("z", 1, D1, 110.0, 100), ("z", 1, D1, 1.0, None)],
        "model_id string, site_id long, forecast_date date, predicted_volume float, actual_volume int")
    out = {r["model_id"]: r for r in evaluation.regression_metrics(fc).collect()}
    assert out["m"]["mae"] == pytest.approx(12.5)
    assert out["m"]["rmse"] == pytest.approx(math.sqrt(175))
    assert out["m"]["mape"] == pytest.approx(5.8333333)
    assert out["z"]["mape"] == pytest.approx(10.0) and out["z"]["n"] == 3


def test_holiday_flags(spark):
    hol = spark.createDataFrame([(dt.date(2025, 1, 1), "new year"), (dt.date(2025, 1, 10), "made up")],
                                "holiday_date date, holiday_name string")
    brk = spark.createDataFrame([(dt.date(2025, 1, 20), dt.date(2025, 1, 24), "b")],
                                "break_start date, break_end date, break_name string")
    dates = spark.createDataFrame([(dt.date(2025, 1, d),) for d in range(1, 32)], "date date")
    out = {r["date"].day: r for r in features.holiday_dimension(dates, hol, brk).collect()}
    assert out[1]["is_public_holiday"] == 1 and out[2]["is_day_after_public_holiday"] == 1
    assert out[13]["is_bridge_day"] == 1          # Monday after a Friday holiday
    assert out[9]["is_day_before_public_holiday"] == 1
    assert out[22]["is_school_holiday"] == 1 and out[25]["is_school_holiday"] == 0
    assert out[25]["is_term_start_week"] == 1 and out[31]["is_term_start_week"] == 1
    assert out[19]["is_term_end_week"] == 1 and out[18]["is_term_end_week"] == 0


def test_archive_name_parsing(spark):
    names = ["Signal_Volumes_January_2025.zip", "signal_volumes_202503.zip", "signal_volumes_2024.zip",
             "notes.zip", "MAY_june_2024.zip"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["p"] for r in df.select("n", archives.period_of(F.col("n")).alias("p")).collect()}
    assert got == {names[0]: "2025-01", names[1]: "2025-03", names[2]: "2024", names[3]: None,
                   names[4]: "2024-05"}
    files = ["VSDATA_20250115.csv", "vsdata_20250230.csv", "VSDATA_2025011.csv", "VSDATA_20250115.csv.bak"]
    df = spark.createDataFrame([(n,) for n in files], "n string")
    got = {r["n"]: r["d"] for r in df.select("n", archives.csv_date_of(F.col("n")).alias("d")).collect()}
    assert got == {files[0]: D1, files[1]: None, files[2]: None, files[3]: D1}


def test_coordinate_parsing_and_first_row_wins(spark):
    # made-up coordinate rows for the test, including malformed ones
    raw = spark.createDataFrame(
        [("﻿10", " -35.1 ", "149.2", " Elm St "), ("11", "-35,2", "149.3", "x"), ("", "-35", "149", "y"),
         ("12", "-35.3", "14a", "z"), ("10", "-1.0", "2.0", "later copy"), ("13", "-35.4", "149.4", "  ")],
        "site_no string, latitude string, longitude string, site_name string")
    parsed = {r["site_id"]: r for r in coords.read_site_coords(raw).collect() if r["site_id"] != 10}
    assert set(parsed) == {13} and parsed[13]["site_name"] is None
    sites = spark.createDataFrame([(10, "A", None, None, None), (11, "A", None, None, None)],
                                  "site_id long, region string, latitude double, longitude double, "
                                  "intersection_name string")
    out = {r["site_id"]: r for r in coords.geocode_sites(sites, raw).collect()}
    assert out[10]["latitude"] == -35.1 and out[10]["intersection_name"] == "Elm St" and out[10]["matched"] == 1
    assert out[11]["matched"] == 0 and out[11]["latitude"] is None


def test_rolling_cv_folds_cover_rows(spark):
    days = [D1 + dt.timedelta(days=i) for i in range(30)]
    daily = daily_rows(spark, [(s, d, 1) for s in (1, 2, 3, 4) for d in days])
    folds = evaluation.rolling_cv_folds(daily)
    n, t = 120, 24
    counts = {(r["fold"], r["role"]): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    for f in range(1, 5):
        assert counts[(f, "test")] == t
        assert counts[(f, "train")] == n - (5 - f) * t


def test_encode_with_precomputed_vocabularies(spark):
    feats = spark.createDataFrame(
        [(1, D1, 5, "B", 1, 2, 1, 3.0), (1, D1, 6, None, 2, 2, 1, None), (2, D1, 7, "Z", 3, 2, 1, 1.0)],
        "site_id long, date date, total_volume long, region string, day_of_week int, month int, "
        "quarter int, lag_1 double")
    train = feats.where(F.col("region").isNull() | (F.col("region") == "B"))
    a = features.encode_features(feats, train).orderBy("total_volume").collect()
    b = features.encode_features(feats, None, vocabularies=features.category_vocabularies(train)) \
        .orderBy("total_volume").collect()
    assert a == b
    assert [r["region"] for r in a] == [0, 1, -1]   # 'B', NULL as 'missing', unseen 'Z'
