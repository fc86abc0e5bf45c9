"""Read-only summaries a dashboard shows: sites, models, forecasts, network.

Each is a small DataFrame query over the result tables. Facts are reduced
per site before they meet the site table, and top-k reports sort only after
filtering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopcount.functions.columns import accuracy_badge, mape_rating
from loopcount.operators.evaluation import site_metrics

MAPE_BANDS = [("0-2", 0.0, 2.0), ("2-4", 2.0, 4.0), ("4-6", 4.0, 6.0), ("6-8", 6.0, 8.0),
              ("8-10", 8.0, 10.0), ("10+", 10.0, None)]


def latest_model(model_runs: DataFrame) -> DataFrame:
    """The most recently trained model (ties to the largest model id)."""
    best = model_runs.agg(F.max_by(F.struct("model_id", "trained_at"),
                                   F.struct("trained_at", "model_id")).alias("m"))
    return best.select("m.model_id", "m.trained_at")


def current_model_id(model_runs: DataFrame, forecasts: DataFrame) -> Column:
    """Scalar: the newest model that has forecasts (ties to the largest id)."""
    with_fc = model_runs.join(forecasts.select("model_id").distinct(), "model_id", "left_semi")
    return with_fc.agg(F.max_by("model_id", F.struct("trained_at", "model_id"))).scalar()


def site_forecasts(forecasts: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Forecasts of the current model, one row per (site, day, horizon).

    Exact repeats collapse; differing rows of a key resolve to the latest
    created_at, then the largest predicted volume.
    """
    model = current_model_id(model_runs, forecasts)
    mine = forecasts.where(F.col("model_id") == model)
    vals = F.struct("predicted_volume", "prediction_lower", "prediction_upper", "actual_volume")
    picked = mine.groupBy("model_id", "site_id", "forecast_date", "horizon_days").agg(
        F.max_by(vals, F.struct("created_at", "predicted_volume")).alias("v"))
    return picked.select("model_id", "site_id", "forecast_date", "horizon_days",
                         "v.predicted_volume", "v.prediction_lower", "v.prediction_upper",
                         "v.actual_volume")


def forecast_accuracy(current_forecasts: DataFrame) -> DataFrame:
    """Per site: mean relative error where the actual is known and not 0, with a badge."""
    known = current_forecasts.where(F.col("actual_volume").isNotNull() & (F.col("actual_volume") != 0))
    rel = F.abs(F.col("predicted_volume").cast("double") - F.col("actual_volume")) / F.col("actual_volume")
    per_site = known.groupBy("site_id").agg(F.avg(rel).alias("mean_rel_error"))
    return per_site.select("site_id", "mean_rel_error", accuracy_badge(F.col("mean_rel_error")).alias("badge"))


def model_list(model_runs: DataFrame) -> DataFrame:
    """The model registry, newest first, with accuracy (100 - MAPE) and rating.

    The registry holds one row per trained model, a small table, so one
    ordering window over it is cheap.
    """
    w = Window.orderBy(F.col("trained_at").desc(), F.col("model_id").asc())
    mape = F.col("test_mape")
    return model_runs.select(
        F.row_number().over(w).cast("int").alias("position"),
        "model_id", "model_type", "scope", "test_mae", "test_rmse", "test_mape", "trained_at",
        (F.lit(100.0) - mape.cast("double")).alias("accuracy"),
        mape_rating(mape).alias("rating"))


def current_site_metrics(forecasts: DataFrame, model_runs: DataFrame) -> DataFrame:
    """site_metrics restricted to the current model (all sites)."""
    model = current_model_id(model_runs, forecasts)
    return site_metrics(forecasts.where(F.col("model_id") == model)).drop("model_id")


def interval_coverage(forecasts: DataFrame) -> DataFrame:
    """Per model and horizon: how often the actual fell inside, below or above the bounds.

    Counts rows with an actual and both bounds; ``mean_width`` is the bounds' mean distance.
    """
    low, high, seen = (F.col(c).cast("double") for c in
                       ("prediction_lower", "prediction_upper", "actual_volume"))
    known = seen.isNotNull() & ~F.isnan(F.coalesce(low, F.lit(float("nan")))) \
        & ~F.isnan(F.coalesce(high, F.lit(float("nan"))))

    def share(condition):
        return F.avg(F.when(condition, 1.0).otherwise(0.0))

    return forecasts.where(known).groupBy("model_id", "horizon_days").agg(
        F.count("*").alias("n"), share((low <= seen) & (seen <= high)).alias("inside"),
        share(seen < low).alias("below"), share(seen > high).alias("above"),
        F.avg(high - low).alias("mean_width"))


def model_site_metrics(forecasts: DataFrame, model_runs: DataFrame, limit: int | None = 500,
                       by: str = "mae") -> DataFrame:
    """Per-site errors of the current model by mae, rmse or mape (NULLs last, then site), first ``limit`` or all."""
    m = current_site_metrics(forecasts, model_runs)
    order = [F.col(by).asc_nulls_last(), F.col("site_id").asc()]
    top = m if limit is None else m.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "site_id", "mae", "rmse", "mape", "n_test_days")


def best_sites(forecasts: DataFrame, model_runs: DataFrame, k: int = 5) -> DataFrame:
    """The k sites with the smallest MAE under the current model."""
    m = model_site_metrics(forecasts, model_runs).where(F.col("mae").isNotNull())
    return m.where(F.col("position") <= k).select("position", "site_id", "mae")


def mape_histogram(forecasts: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Sites of the current model per error band; all six bands, empty ones included.

    One aggregate row with a count per band, then unstacked to six rows.
    """
    m = current_site_metrics(forecasts, model_runs).where(F.col("mape").isNotNull())
    mape = F.col("mape")
    counts = []
    for i, (_, lo, hi) in enumerate(MAPE_BANDS):
        cond = mape >= lo if hi is None else (mape >= lo) & (mape < hi)
        counts.append(F.count_if(cond).alias(f"b{i}"))
    row = m.agg(*counts)
    stack = "stack(6, " + ", ".join(f"'{name}', b{i}" for i, (name, _, _) in enumerate(MAPE_BANDS)) + \
        ") AS (band, n_sites)"
    return row.selectExpr(stack)


def mape_summary(forecasts: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Mean, upper median, count at or under 5 % and total, over the current model's site MAPEs.

    The per-site table is one row per site; its sorted values form one array
    for the median pick.
    """
    m = current_site_metrics(forecasts, model_runs).where(F.col("mape").isNotNull())
    agg = m.agg(F.avg("mape").alias("mean_mape"),
                F.sort_array(F.collect_list("mape")).alias("v"),
                F.count_if(F.col("mape") <= 5).alias("n_within_5"),
                F.count("*").alias("n_sites"))
    median = F.when(F.col("n_sites") > 0, F.get(F.col("v"), (F.col("n_sites") / 2).cast("int")))
    return agg.select("mean_mape", median.alias("median_mape"), "n_within_5", "n_sites")


def site_list(sites: DataFrame, clusters: DataFrame, daily: DataFrame) -> DataFrame:
    """Every site with region, coordinates, cluster and mean daily volume (whole number).

    The daily table is reduced per site before joining; mean 0 or no rows
    give NULL.
    """
    avg = daily.groupBy("site_id").agg(F.avg("total_volume").alias("m"))
    out = (sites.select("site_id", "region", "latitude", "longitude", "intersection_name")
           .join(clusters.select("site_id", F.col("cluster_id").cast("int")), "site_id", "left")
           .join(avg, "site_id", "left"))
    return out.select("site_id", "region", "latitude", "longitude", "intersection_name", "cluster_id",
                      F.when(F.col("m") != 0, F.round("m", 0)).alias("avg_daily_volume"))


def last_n_days(daily: DataFrame, n: int = 30) -> DataFrame:
    """Each site's latest n daily rows (a per-site top-k)."""
    w = Window.partitionBy("site_id").orderBy(F.col("date").desc())
    return (daily.select("site_id", "date", "total_volume", "peak_hour", "peak_hour_volume",
                         F.row_number().over(w).alias("rn"))
            .where(F.col("rn") <= n).drop("rn"))


def site_detail(sites: DataFrame, clusters: DataFrame, daily: DataFrame, profiles: DataFrame,
                site_id: int, days: int = 90) -> DataFrame:
    """One site's page in one nested row: attributes, its latest days ascending, its profile.

    No row when the site is unknown. Only the one site's rows are read.
    """
    one = sites.where(F.col("site_id") == site_id)
    recent = (last_n_days(daily.where(F.col("site_id") == site_id), days)
              .groupBy("site_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "date", "total_volume", "peak_hour", "peak_hour_volume"))).alias("recent")))
    return (one.join(clusters.select("site_id", F.col("cluster_id").cast("int")), "site_id", "left")
            .join(recent, "site_id", "left")
            .join(profiles.where(F.col("site_id") == site_id).select("site_id", "profile"), "site_id", "left")
            .select("site_id", "region", "latitude", "longitude", "intersection_name", "cluster_id",
                    F.coalesce("recent", F.array().cast(
                        "array<struct<date:date,total_volume:bigint,peak_hour:int,peak_hour_volume:bigint>>"))
                    .alias("recent"),
                    "profile"))


def site_search(sites: DataFrame, q: str, limit: int = 12) -> DataFrame:
    """Sites whose id or (case-folded) name contains q; the ``limit`` smallest ids."""
    hit = (F.col("site_id").cast("string").contains(q)
           | F.lower(F.col("intersection_name")).contains(q.lower()))
    return sites.where(hit).select("site_id", "intersection_name").orderBy("site_id").limit(limit)


def sites_geojson(sites: DataFrame) -> DataFrame:
    """One GeoJSON point feature per site with coordinates."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array("longitude", "latitude").alias("coordinates")).alias("geometry"),
        F.struct("site_id", "region", F.col("intersection_name").alias("name")).alias("properties")),
        {"ignoreNullFields": "false"})
    return (sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("site_id", feature.alias("feature")))


def pairs_with_places(edges: DataFrame, sites: DataFrame) -> DataFrame:
    """Network pairs with the coordinates of both ends."""
    ca = sites.select(F.col("site_id").alias("site_a"), F.col("latitude").alias("lat_a"),
                      F.col("longitude").alias("lon_a"))
    cb = sites.select(F.col("site_id").alias("site_b"), F.col("latitude").alias("lat_b"),
                      F.col("longitude").alias("lon_b"))
    return edges.join(ca, "site_a", "left").join(cb, "site_b", "left")


def correlation_list(edges: DataFrame, sites: DataFrame, min_pearson: float = 0.8,
                     limit: int = 500) -> DataFrame:
    """Strongest network pairs with both ends' coordinates, ranked, first ``limit``."""
    order = [F.col("pearson_daily").desc(), F.col("site_a").asc(), F.col("site_b").asc()]
    top = edges.where(F.col("pearson_daily") >= min_pearson).orderBy(*order).limit(limit)
    j = pairs_with_places(top, sites)
    return j.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                    "site_a", "site_b", "pearson_daily", "cosine_hourly", "lag_minutes",
                    "lat_a", "lon_a", "lat_b", "lon_b")


def pairs_geojson(pairs: DataFrame) -> DataFrame:
    """One GeoJSON line feature per pair whose two ends have coordinates."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"),
                 F.array(F.array("lon_a", "lat_a"), F.array("lon_b", "lat_b")).alias("coordinates"))
        .alias("geometry"),
        F.struct("site_a", "site_b", "pearson_daily").alias("properties")))
    ok = (F.col("lat_a").isNotNull() & F.col("lon_a").isNotNull()
          & F.col("lat_b").isNotNull() & F.col("lon_b").isNotNull())
    return pairs.where(ok).select("site_a", "site_b", feature.alias("feature"))


def backfill_actuals(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Fill NULL actuals from the daily table where that day is now counted; others as stored."""
    totals = daily.select("site_id", F.col("date").alias("forecast_date"), "total_volume")
    j = forecasts.join(totals, ["site_id", "forecast_date"], "left")
    return j.select(
        "forecast_id", "model_id", "site_id", "forecast_date", "horizon_days", "predicted_volume",
        "prediction_lower", "prediction_upper",
        F.coalesce(F.col("actual_volume").cast("long"), F.col("total_volume")).alias("actual_volume"),
        "created_at")


def overview_stats(sites: DataFrame, clustered_sites: DataFrame, daily: DataFrame,
                   forecasts: DataFrame, model_runs: DataFrame, edges: DataFrame) -> DataFrame:
    """The dashboard's headline numbers in one row; each is a scalar aggregate."""
    s = sites.agg(F.count("*").alias("total_sites"), F.count("latitude").alias("geocoded_sites"))
    return s.select(
        "total_sites", "geocoded_sites",
        clustered_sites.select(F.count("*")).scalar().alias("clustered_sites"),
        daily.select(F.count("*")).scalar().alias("total_daily_rows"),
        daily.select(F.min("date")).scalar().alias("date_min"),
        daily.select(F.max("date")).scalar().alias("date_max"),
        forecasts.select(F.count("*")).scalar().alias("total_forecasts"),
        model_runs.select(F.count("*")).scalar().alias("model_count"),
        model_runs.select(F.min(F.col("test_mape").cast("double"))).scalar().alias("best_mape"),
        edges.select(F.count("*")).scalar().alias("correlation_pairs"))
