"""The modelling jobs: clusters, feature matrix, model fits, evaluation, forecasts.

The steps share one set of inputs built from the stored tables: the daily
table, site profiles, k-means clusters, the site network and its graph
measures. ``modelling_run`` runs them all and writes every result table.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopcount.operators import aggregates, clusters, evaluation, features, models, network
from loopcount.session import checkpoint_dir, scratch_path
from loopcount.sources.tables import (
    read_local_events,
    read_public_holidays,
    read_school_breaks,
    read_volumes,
    read_weather,
)

CUTOFF = evaluation.SPLIT_DATE
FORECAST_SCHEMA = ("site_id long, forecast_date date, horizon_days int, predicted double, lower double, "
                   "upper double")


def site_clusters(spark: SparkSession, data_dir: str, n_starts: int = clusters.N_STARTS) -> DataFrame:
    """k-means clusters of every site's profile, with silhouettes."""
    profiles = aggregates.hourly_profile(read_volumes(spark, data_dir))
    return clusters.kmeans_sites(profiles, n_starts=n_starts)


def kmeans_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites grouped into up to eight clusters by 24-hour profile (10 starts, best kept)."""
    return site_clusters(spark, data_dir)


def _until(rows: DataFrame, day: str, last_day: str | None) -> DataFrame:
    return rows if last_day is None else rows.where(F.col(day) <= F.lit(last_day).cast("date"))


def _feature_matrix(spark: SparkSession, data_dir: str, sites: DataFrame | None = None,
                    last_day: str | None = None, shaped_until: str | None = None) -> DataFrame:
    """Features of every site-day, from the rows up to ``last_day``.

    Clusters, neighbours and the site network are shaped by the days up to ``shaped_until``,
    so that those after it can serve as a test.
    """
    volumes = _until(read_volumes(spark, data_dir), "date", last_day)
    daily = _materialized(aggregates.daily_volumes(volumes))
    profiles = _materialized(aggregates.hourly_profile(_until(volumes, "date", shaped_until)))
    corr = _materialized(network.daily_correlation(
        _until(daily, "date", shaped_until), min_pearson=network.MIN_PEARSON, strongest=True))
    graph = network.site_graph_features(network.correlation_network(corr, profiles, None))
    return _join_features(spark, data_dir, daily, clusters.kmeans_sites(profiles), corr, graph, sites, last_day)


def _join_features(spark: SparkSession, data_dir: str, daily: DataFrame, cluster_table: DataFrame, corr: DataFrame,
                   graph: DataFrame, sites: DataFrame | None, last_day: str | None = None) -> DataFrame:
    return features.build_features(
        daily, cluster_table.select("site_id", "cluster_id"), features.top_neighbor(corr), graph,
        _until(read_weather(spark, data_dir), "obs_date", last_day),
        _until(read_local_events(spark, data_dir), "event_date", last_day),
        read_public_holidays(spark, data_dir), read_school_breaks(spark, data_dir), sites=sites)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per site-day feature matrix over all sites (rows that have a 28-row lag)."""
    return _feature_matrix(spark, data_dir)


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint a wide intermediate table into the session's checkpoint folder.

    The feature matrix sits on a long lineage (windows, joins, clusters,
    network); cutting it here keeps later plans small and lets a lost
    executor recompute from the checkpoint instead of from the raw tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input: categorical codes learned on the training period, numbers with NULL as 0."""
    feats = _materialized(_feature_matrix(spark, data_dir))
    train = feats.where(F.col("date") < F.lit(CUTOFF).cast("date"))
    return features.encode_features(feats, train)


def _selected_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = aggregates.daily_volumes(read_volumes(spark, data_dir))
    return evaluation.select_sites(daily).select("site_id")


#: The last day before the test period.
TRAINED_UNTIL = str(dt.date.fromisoformat(CUTOFF) - dt.timedelta(days=1))


def _training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the selected sites as known before each day; the test period shapes none of them."""
    return _materialized(features.known_before(_feature_matrix(
        spark, data_dir, sites=_selected_sites(spark, data_dir), shaped_until=TRAINED_UNTIL)))


def _encoded_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _training_features(spark, data_dir)
    return _materialized(features.encode_features(feats, _until(feats, "date", TRAINED_UNTIL)))


def train_models(spark: SparkSession, data_dir: str, params: models.GBTParams | None = None) -> DataFrame:
    """Fit global, per-cluster and per-horizon models on the selected sites and register them.

    Returns the registry rows of the run: the blend and its components with
    their test errors.
    """
    params = params or models.GBTParams()
    enc = _encoded_for_training(spark, data_dir)
    result = models.train_models(enc, CUTOFF, params, model_id=_run_id())
    folder = models.save_models(result.models, scratch_path(spark, result.model_id))
    return models.registry_rows(spark, result, dt.datetime.now().replace(microsecond=0), folder)


def _run_id() -> str:
    return "model_" + dt.datetime.now().strftime("%Y%m%d%H%M%S")


def fit_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cluster model predictions of the test rows, global prediction where a cluster has none."""
    params = models.GBTParams()
    enc = _encoded_for_training(spark, data_dir)
    train, test = models.split(enc, CUTOFF)
    g = models.predict(models.fit_gbt(train, params), test, "global")
    per = models.fit_per_cluster(train, test, g.select("site_id", "date", "global"), params)
    return (g.select("site_id", "date", "cluster_id", F.col("total_volume").alias("actual"), "global")
            .join(per, ["site_id", "date"]))


def fit_direct_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per horizon; each scored on the test rows whose target h rows ahead is known."""
    params = models.GBTParams()
    enc = _encoded_for_training(spark, data_dir)
    train, test = models.split(enc, CUTOFF)
    fitted = models.fit_direct_horizons(train, params)
    led = models.lead_columns(test)
    rows = []
    for h, model in fitted.items():
        scored = models.predict(model, led.where(F.col(f"target_{h}").isNotNull()))
        m = models.metrics_of(scored, f"target_{h}", "prediction")
        rows.append((h, m["n"], m["mae"], m["rmse"], m["mape"]))
    return spark.createDataFrame(rows, "horizon int, n_test long, mae double, rmse double, mape double")


def param_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen random tree settings scored on the last 60 days before the cut-off."""
    enc = _encoded_for_training(spark, data_dir)
    train, _ = models.split(enc, CUTOFF)
    valid_start = F.date_sub(F.lit(CUTOFF).cast("date"), 60)
    return models.param_search(train.where(F.col("date") < valid_start),
                               train.where(F.col("date") >= valid_start))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature ranking by the drop in test R^2 under permutation (five repeats)."""
    enc = _encoded_for_training(spark, data_dir)
    train, test = models.split(enc, CUTOFF)
    model = models.fit_gbt(train, models.GBTParams())
    return models.permutation_importance(model, test)


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global-model test predictions with bounds that hold the actual total in four of five cases.

    The bounds come from quantile trees learnt on the last days before the cut-off.
    """
    params = models.GBTParams()
    train, test = models.split(_encoded_for_training(spark, data_dir), CUTOFF)
    scored = models.predict(models.fit_gbt(train, params), test, "predicted").withColumn(
        "predicted", F.greatest("predicted", F.lit(0.0)))
    bounds = models.fit_bounds(train, dt.date.fromisoformat(CUTOFF), params)
    return models.with_bounds(scored, bounds).select(
        "site_id", "date", F.col("total_volume").alias("actual"), "predicted", "lower", "upper")


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts 1, 7, 14 and 28 days after the newest day, with bounds, for the selected sites."""
    feats = _materialized(_feature_matrix(spark, data_dir, sites=_selected_sites(spark, data_dir)))
    return forecast_sites(spark, data_dir, feats)


def forecast_origin(spark: SparkSession, data_dir: str, origin: str = "2025-09-30") -> DataFrame:
    """Forecasts of every site as made on a past day, beside the totals that followed.

    Whatever was counted or observed after that day is cut off before anything is built from
    it: averages, clusters, neighbours, models and bounds.
    """
    feats = _materialized(_feature_matrix(spark, data_dir, last_day=origin))
    forecasts = forecast_sites(spark, data_dir, feats, dt.date.fromisoformat(origin))
    actual = aggregates.daily_volumes(read_volumes(spark, data_dir)).select(
        "site_id", F.col("date").alias("forecast_date"), F.col("total_volume").alias("actual_volume"))
    return forecasts.join(actual, ["site_id", "forecast_date"], "left").select(
        "site_id", "horizon_days", "forecast_date", F.col("predicted").alias("predicted_volume"),
        F.col("lower").alias("prediction_lower"), F.col("upper").alias("prediction_upper"), "actual_volume")


def forecast_sites(spark: SparkSession, data_dir: str, feats: DataFrame, origin: dt.date | None = None) -> DataFrame:
    """Fit on all rows of the feature matrix, then forecast every site in it day by day.

    ``origin`` is the day after which forecasts begin, by default the newest in the matrix.
    """
    params = models.GBTParams()
    codes = features.category_vocabularies(feats)
    days = _materialized(features.encode_features(feats, None, vocabularies=codes))
    enc = _materialized(features.encode_features(features.known_before(feats), None, vocabularies=codes))
    newest = enc.agg(F.max("date")).first()[0]
    if newest is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    origin = origin or newest
    newest_first = F.row_number().over(Window.partitionBy("site_id").orderBy(F.desc("date")))
    history = (enc.select("site_id", "date", "total_volume", newest_first.alias("n"))
               .where(F.col("n") <= models.HISTORY_DAYS).groupBy("site_id")
               .agg(F.array_sort(F.collect_list(F.struct("date", F.col("total_volume").cast("double").alias("v"))))
                    .getField("v").alias("history")))
    latest = _materialized(days.groupBy("site_id").agg(F.max_by(F.struct(*models.FEATURES), "date").alias("f"))
                           .select("site_id", "f.*"))
    coming = spark.range(1, max(features.HORIZONS) + 1).select(
        F.date_add(F.lit(origin), F.col("id").cast("int")).alias("date"))
    flags = features.holiday_dimension(coming, read_public_holidays(spark, data_dir),
                                       read_school_breaks(spark, data_dir)).collect()  # a row per coming day
    holidays = {row["date"]: {k: v for k, v in row.asDict().items() if k != "date"} for row in flags}
    with ThreadPoolExecutor(max_workers=1) as pool:  # the bounds come from a model of their own
        bounds = pool.submit(models.fit_bounds, enc, newest + dt.timedelta(days=1), params)
        fitted = models.fit_all({"global": (enc, models.TARGET)} | models.horizon_fits(enc), params)
    forecasts = models.recursive_forecast(
        fitted.pop("global"), fitted, latest.join(history, "site_id"), codes, holidays, origin)
    return models.with_bounds(forecasts.join(latest, "site_id"), bounds.result()).select(
        "site_id", "forecast_date", "horizon_days",
        *[F.round(c, 1).alias(c) for c in ("predicted", "lower", "upper")])


def rolling_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the global model on four expanding folds of the training period."""
    train = _materialized(_until(_training_features(spark, data_dir), "date", TRAINED_UNTIL))
    n = train.count()
    if n < evaluation.MIN_CV_ROWS:
        return spark.createDataFrame([], models.ROLLING_CV_SCHEMA)
    return models.rolling_cv(_materialized(evaluation.numbered_rows(train)), n, models.GBTParams())


def modelling_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole modelling job: select, cluster, network, features, train, forecast; write all tables.

    Returns one row per table written, with its row count. Tables go to
    ``out_dir`` (default: a fresh folder below the session's checkpoint folder).
    """
    out_dir = out_dir or scratch_path(spark, "modelling-run")
    params = models.GBTParams()
    volumes = read_volumes(spark, data_dir)
    written = []

    def stored(name: str, table: DataFrame) -> DataFrame:
        """Write a result table once; all later steps read it back."""
        path = os.path.join(out_dir, name)
        table.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        written.append((name, back.count()))
        return back

    daily = stored("daily", aggregates.daily_volumes(volumes))
    profiles = stored("site_profiles", aggregates.hourly_profile(volumes))
    selected = stored("selected_sites", evaluation.select_sites(daily))
    members = stored("site_clusters", clusters.kmeans_sites(
        profiles.join(selected.select("site_id"), "site_id", "left_semi")))
    corr = _materialized(network.daily_correlation(
        daily, min_pearson=network.MIN_PEARSON, strongest=True))
    edges = stored("site_correlations", network.correlation_network(corr, profiles, network.slot_series(volumes)))
    graph = stored("site_graph_features", network.site_graph_features(edges))
    feats = stored("features", _join_features(
        spark, data_dir, daily, members, corr, graph, selected.select("site_id")))
    result = models.train_models(_encoded_for_training(spark, data_dir), CUTOFF, params, model_id=_run_id())
    folder = models.save_models(result.models, os.path.join(out_dir, "models", result.model_id))
    stored("model_registry", models.registry_rows(spark, result, dt.datetime.now().replace(microsecond=0), folder))
    tested = result.test_predictions.select(
        F.lit(result.model_id).alias("model_id"), "site_id", F.col("date").alias("forecast_date"),
        F.col("actual").alias("actual_volume"), F.col("predicted").alias("predicted_volume"))
    stored("model_metrics_site", evaluation.site_metrics(tested))
    stored("residuals", evaluation.residual_diagnostics(tested))
    stored("forecasts", forecast_sites(spark, data_dir, feats).withColumn("model_id", F.lit(result.model_id)))
    return spark.createDataFrame(written, "table_name string, n_rows long")


#: Correlation from which on a pair of sites is exported; the dashboard filters further.
EXPORTED_PEARSON = 0.5


def export_site_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dashboard answers as JSON files: overview, sites, models, metrics, per-site detail.

    Per-site detail (sites with coordinates: attributes, last 90 days, profile,
    forecasts) is written partitioned by site, one folder per site. Returns one
    row per output with its row count.
    """
    from loopcount.operators import dashboard
    from loopcount.plans.serving import geocoded_sites
    from loopcount.sources.tables import read_forecast_log, read_model_runs

    out_dir = out_dir or scratch_path(spark, "site-json")
    volumes = read_volumes(spark, data_dir)
    daily = aggregates.daily_volumes(volumes)
    sites = geocoded_sites(spark, data_dir)
    profiles = aggregates.hourly_profile(volumes)
    fc = read_forecast_log(spark, data_dir)
    runs = read_model_runs(spark, data_dir)
    members = _materialized(clusters.kmeans_sites(profiles))
    edges = _materialized(network.correlation_network(
        network.daily_correlation(daily, min_pearson=EXPORTED_PEARSON), profiles, network.slot_series(volumes),
        min_pearson=EXPORTED_PEARSON))
    outputs = {
        "sites": sites.drop("matched"),
        "models": dashboard.model_list(runs),
        "metrics": dashboard.model_site_metrics(fc, runs, limit=None),
        "forecasts": dashboard.site_forecasts(fc, runs),
        "overview": dashboard.overview_stats(sites, members, daily, fc, runs, edges),
        "clusters": clusters.cluster_summary(members.select("site_id", "cluster_id"),
                                             members.select("site_id", "silhouette_score"), daily),
        "correlations": dashboard.pairs_with_places(edges, sites),
    }
    counts = []
    for name, df in outputs.items():
        df.write.mode("overwrite").json(os.path.join(out_dir, name))
        counts.append((name, spark.read.json(os.path.join(out_dir, name)).count()))
    recent = dashboard.last_n_days(daily, 90).groupBy("site_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "total_volume", "peak_hour", "peak_hour_volume")))
        .alias("recent"))
    site_fc = dashboard.site_forecasts(fc, runs).groupBy("site_id").agg(
        F.collect_list(F.struct("forecast_date", "horizon_days", "predicted_volume", "prediction_lower",
                                "prediction_upper", "actual_volume")).alias("forecasts"))
    detail = (sites.where(F.col("latitude").isNotNull()).drop("matched")
              .join(recent, "site_id", "left").join(profiles, "site_id", "left")
              .join(site_fc, "site_id", "left"))
    detail.write.mode("overwrite").partitionBy("site_id").json(os.path.join(out_dir, "site"))
    counts.append(("site", spark.read.json(os.path.join(out_dir, "site")).count()))
    return spark.createDataFrame(counts, "output string, n_rows long")
