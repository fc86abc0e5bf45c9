"""Dashboard jobs over the model registry, stored forecasts, sites and the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopcount.operators import aggregates, dashboard, evaluation
from loopcount.plans.network import network_edges
from loopcount.plans.sql import DAILY_CTE
from loopcount.session import cut_lineage, scratch_path
from loopcount.sources import coords, model_tables
from loopcount.sources.tables import read_forecast_log, read_model_runs, read_site_locations, read_volumes


def geocoded_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site dimension with coordinates from the coordinate file applied."""
    sites = aggregates.site_dimension(read_volumes(spark, data_dir))
    return coords.geocode_sites(sites, read_site_locations(spark, data_dir))


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently trained model."""
    return dashboard.latest_model(read_model_runs(spark, data_dir))


LATEST_MODEL_SQL = (
    "SELECT model_id, trained_at FROM model_runs ORDER BY trained_at DESC, model_id DESC LIMIT 1"
)

_CURRENT_MODEL_SQL = (
    "(SELECT model_id FROM model_runs WHERE model_id IN (SELECT model_id FROM forecast_log) "
    "ORDER BY trained_at DESC, model_id DESC LIMIT 1)"
)


def site_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the newest model that has forecasts."""
    return dashboard.site_forecasts(read_forecast_log(spark, data_dir), read_model_runs(spark, data_dir))


SITE_FORECASTS_SQL = (
    "SELECT model_id, site_id, forecast_date, horizon_days, predicted_volume, prediction_lower, "
    "prediction_upper, actual_volume FROM (SELECT *, row_number() OVER (PARTITION BY site_id, forecast_date, "
    "horizon_days ORDER BY created_at DESC, predicted_volume DESC) AS rn FROM forecast_log WHERE model_id = "
    + _CURRENT_MODEL_SQL + ") WHERE rn = 1"
)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site mean relative error of the current model, with a badge."""
    return dashboard.forecast_accuracy(site_forecasts(spark, data_dir))


FORECAST_ACCURACY_SQL = (
    "WITH f AS (" + SITE_FORECASTS_SQL + "), s AS (SELECT site_id, avg(abs(predicted_volume::DOUBLE - "
    "actual_volume) / actual_volume) AS mean_rel_error FROM f WHERE actual_volume IS NOT NULL AND "
    "actual_volume <> 0 GROUP BY site_id) SELECT *, CASE WHEN mean_rel_error < 0.05 THEN 'good' "
    "WHEN mean_rel_error < 0.10 THEN 'ok' ELSE 'warn' END AS badge FROM s"
)


def model_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model registry newest first with accuracy and rating."""
    return dashboard.model_list(read_model_runs(spark, data_dir))


MODEL_LIST_SQL = (
    "SELECT (row_number() OVER (ORDER BY trained_at DESC, model_id))::INT AS position, model_id, model_type, "
    "scope, test_mae, test_rmse, test_mape, trained_at, 100 - test_mape::DOUBLE AS accuracy, "
    "CASE WHEN test_mape IS NULL THEN NULL WHEN test_mape <= 3 THEN 'Excellent' WHEN test_mape <= 5 "
    "THEN 'Good' WHEN test_mape <= 10 THEN 'Fair' ELSE 'Poor' END AS rating FROM model_runs"
)


def model_site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site errors of the current model, best first, first 500."""
    return dashboard.model_site_metrics(read_forecast_log(spark, data_dir), read_model_runs(spark, data_dir))


_CURRENT_SITE_METRICS_SQL = (
    "SELECT site_id, avg(abs(actual_volume - predicted_volume::DOUBLE)) AS mae, "
    "sqrt(avg((actual_volume - predicted_volume::DOUBLE) ^ 2)) AS rmse, "
    "100 * avg(CASE WHEN actual_volume > 0 THEN abs(actual_volume - predicted_volume::DOUBLE) / "
    "actual_volume END) AS mape, count(DISTINCT forecast_date) AS n_test_days FROM forecast_log "
    "WHERE actual_volume IS NOT NULL AND model_id = " + _CURRENT_MODEL_SQL + " GROUP BY site_id"
)

MODEL_SITE_METRICS_SQL = (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY mae ASC NULLS LAST, site_id))::INT AS position, "
    "site_id, mae, rmse, mape, n_test_days FROM (" + _CURRENT_SITE_METRICS_SQL + ")) WHERE position <= 500"
)


def best_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sites the current model forecasts best."""
    return dashboard.best_sites(read_forecast_log(spark, data_dir), read_model_runs(spark, data_dir))


BEST_SITES_SQL = (
    "SELECT position, site_id, mae FROM (" + MODEL_SITE_METRICS_SQL + ") WHERE mae IS NOT NULL "
    "AND position <= 5"
)


def mape_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites of the current model per error band."""
    return dashboard.mape_histogram(read_forecast_log(spark, data_dir), read_model_runs(spark, data_dir))


MAPE_HISTOGRAM_SQL = (
    "WITH m AS (" + _CURRENT_SITE_METRICS_SQL + "), b AS (SELECT * FROM (VALUES ('0-2', 0, 2), ('2-4', 2, 4), "
    "('4-6', 4, 6), ('6-8', 6, 8), ('8-10', 8, 10), ('10+', 10, NULL)) t(band, lo, hi)) "
    "SELECT band, count(m.mape) AS n_sites FROM b LEFT JOIN m ON m.mape >= b.lo AND (b.hi IS NULL OR "
    "m.mape < b.hi) GROUP BY band"
)


def mape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and share within 5 % of the current model's site errors."""
    return dashboard.mape_summary(read_forecast_log(spark, data_dir), read_model_runs(spark, data_dir))


MAPE_SUMMARY_SQL = (
    "WITH m AS (SELECT mape FROM (" + _CURRENT_SITE_METRICS_SQL + ") WHERE mape IS NOT NULL) "
    "SELECT avg(mape) AS mean_mape, (list_sort(list(mape)))[(count(*) // 2) + 1] AS median_mape, "
    "count(*) FILTER (WHERE mape <= 5) AS n_within_5, count(*) AS n_sites FROM m"
)


def last_n_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's latest 30 daily rows."""
    return dashboard.last_n_days(aggregates.daily_volumes(read_volumes(spark, data_dir)), 30)


LAST_N_DAYS_SQL = (
    "WITH " + DAILY_CTE + " SELECT site_id, date, total_volume, peak_hour, peak_hour_volume FROM "
    "(SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date DESC) AS rn FROM daily) WHERE rn <= 30"
)


def site_search(spark: SparkSession, data_dir: str, q: str = "wattle") -> DataFrame:
    """Sites whose id or name contains the search text (default 'wattle'), first twelve."""
    return dashboard.site_search(geocoded_sites(spark, data_dir), q)


def sites_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point features of sites with coordinates."""
    return dashboard.sites_geojson(geocoded_sites(spark, data_dir))


def correlation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest network pairs with coordinates, first 500."""
    return dashboard.correlation_list(network_edges(spark, data_dir), geocoded_sites(spark, data_dir))


def pairs_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line features for network pairs with both ends' coordinates."""
    return dashboard.pairs_geojson(correlation_list(spark, data_dir))


FORECAST_SCHEMA = (
    "forecast_id int, model_id string, site_id long, forecast_date date, horizon_days int, predicted_volume float, "
    "prediction_lower float, prediction_upper float, actual_volume long, created_at timestamp")


def backfill_actuals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stored forecasts with newly known actuals filled in.

    The forecasts are kept by model in ``store`` (by default a new folder in the checkpoint
    folder), and only those of models with newly known actuals are written again.
    """
    store = store or scratch_path(spark, "forecasts")
    log = read_forecast_log(spark, data_dir).withColumn("actual_volume", F.col("actual_volume").cast("long"))
    model_tables.replace_for_model(log, log, store)
    daily = aggregates.daily_volumes(read_volumes(spark, data_dir))
    return backfill_stored(spark, store, daily)


def backfill_stored(spark: SparkSession, store: str, daily: DataFrame) -> DataFrame:
    """Fill known totals into the forecasts of a store; returns all of them as they are now."""
    stored = model_tables.stored_rows(spark, store, FORECAST_SCHEMA)
    totals = cut_lineage(daily.select("site_id", "date", "total_volume"))
    known = totals.select("site_id", F.col("date").alias("forecast_date"))
    affected = cut_lineage(stored.where(F.col("actual_volume").isNull()).join(
        known, ["site_id", "forecast_date"], "left_semi").select("model_id").distinct())
    theirs = stored.join(affected, "model_id", "left_semi")
    model_tables.replace_for_model(dashboard.backfill_actuals(theirs, totals), affected, store)
    return model_tables.stored_rows(spark, store, FORECAST_SCHEMA)


BACKFILL_ACTUALS_SQL = (
    "WITH " + DAILY_CTE + " SELECT forecast_id, model_id, f.site_id, forecast_date, horizon_days, "
    "predicted_volume, prediction_lower, prediction_upper, coalesce(actual_volume::BIGINT, d.total_volume) "
    "AS actual_volume, created_at FROM forecast_log f LEFT JOIN daily d ON d.site_id = f.site_id AND "
    "d.date = f.forecast_date"
)


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the published bounds held, with actuals filled in; repeated rows count once."""
    daily = aggregates.daily_volumes(read_volumes(spark, data_dir))
    forecasts = read_forecast_log(spark, data_dir).distinct()
    return dashboard.interval_coverage(dashboard.backfill_actuals(forecasts, daily))


INTERVAL_COVERAGE_SQL = (
    "WITH f AS (SELECT DISTINCT * FROM (" + BACKFILL_ACTUALS_SQL + ")), k AS (SELECT model_id, horizon_days, "
    "actual_volume::DOUBLE AS a, prediction_lower::DOUBLE AS lo, prediction_upper::DOUBLE AS hi FROM f WHERE "
    "actual_volume IS NOT NULL AND NOT isnan(coalesce(prediction_lower, 'nan'::FLOAT)) AND "
    "NOT isnan(coalesce(prediction_upper, 'nan'::FLOAT))) SELECT model_id, horizon_days, count(*) AS n, "
    "avg((a >= lo AND a <= hi)::INT) AS inside, avg((a < lo)::INT) AS below, avg((a > hi)::INT) AS above, "
    "avg(hi - lo) AS mean_width FROM k GROUP BY model_id, horizon_days"
)


METRICS_SCHEMA = "model_id string, site_id long, mae double, rmse double, mape double, n_test_days long"


def score_current_model(forecasts: DataFrame, model_runs: DataFrame, daily: DataFrame, store: str) -> DataFrame:
    """Score the current model again with all totals known by now; returns the stored site metrics.

    Only this model's rows are replaced in the tables ``site_metrics`` and
    ``site_diagnostics`` of the store. Without a current model nothing changes.
    """
    spark = forecasts.sparkSession
    current = cut_lineage(model_runs.agg(F.lit(1)).select(
        dashboard.current_model_id(model_runs, forecasts).alias("model_id")).where(F.col("model_id").isNotNull()))
    known = cut_lineage(dashboard.backfill_actuals(forecasts.join(current, "model_id", "left_semi"), daily))
    model_tables.replace_for_model(evaluation.site_metrics(known), current, f"{store}/site_metrics")
    model_tables.replace_for_model(evaluation.residual_diagnostics(known), current, f"{store}/site_diagnostics")
    return model_tables.stored_rows(spark, f"{store}/site_metrics", METRICS_SCHEMA)
