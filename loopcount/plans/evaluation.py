"""Evaluation jobs: splits, folds, baselines, site choice and forecast errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopcount.operators import aggregates, evaluation
from loopcount.plans.sql import DAILY_CTE
from loopcount.sources.tables import read_forecast_log, read_volumes


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.daily_volumes(read_volumes(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test label of each daily row at the evaluation cut-off."""
    return evaluation.temporal_split(_daily(spark, data_dir))


TEMPORAL_SPLIT_SQL = (
    "WITH " + DAILY_CTE + " SELECT site_id, date, CASE WHEN date < DATE '2025-10-01' THEN 'train' "
    "ELSE 'test' END AS split FROM daily"
)


def seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-ago baseline for the test days."""
    return evaluation.seasonal_naive(_daily(spark, data_dir))


SEASONAL_NAIVE_SQL = (
    "WITH " + DAILY_CTE + ", tr AS (SELECT * FROM daily WHERE date < DATE '2025-10-01'), "
    "te AS (SELECT * FROM daily WHERE date >= DATE '2025-10-01'), "
    "m AS (SELECT site_id, avg(total_volume) AS mu FROM tr GROUP BY site_id) "
    "SELECT te.site_id, te.date, te.total_volume AS actual, "
    "coalesce(w.total_volume::DOUBLE, m.mu) AS predicted FROM te "
    "LEFT JOIN tr w ON w.site_id = te.site_id AND w.date = te.date - 7 "
    "LEFT JOIN m ON m.site_id = te.site_id"
)


def rolling_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four expanding time-ordered folds over the daily rows."""
    return evaluation.rolling_cv_folds(_daily(spark, data_dir))


ROLLING_CV_FOLDS_SQL = (
    "WITH " + DAILY_CTE + ", r AS (SELECT site_id, date, row_number() OVER (ORDER BY date, site_id) - 1 "
    "AS idx, count(*) OVER () AS n FROM daily), f AS (SELECT unnest(range(1, 5)) AS fold), "
    "x AS (SELECT fold::INT AS fold, site_id, date, idx, n, n // 5 AS t FROM r, f) "
    "SELECT fold, site_id, date, CASE WHEN idx < n - (5 - fold) * t THEN 'train' ELSE 'test' END AS role "
    "FROM x WHERE n >= 120 AND idx <= n - (4 - fold) * t - 1"
)


def select_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites worth modelling, ranked."""
    return evaluation.select_sites(_daily(spark, data_dir), top=500)


SELECT_SITES_SQL = (
    "WITH " + DAILY_CTE + ", s AS (SELECT site_id, count(*) AS data_days, avg(total_volume) AS avg_volume, "
    "avg(CASE WHEN total_volume = 0 THEN 1.0 ELSE 0.0 END) AS zero_pct FROM daily GROUP BY site_id), "
    "c AS (SELECT * FROM s WHERE data_days >= 365 AND zero_pct < 0.10), "
    "p AS (SELECT quantile_cont(avg_volume, 0.25) AS p25 FROM c), "
    "k AS (SELECT c.* FROM c, p WHERE avg_volume >= p25) "
    "SELECT site_id, rank::INT AS rank, data_days, avg_volume, zero_pct FROM (SELECT *, row_number() OVER "
    "(ORDER BY data_days * avg_volume DESC, site_id) AS rank FROM k) WHERE rank <= 500"
)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model error measures over stored forecasts with known actuals."""
    return evaluation.regression_metrics(read_forecast_log(spark, data_dir))


_ERRORS_SQL = (
    "avg(abs(actual_volume - predicted_volume::DOUBLE)) AS mae, "
    "sqrt(avg((actual_volume - predicted_volume::DOUBLE) ^ 2)) AS rmse, "
    "100 * avg(CASE WHEN actual_volume > 0 THEN abs(actual_volume - predicted_volume::DOUBLE) / "
    "actual_volume END) AS mape"
)

REGRESSION_METRICS_SQL = (
    "SELECT model_id, " + _ERRORS_SQL + ", count(*) AS n FROM forecast_log "
    "WHERE actual_volume IS NOT NULL GROUP BY model_id"
)


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and site error measures and test days."""
    return evaluation.site_metrics(read_forecast_log(spark, data_dir))


SITE_METRICS_SQL = (
    "SELECT model_id, site_id, " + _ERRORS_SQL + ", count(DISTINCT forecast_date) AS n_test_days "
    "FROM forecast_log WHERE actual_volume IS NOT NULL GROUP BY model_id, site_id"
)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and site residual statistics and high-error flag."""
    return evaluation.residual_diagnostics(read_forecast_log(spark, data_dir))


RESIDUAL_DIAGNOSTICS_SQL = (
    "WITH r AS (SELECT model_id, site_id, avg(actual_volume - predicted_volume::DOUBLE) AS residual_mean, "
    "stddev_pop(actual_volume - predicted_volume::DOUBLE) AS residual_std, "
    "100 * avg(CASE WHEN actual_volume > 0 THEN abs(actual_volume - predicted_volume::DOUBLE) / "
    "actual_volume END) AS residual_mape FROM forecast_log WHERE actual_volume IS NOT NULL "
    "GROUP BY model_id, site_id) SELECT *, CASE WHEN residual_mape >= 8 THEN 1 ELSE 0 END AS flagged, "
    "CASE WHEN residual_mape >= 8 THEN 'high_mape' END AS reason FROM r"
)
