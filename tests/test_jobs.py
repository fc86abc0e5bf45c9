"""Feature, evaluation, network, serving and source jobs against their SQL statements."""

import pytest

from loopcount.plans import evaluation, features, network, panel, serving, sources
from tests.oracle import assert_same

CASES = [
    (features.lag_features, features.LAG_FEATURES_SQL),
    (features.rolling_features, features.ROLLING_FEATURES_SQL),
    (features.calendar_features, features.CALENDAR_FEATURES_SQL),
    (features.holiday_features, features.HOLIDAY_FEATURES_SQL),
    (features.external_features, features.EXTERNAL_FEATURES_SQL),
    (features.event_impact, features.EVENT_IMPACT_SQL),
    (features.lead_target, features.LEAD_TARGET_SQL),
    (evaluation.temporal_split, evaluation.TEMPORAL_SPLIT_SQL),
    (evaluation.seasonal_naive, evaluation.SEASONAL_NAIVE_SQL),
    (evaluation.rolling_cv_folds, evaluation.ROLLING_CV_FOLDS_SQL),
    (evaluation.select_sites, evaluation.SELECT_SITES_SQL),
    (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    (evaluation.site_metrics, evaluation.SITE_METRICS_SQL),
    (evaluation.residual_diagnostics, evaluation.RESIDUAL_DIAGNOSTICS_SQL),
    (network.daily_correlation, network.DAILY_CORRELATION_SQL),
    (network.profile_cosine, network.PROFILE_COSINE_SQL),
    (network.top_pairs, network.TOP_PAIRS_SQL),
    (serving.latest_model, serving.LATEST_MODEL_SQL),
    (serving.site_forecasts, serving.SITE_FORECASTS_SQL),
    (serving.forecast_accuracy, serving.FORECAST_ACCURACY_SQL),
    (serving.model_list, serving.MODEL_LIST_SQL),
    (serving.model_site_metrics, serving.MODEL_SITE_METRICS_SQL),
    (serving.best_sites, serving.BEST_SITES_SQL),
    (serving.interval_coverage, serving.INTERVAL_COVERAGE_SQL),
    (serving.mape_histogram, serving.MAPE_HISTOGRAM_SQL),
    (serving.mape_summary, serving.MAPE_SUMMARY_SQL),
    (serving.last_n_days, serving.LAST_N_DAYS_SQL),
    (serving.backfill_actuals, serving.BACKFILL_ACTUALS_SQL),
    (panel.detector_outages, panel.DETECTOR_OUTAGES_SQL),
    (sources.csv_file_date, sources.CSV_FILE_DATE_SQL),
    (sources.validate_header, sources.VALIDATE_HEADER_SQL),
    (sources.ingestion_summary, sources.INGESTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}"
                                                for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("job,sql", [CASES[0], CASES[14], CASES[18], CASES[27]],
                         ids=["lag_features", "daily_correlation", "site_forecasts", "backfill_actuals"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, rel=1e-9, abs_=1e-9)


def test_temporal_split_fails_when_a_side_is_empty(spark, sf_mid):
    from loopcount.operators import aggregates
    from loopcount.operators import evaluation as ev
    from loopcount.sources.tables import read_volumes

    daily = aggregates.daily_volumes(read_volumes(spark, sf_mid))
    with pytest.raises(ValueError):
        ev.temporal_split(daily, "2000-01-01")


def test_network_laws(spark, sf_mid):
    pairs = network.daily_correlation(spark, sf_mid).collect()
    assert all(r["site_a"] < r["site_b"] for r in pairs)
    assert all(r["pearson_daily"] is None or -1 <= r["pearson_daily"] <= 1 for r in pairs)
    cos = network.profile_cosine(spark, sf_mid).collect()
    assert all(-1 - 1e-12 <= r["cosine_hourly"] <= 1 + 1e-12 for r in cos)
