"""Forecast evaluation: error measures, baselines, blends, splits and folds,
and the choice of sites worth modelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_DATE = "2025-10-01"
HIGH_MAPE = 8.0
BLEND_WEIGHTS = {"global": 0.45, "cluster": 0.30, "direct": 0.15, "naive": 0.10}
FALLBACK_LOWER = 0.85
FALLBACK_UPPER = 1.15
MIN_CV_ROWS = 120


def _error_aggs(actual: Column, predicted: Column) -> list[Column]:
    err = actual - predicted
    return [
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(actual > 0, F.abs(err) / actual)) * 100).alias("mape"),
    ]


def _known(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(F.col("actual_volume").isNotNull()).select(
        "*", F.col("actual_volume").cast("double").alias("a"),
        F.col("predicted_volume").cast("double").alias("p"))


def regression_metrics(forecasts: DataFrame) -> DataFrame:
    """Per model: MAE, RMSE and MAPE (actual > 0 only) of forecasts with known actuals."""
    return _known(forecasts).groupBy("model_id").agg(
        *_error_aggs(F.col("a"), F.col("p")), F.count("*").alias("n"))


def site_metrics(forecasts: DataFrame) -> DataFrame:
    """Per model and site: MAE, RMSE, MAPE and the number of distinct test days."""
    return _known(forecasts).groupBy("model_id", "site_id").agg(
        *_error_aggs(F.col("a"), F.col("p")),
        F.count_distinct("forecast_date").alias("n_test_days"))


def residual_diagnostics(forecasts: DataFrame, high_mape: float = HIGH_MAPE) -> DataFrame:
    """Per model and site: residual mean, population spread, MAPE and a high-error flag."""
    k = _known(forecasts)
    res = F.col("a") - F.col("p")
    d = k.groupBy("model_id", "site_id").agg(
        F.avg(res).alias("residual_mean"),
        F.stddev_pop(res).alias("residual_std"),
        (F.avg(F.when(F.col("a") > 0, F.abs(res) / F.col("a"))) * 100).alias("residual_mape"))
    flagged = F.when(F.col("residual_mape") >= high_mape, 1).otherwise(0)
    return d.select("*", flagged.alias("flagged"),
                    F.when(flagged == 1, F.lit("high_mape")).alias("reason"))


def temporal_split(daily: DataFrame, cutoff: str = SPLIT_DATE) -> DataFrame:
    """Label each daily row 'train' (before the cut-off) or 'test'; fail if either side is empty."""
    is_train = F.col("date") < F.lit(cutoff).cast("date")
    counts = daily.agg(F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test")).first()
    if not counts["train"] or not counts["test"]:
        raise ValueError(f"empty split at {cutoff}: train={counts['train']} test={counts['test']}")
    return daily.select("site_id", "date",
                        F.when(is_train, "train").otherwise("test").alias("split"))


def seasonal_naive(daily: DataFrame, cutoff: str = SPLIT_DATE) -> DataFrame:
    """Test-day baseline: the site's train total 7 calendar days earlier, else its train mean.

    Two joins on keys (site, date + 7) and (site); no per-row lookups.
    """
    cut = F.lit(cutoff).cast("date")
    train = daily.where(F.col("date") < cut)
    test = daily.where(F.col("date") >= cut)
    week_ago = train.select("site_id", F.date_add("date", 7).alias("date"),
                            F.col("total_volume").alias("week_ago"))
    means = train.groupBy("site_id").agg(F.avg("total_volume").alias("train_mean"))
    return (test.select("site_id", "date", F.col("total_volume").alias("actual"))
            .join(week_ago, ["site_id", "date"], "left")
            .join(means, "site_id", "left")
            .select("site_id", "date", "actual",
                    F.coalesce(F.col("week_ago").cast("double"), F.col("train_mean")).alias("predicted")))


def blend(components: DataFrame, weights: dict[str, float] = BLEND_WEIGHTS) -> DataFrame:
    """Weighted sum of component predictions; a missing component falls back to the naive one.

    ``components`` has site_id, date, actual and one column per weight key
    (global, cluster, direct, naive). NULL when the naive prediction is NULL.
    """
    naive = F.col("naive")
    total = None
    for name, w in weights.items():
        part = F.lit(w) * (naive if name == "naive" else F.coalesce(F.col(name), naive))
        total = part if total is None else total + part
    return components.select("site_id", "date", "actual",
                             F.when(naive.isNotNull(), total).alias("predicted"))


def numbered_rows(site_days: DataFrame) -> DataFrame:
    """The rows with their number ``idx`` from 0 in the order of date, then site.

    A running sum over the number of rows per day gives each date's first number, the
    rank within the date the rest; no window ever spans the whole table.
    """
    per_date = site_days.groupBy("date").agg(F.count("*").alias("c"))
    running = per_date.select(
        "date", F.coalesce(F.sum("c").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("date").orderBy("site_id"))
    return (site_days.join(F.broadcast(running), "date")
            .select(*site_days.columns, (F.col("before") + rank - 1).alias("idx")))


def rolling_cv_folds(daily: DataFrame, n_folds: int = 4, min_rows: int = MIN_CV_ROWS) -> DataFrame:
    """Four expanding, time-ordered folds over the daily rows numbered by (date, site).

    With fewer than ``min_rows`` rows there are no folds.
    """
    numbered = numbered_rows(daily.select("site_id", "date"))
    n = daily.select(F.count("*")).scalar()
    t = F.floor(n / (n_folds + 1))
    folds = F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias("fold")
    f = F.col("fold")
    start = n - (n_folds + 1 - f) * t
    end = n - (n_folds - f) * t - 1
    role = F.when(F.col("idx") < start, "train").when(F.col("idx") <= end, "test")
    out = (numbered.select("*", folds).select(f.cast("int").alias("fold"), "site_id", "date",
                                               role.alias("role"))
           .where(F.col("role").isNotNull() & (n >= min_rows)))
    return out


def select_sites(daily: DataFrame, min_days: int = 365, max_zero_pct: float = 0.10,
                 top: int | None = None) -> DataFrame:
    """Sites worth modelling: long history, few zero days, volume not in the bottom quarter.

    The 25th percentile is exact (linear interpolation) over the qualifying
    sites' mean volumes; sites are ranked by days x mean volume. All are returned
    unless ``top`` asks for the first few only.
    """
    stats = daily.groupBy("site_id").agg(
        F.count("*").alias("data_days"),
        F.avg("total_volume").alias("avg_volume"),
        F.avg(F.when(F.col("total_volume") == 0, 1.0).otherwise(0.0)).alias("zero_pct"))
    cand = stats.where((F.col("data_days") >= min_days) & (F.col("zero_pct") < max_zero_pct))
    p25 = cand.agg(F.percentile("avg_volume", 0.25)).scalar()
    kept = cand.where(F.col("avg_volume") >= p25)
    score = F.col("data_days") * F.col("avg_volume")
    top_rows = kept if top is None else kept.orderBy(score.desc(), "site_id").limit(top)
    w = Window.orderBy(score.desc(), "site_id")
    return top_rows.select("site_id", F.row_number().over(w).cast("int").alias("rank"),
                           "data_days", "avg_volume", "zero_pct")


def prediction_interval(predictions: DataFrame, lower_ratio: Column | None = None,
                        upper_ratio: Column | None = None) -> DataFrame:
    """Adds ``lower`` and ``upper`` bounds to predictions (column ``predicted``).

    The ratios say what share of a prediction its bounds are; where there are none, they are
    0.85 and 1.15. The lower bound is never below 0, the upper one never below the lower.
    """
    def ratio(given: Column | None, otherwise: float) -> Column:
        return F.lit(otherwise) if given is None else F.coalesce(given, F.lit(otherwise))

    lower = F.col("predicted") * ratio(lower_ratio, FALLBACK_LOWER)
    upper = F.greatest(F.col("predicted") * ratio(upper_ratio, FALLBACK_UPPER), lower)
    return predictions.select("*", F.greatest(lower, F.lit(0.0)).alias("lower"),
                              F.greatest(upper, F.lit(0.0)).alias("upper"))
