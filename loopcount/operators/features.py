"""Per site-day features for forecasting.

All site windows share one specification (partition by site, order by date),
so Spark sorts each site's days once and evaluates every lag and rolling
statistic in the same Window node. A site's partition holds one row per day,
so its size is bounded by the length of the history, however many detectors
the site has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = (1, 7, 14, 28)
CLUSTER_LAGS = (1, 7, 14)
HORIZONS = (1, 7, 14, 28)

WEATHER_MEASURES = ["rainfall_mm", "temperature_c", "wind_kmh", "severe_weather_flag"]
EVENT_MEASURES = ["games_count", "concerts_count", "city_events_count", "roadworks_flag",
                  "school_zone_flag"]
GRAPH_MEASURES = ["degree", "weighted_degree", "centrality", "clustering_coeff"]


def site_window():
    return Window.partitionBy("site_id").orderBy("date")


def lag_features(daily: DataFrame) -> DataFrame:
    """Daily total 1, 7, 14 and 28 rows earlier within each site (row lags)."""
    w = site_window()
    return daily.select(
        "site_id", "date", "total_volume",
        *[F.lag("total_volume", k).over(w).alias(f"lag_{k}") for k in LAGS])


def rolling_features(daily: DataFrame) -> DataFrame:
    """Trailing 7- and 28-row means and 7-row sample deviation, current row excluded."""
    w = site_window()
    w7 = w.rowsBetween(-7, -1)
    w28 = w.rowsBetween(-28, -1)
    return daily.select(
        "site_id", "date",
        F.avg("total_volume").over(w7).alias("rolling_mean_7"),
        F.avg("total_volume").over(w28).alias("rolling_mean_28"),
        F.stddev_samp("total_volume").over(w7).alias("rolling_std_7"))


def calendar_columns(date: Column) -> list[Column]:
    """ISO weekday (Mon 1..Sun 7), month, day, ISO week, quarter, weekend flag."""
    dow = (F.weekday(date) + 1).cast("int")
    return [
        dow.alias("day_of_week"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day_of_month"),
        F.weekofyear(date).alias("week_of_year"),
        F.quarter(date).alias("quarter"),
        F.when(dow >= 6, 1).otherwise(0).alias("is_weekend"),
    ]


def calendar_features(daily: DataFrame) -> DataFrame:
    return daily.select("site_id", "date", *calendar_columns(F.col("date")))


HOLIDAY_FLAGS = ["is_public_holiday", "is_school_holiday", "is_day_before_public_holiday",
                 "is_day_after_public_holiday", "is_bridge_day", "is_term_start_week", "is_term_end_week"]


def holiday_dimension(dates: DataFrame, holidays: DataFrame, breaks: DataFrame) -> DataFrame:
    """Seven holiday flags for each distinct date of ``dates`` (column ``date``).

    The calendars are small, fixed-size tables (a few dozen rows a year); they
    are expanded into day sets (public holidays, school days off, first and
    last weeks of term) and matched to the dates with equi-joins.
    """
    d = dates.select("date").distinct()
    public = holidays.select(F.col("holiday_date").alias("hd")).distinct()
    school = (breaks
              .select(F.explode(F.sequence("break_start", "break_end")).alias("sd"))
              .distinct())
    offsets = F.sequence(F.lit(0), F.lit(6))
    term_start = (breaks
                  .select(F.date_add("break_end", 1).alias("t0"))
                  .select("t0", F.explode(offsets).alias("k"))
                  .select(F.date_add("t0", F.col("k")).alias("tsd"), F.year("t0").alias("ty"))
                  .where(F.year("tsd") == F.col("ty"))
                  .select("tsd").distinct())
    term_end = (breaks
                .select(F.date_sub("break_start", 1).alias("t0"))
                .select("t0", F.explode(offsets).alias("k"))
                .select(F.date_add("t0", F.col("k")).alias("ted"), F.year("t0").alias("ty"))
                .where(F.year("ted") == F.col("ty"))
                .select("ted").distinct())

    dow = F.weekday("date") + 1
    out = (d
           .join(F.broadcast(public.withColumnRenamed("hd", "p0")), F.col("date") == F.col("p0"), "left")
           .join(F.broadcast(public.withColumnRenamed("hd", "p1")),
                 F.date_add("date", 1) == F.col("p1"), "left")
           .join(F.broadcast(public.withColumnRenamed("hd", "pm1")),
                 F.date_sub("date", 1) == F.col("pm1"), "left")
           .join(F.broadcast(public.withColumnRenamed("hd", "pm3")),
                 F.date_sub("date", 3) == F.col("pm3"), "left")
           .join(F.broadcast(public.withColumnRenamed("hd", "pp3")),
                 F.date_add("date", 3) == F.col("pp3"), "left")
           .join(F.broadcast(school), F.col("date") == F.col("sd"), "left")
           .join(F.broadcast(term_start), F.col("date") == F.col("tsd"), "left")
           .join(F.broadcast(term_end), F.col("date") == F.col("ted"), "left"))

    def present(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), 1).otherwise(0)

    bridge = (((dow == 1) & F.col("pm3").isNotNull()) | ((dow == 5) & F.col("pp3").isNotNull()))
    return out.select(
        "date",
        present("p0").alias("is_public_holiday"),
        present("sd").alias("is_school_holiday"),
        present("p1").alias("is_day_before_public_holiday"),
        present("pm1").alias("is_day_after_public_holiday"),
        F.when(bridge, 1).otherwise(0).alias("is_bridge_day"),
        present("tsd").alias("is_term_start_week"),
        present("ted").alias("is_term_end_week"),
    )


def external_features(daily: DataFrame, weather: DataFrame, events: DataFrame) -> DataFrame:
    """Weather and local-event measures per site-day, 0 where unknown.

    Repeated copies of a weather or event row count once: rows equal in
    (site, day) are copies, so one row per key is kept before joining.
    """
    w = (weather.dropDuplicates(["site_id", "obs_date"])
         .select(F.col("site_id"), F.col("obs_date").alias("date"), *WEATHER_MEASURES))
    e = (events.dropDuplicates(["site_id", "event_date"])
         .select(F.col("site_id"), F.col("event_date").alias("date"), *EVENT_MEASURES))
    joined = (daily.select("site_id", "date")
              .join(w, ["site_id", "date"], "left")
              .join(e, ["site_id", "date"], "left"))
    return joined.select(
        "site_id", "date",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ["rainfall_mm", "temperature_c", "wind_kmh"]],
        F.coalesce(F.col("severe_weather_flag").cast("int"), F.lit(0)).alias("severe_weather_flag"),
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in EVENT_MEASURES])


#: What may raise or lower the traffic of a site-day; each holds where its value is above 0.
CONDITIONS = ["is_public_holiday", "is_school_holiday", "severe_weather_flag", *EVENT_MEASURES]


def event_impact(daily: DataFrame, holidays: DataFrame, external: DataFrame) -> DataFrame:
    """Traffic under each condition as a share of the site's usual traffic on those weekdays.

    Usual is the median total of the site's days without any condition on the same weekday.
    ``holidays`` is as ``holiday_dimension`` gives it, ``external`` as ``external_features``.
    """
    days = (daily.select("site_id", "date", "total_volume").join(holidays, "date").join(external, ["site_id", "date"])
            .select("site_id", F.weekday("date").alias("weekday"), "total_volume",
                    F.filter(F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in CONDITIONS]),
                             lambda c: c.isNotNull()).alias("conditions")))
    usual = days.where(F.size("conditions") == 0).groupBy("site_id", "weekday").agg(
        F.percentile("total_volume", 0.5).alias("usual")).where("usual > 0")
    return (days.join(usual, ["site_id", "weekday"]).select("*", F.explode("conditions").alias("condition"))
            .groupBy("site_id", "condition")
            .agg(F.count("*").alias("n_days"), (F.sum("total_volume") / F.sum("usual")).alias("volume_ratio")))


def cluster_daily_mean(daily: DataFrame, clusters: DataFrame) -> DataFrame:
    """Mean daily total of each cluster per day, with its lags 1, 7 and 14 by row.

    The cluster-day table is small (clusters x days), so its window partitions
    are bounded by the number of days.
    """
    members = clusters.select("site_id", "cluster_id").where(F.col("cluster_id").isNotNull())
    means = (daily.select("site_id", "date", "total_volume")
             .join(members, "site_id")
             .groupBy("cluster_id", "date")
             .agg(F.avg("total_volume").alias("cluster_mean_volume")))
    w = Window.partitionBy("cluster_id").orderBy("date")
    return means.select(
        F.col("cluster_id").cast("int").alias("cluster_id"), "date", "cluster_mean_volume",
        *[F.lag("cluster_mean_volume", k).over(w).alias(f"cluster_lag_{k}") for k in CLUSTER_LAGS])


def cluster_feature_join(daily: DataFrame, clusters: DataFrame,
                         cluster_days: DataFrame | None = None) -> DataFrame:
    """Per site-day cluster context, falling back to the site's own values.

    cluster_mean_volume = the cluster's mean that day, else the site's total;
    cluster_lag_k = the cluster's lag, else the site's own row lag;
    site_avg_volume = the site's mean over all its days.
    """
    if cluster_days is None:
        cluster_days = cluster_daily_mean(daily, clusters)
    w = site_window()
    base = daily.select(
        "site_id", "date", "total_volume",
        *[F.lag("total_volume", k).over(w).alias(f"lag_{k}") for k in CLUSTER_LAGS],
        F.avg("total_volume").over(Window.partitionBy("site_id")).alias("site_avg_volume"))
    members = clusters.select("site_id", F.col("cluster_id").cast("int").alias("cluster_id"))
    joined = (base.join(members, "site_id", "left")
              .join(cluster_days.withColumnRenamed("cluster_mean_volume", "cm")
                    .withColumnRenamed("cluster_lag_1", "cl1")
                    .withColumnRenamed("cluster_lag_7", "cl7")
                    .withColumnRenamed("cluster_lag_14", "cl14"),
                    ["cluster_id", "date"], "left"))
    return joined.select(
        "site_id", "date", "cluster_id",
        F.coalesce("cm", F.col("total_volume").cast("double")).alias("cluster_mean_volume"),
        F.coalesce("cl1", F.col("lag_1").cast("double")).alias("cluster_lag_1"),
        F.coalesce("cl7", F.col("lag_7").cast("double")).alias("cluster_lag_7"),
        F.coalesce("cl14", F.col("lag_14").cast("double")).alias("cluster_lag_14"),
        "site_avg_volume")


def top_neighbor(pairs: DataFrame) -> DataFrame:
    """Each site's most correlated other site (largest Pearson, NULLs last,
    ties to the smallest neighbour id).

    Pairs are taken in both directions and reduced with ``min_by`` on a sort
    key, a partial aggregate with no per-site sort.
    """
    both = (pairs.select(F.col("site_a").alias("site_id"), F.col("site_b").alias("neighbor_id"),
                         "pearson_daily")
            .unionByName(pairs.select(F.col("site_b").alias("site_id"),
                                      F.col("site_a").alias("neighbor_id"), "pearson_daily")))
    key = F.struct(F.col("pearson_daily").isNull().alias("null_last"),
                   (-F.col("pearson_daily")).alias("neg_r"),
                   F.col("neighbor_id").alias("id"))
    best = both.groupBy("site_id").agg(F.min_by(F.struct("neighbor_id", "pearson_daily"), key).alias("b"))
    return best.select("site_id", "b.neighbor_id", "b.pearson_daily")


def neighbor_lag_features(daily: DataFrame, neighbors: DataFrame,
                          cluster_days: DataFrame, clusters: DataFrame) -> DataFrame:
    """Yesterday's total at the site's top neighbour and the cluster's mean yesterday.

    Both are equi-joins on (key, date - 1 day) against the daily and cluster-day
    tables; no fallback values.
    """
    nb = neighbors.select("site_id", F.col("neighbor_id").alias("top_neighbor_site_id"))
    prev = daily.select(F.col("site_id").alias("top_neighbor_site_id"),
                        F.date_add("date", 1).alias("date"),
                        F.col("total_volume").alias("top_neighbor_lag_1"))
    members = clusters.select("site_id", F.col("cluster_id").cast("int").alias("cluster_id"))
    corridor = cluster_days.select("cluster_id", F.date_add("date", 1).alias("date"),
                                   F.col("cluster_mean_volume").alias("cluster_corridor_avg"))
    out = (daily.select("site_id", "date")
           .join(nb, "site_id", "left")
           .join(prev, ["top_neighbor_site_id", "date"], "left")
           .join(members, "site_id", "left")
           .join(corridor, ["cluster_id", "date"], "left"))
    return out.select("site_id", "date", "top_neighbor_site_id", "top_neighbor_lag_1",
                      "cluster_corridor_avg")


def lead_target(daily: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Training targets: each site-day's total h rows ahead, rows without one left out."""
    w = site_window()
    leads = daily.select("site_id", "date",
                         *[F.lead("total_volume", h).over(w).alias(f"t{h}") for h in horizons])
    stacked = leads.select(
        "site_id", "date",
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"t{h}").alias("target"))
                            for h in horizons])).alias("x"))
    return (stacked.select("site_id", "date", F.col("x.horizon").cast("int").alias("horizon"),
                           F.col("x.target").alias("target"))
            .where(F.col("target").isNotNull()))


# Feature columns of the model input: four categorical, the rest numeric.
CATEGORICAL_FEATURES = ["region", "day_of_week", "month", "quarter"]
NUMERIC_FEATURES = [
    "is_weekend", "lag_1", "lag_7", "lag_14", "lag_28", "rolling_mean_7", "rolling_mean_28",
    "rolling_std_7", "detector_count", "peak_hour", "cluster_id", "cluster_mean_volume",
    "cluster_lag_1", "cluster_lag_7", "cluster_lag_14", "site_avg_volume",
    "top_neighbor_lag_1", "cluster_corridor_avg", *HOLIDAY_FLAGS, "rainfall_mm", "temperature_c", "wind_kmh",
    "severe_weather_flag", "games_count", "concerts_count", "city_events_count",
    "roadworks_flag", "school_zone_flag", "degree", "weighted_degree", "centrality",
    "clustering_coeff",
]


def build_features(daily: DataFrame, clusters: DataFrame, neighbors: DataFrame,
                   graph: DataFrame, weather: DataFrame, events: DataFrame,
                   holidays: DataFrame, breaks: DataFrame,
                   start_date=None, end_date=None, sites: DataFrame | None = None) -> DataFrame:
    """The full feature matrix, one row per site-day that has a 28-row lag.

    Site and date filters apply last, so lags still see the history before the
    start date, and cluster and neighbour measures the sites left out. Site windows share one specification;
    the joins are all on (site, date) or on small dimensions.
    """
    cluster_days = cluster_daily_mean(daily, clusters)
    w = site_window()
    base = daily.select(
        "site_id", "date", "region", "total_volume", "detector_count", "peak_hour",
        *calendar_columns(F.col("date")),
        *[F.lag("total_volume", k).over(w).alias(f"lag_{k}") for k in LAGS],
        F.avg("total_volume").over(w.rowsBetween(-7, -1)).alias("rolling_mean_7"),
        F.avg("total_volume").over(w.rowsBetween(-28, -1)).alias("rolling_mean_28"),
        F.stddev_samp("total_volume").over(w.rowsBetween(-7, -1)).alias("rolling_std_7"),
        F.avg("total_volume").over(Window.partitionBy("site_id")).alias("site_avg_volume"))
    members = clusters.select("site_id", F.col("cluster_id").cast("int").alias("cluster_id"))
    cd = cluster_days.select("cluster_id", "date", F.col("cluster_mean_volume").alias("cm"),
                             F.col("cluster_lag_1").alias("cl1"), F.col("cluster_lag_7").alias("cl7"),
                             F.col("cluster_lag_14").alias("cl14"))
    corridor = cluster_days.select("cluster_id", F.date_add("date", 1).alias("date"),
                                   F.col("cluster_mean_volume").alias("cluster_corridor_avg"))
    nb = neighbors.select("site_id", F.col("neighbor_id").alias("nb_id"))
    prev = daily.select(F.col("site_id").alias("nb_id"), F.date_add("date", 1).alias("date"),
                        F.col("total_volume").alias("top_neighbor_lag_1"))
    hol = holiday_dimension(daily.select("date"), holidays, breaks)
    ext = external_features(daily, weather, events)
    g = graph.select("site_id", *GRAPH_MEASURES)
    feats = (base
             .join(members, "site_id", "left")
             .join(cd, ["cluster_id", "date"], "left")
             .join(corridor, ["cluster_id", "date"], "left")
             .join(nb, "site_id", "left")
             .join(prev, ["nb_id", "date"], "left")
             .join(hol, "date", "left")
             .join(ext, ["site_id", "date"], "left")
             .join(g, "site_id", "left"))
    out = feats.select(
        "site_id", "date", "region", "total_volume", "detector_count", "peak_hour",
        "day_of_week", "month", "day_of_month", "week_of_year", "quarter", "is_weekend",
        *[f"lag_{k}" for k in LAGS], "rolling_mean_7", "rolling_mean_28", "rolling_std_7",
        "cluster_id",
        F.coalesce("cm", F.col("total_volume").cast("double")).alias("cluster_mean_volume"),
        F.coalesce("cl1", F.col("lag_1").cast("double")).alias("cluster_lag_1"),
        F.coalesce("cl7", F.col("lag_7").cast("double")).alias("cluster_lag_7"),
        F.coalesce("cl14", F.col("lag_14").cast("double")).alias("cluster_lag_14"),
        "site_avg_volume", "top_neighbor_lag_1", "cluster_corridor_avg",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in HOLIDAY_FLAGS],
        *WEATHER_MEASURES, *EVENT_MEASURES,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in GRAPH_MEASURES])
    out = out.where(F.col("lag_28").isNotNull())
    if sites is not None:
        out = out.join(sites.select("site_id").distinct(), "site_id", "left_semi")
    if start_date is not None:
        out = out.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.where(F.col("date") <= F.lit(end_date).cast("date"))
    return out


def known_before(features: DataFrame) -> DataFrame:
    """The feature matrix with yesterday's weather and events in place of those of the day itself.

    Nobody knows them before the day is over; yesterday is the site's row before.
    """
    measures = WEATHER_MEASURES + EVENT_MEASURES
    return features.withColumns({c: F.lag(c).over(site_window()) for c in measures})


def category_vocabularies(train: DataFrame, categorical=CATEGORICAL_FEATURES) -> dict[str, list[str]]:
    """Sorted category values of the training rows, one small list per column.

    A handful of distinct values per column, collected once so that repeated
    encodings (such as forecast steps) need no further jobs.
    """
    def train_cat(c: str) -> Column:
        if c in train.columns:
            return F.coalesce(F.col(c).cast("string"), F.lit("missing"))
        return F.lit("missing")

    row = train.agg(*[F.array_sort(F.collect_set(train_cat(c))).alias(c) for c in categorical]).first()
    return {c: list(row[c] or []) for c in categorical}


def encode_features(features: DataFrame, train: DataFrame | None,
                    categorical=CATEGORICAL_FEATURES, numeric=NUMERIC_FEATURES,
                    vocabularies: dict[str, list[str]] | None = None) -> DataFrame:
    """Model input: categories as ordinal codes learned on ``train``, numbers with NULL as 0.

    Categories are compared as strings (NULL as 'missing'); codes follow the
    sorted order of the training values; a value unseen in training gets -1.
    A missing cluster is -1. Missing columns are created as 0. Each learned
    vocabulary (a handful of distinct values) is a scalar subquery.
    """
    def as_cat(c: str) -> Column:
        if c in features.columns:
            return F.coalesce(F.col(c).cast("string"), F.lit("missing"))
        return F.lit("missing")

    def train_cat(c: str) -> Column:
        if c in train.columns:
            return F.coalesce(F.col(c).cast("string"), F.lit("missing"))
        return F.lit("missing")

    cols = []
    for c in categorical:
        if vocabularies is not None:
            vocab = F.array(*[F.lit(v) for v in vocabularies[c]]).cast("array<string>")
        else:
            vocab = train.agg(F.array_sort(F.collect_set(train_cat(c)))).scalar()
        cols.append((F.array_position(vocab, as_cat(c)) - 1).cast("int").alias(c))
    for c in numeric:
        if c == "cluster_id":
            src = F.col(c).cast("double") if c in features.columns else F.lit(None).cast("double")
            cols.append(F.coalesce(src, F.lit(-1.0)).alias(c))
        elif c in features.columns:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        else:
            cols.append(F.lit(0.0).alias(c))
    keep = [c for c in ["site_id", "date", "total_volume"] if c in features.columns]
    return features.select(*keep, *cols)
