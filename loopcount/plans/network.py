"""Site network jobs: pair correlations, profile similarity, lags, edges, graph measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopcount.functions.columns import pearson_strength
from loopcount.operators import aggregates, network
from loopcount.plans.sql import DAILY_CTE, PROFILE_CTE
from loopcount.sources.tables import read_volumes


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.daily_volumes(read_volumes(spark, data_dir))


def daily_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily totals for every pair sharing 180+ days."""
    return network.daily_correlation(_daily(spark, data_dir))


DAILY_CORRELATION_SQL = (
    "WITH " + DAILY_CTE + ", "
    "dev AS (SELECT site_id, date, total_volume - avg(total_volume) OVER (PARTITION BY site_id) AS d FROM daily), "
    "ss AS (SELECT site_id, sum(d * d) AS ss FROM dev GROUP BY site_id), "
    "j AS (SELECT a.site_id AS site_a, b.site_id AS site_b, sum(a.d * b.d) AS dot, count(*) AS n "
    "FROM dev a JOIN dev b ON a.date = b.date AND a.site_id < b.site_id GROUP BY ALL) "
    "SELECT site_a, site_b, CASE WHEN sa.ss > 0 AND sb.ss > 0 THEN dot / sqrt(sa.ss * sb.ss) END "
    "AS pearson_daily, n AS n_overlap_days FROM j JOIN ss sa ON sa.site_id = site_a "
    "JOIN ss sb ON sb.site_id = site_b WHERE n >= 180"
)


def profile_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of the 24-hour profiles of every pair of sites."""
    return network.profile_cosine(aggregates.hourly_profile(read_volumes(spark, data_dir)))


PROFILE_COSINE_SQL = (
    "WITH " + PROFILE_CTE + " SELECT a.site_id AS site_a, b.site_id AS site_b, "
    "CASE WHEN list_dot_product(a.profile, a.profile) > 0 AND list_dot_product(b.profile, b.profile) > 0 "
    "THEN list_dot_product(a.profile, b.profile) / (sqrt(list_dot_product(a.profile, a.profile)) * "
    "sqrt(list_dot_product(b.profile, b.profile))) ELSE 0 END AS cosine_hourly "
    "FROM profiles a JOIN profiles b ON a.site_id < b.site_id"
)


def network_edges(spark: SparkSession, data_dir: str, with_lag: bool = True) -> DataFrame:
    """The correlation network (edges with Pearson, cosine and lag) from the volume table.

    Graph measures use only Pearson and cosine, so they skip the intraday lag
    (and the per-site slot series it needs) with ``with_lag=False``.
    """
    volumes = read_volumes(spark, data_dir)
    daily = aggregates.daily_volumes(volumes)
    corr = network.daily_correlation(daily, min_pearson=network.MIN_PEARSON)
    profiles = aggregates.hourly_profile(volumes)
    series = network.slot_series(volumes) if with_lag else None
    return network.correlation_network(corr, profiles, series)


def correlation_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges between strongly correlated sites with alike daily shapes."""
    return network_edges(spark, data_dir)


def lag_xcorr(spark: SparkSession, data_dir: str, by_time: bool = False) -> DataFrame:
    """Best intraday alignment shift of each network pair."""
    edges = network_edges(spark, data_dir, with_lag=False)
    return network.lag_xcorr(edges.select("site_a", "site_b"), network.slot_series(read_volumes(spark, data_dir)),
                             by_time=by_time)


def lag_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``lag_xcorr``, with the sites' counts matched by date and time, so that missing days do no harm."""
    return lag_xcorr(spark, data_dir, by_time=True)


def graph_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree, weighted degree and centrality of each network node."""
    return network.graph_degree(network_edges(spark, data_dir, with_lag=False))


def clustering_coeff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient of each network node."""
    return network.clustering_coeff(network_edges(spark, data_dir, with_lag=False))


def site_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-node graph measures of the site network."""
    return network.site_graph_features(network_edges(spark, data_dir, with_lag=False))


def travel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of sites connected through the network."""
    return network.travel_corridors(network_edges(spark, data_dir, with_lag=False))


def top_pairs(spark: SparkSession, data_dir: str, site_id: int = 4321, min_pearson: float = 0.5,
              limit: int = 10) -> DataFrame:
    """The pairs of one site (default the city-wide site) most correlated above a threshold."""
    pairs = network.daily_correlation(_daily(spark, data_dir), min_pearson=min_pearson, with_site=site_id)
    return network.top_pairs(pairs, site_id, min_pearson, limit)


TOP_PAIRS_SQL = (
    "WITH c AS (" + DAILY_CORRELATION_SQL + ") SELECT position::INT AS position, site_a, site_b, "
    "pearson_daily FROM (SELECT *, row_number() OVER (ORDER BY pearson_daily DESC, site_a, site_b) "
    "AS position FROM c WHERE pearson_daily >= 0.5 AND (site_a = 4321 OR site_b = 4321)) WHERE position <= 10"
)


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the site network."""
    return network.correlation_summary(network_edges(spark, data_dir))


def pair_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each network pair's correlation strength label."""
    edges = network_edges(spark, data_dir, with_lag=False)
    return edges.select("site_a", "site_b", "pearson_daily",
                        pearson_strength(F.col("pearson_daily")).alias("strength"))
