"""Jobs over the delivery listing, the load manifest, coordinates and exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopcount.functions.columns import EXPECTED_HEADER
from loopcount.operators import aggregates, clusters, evaluation, quality
from loopcount.plans import network, serving
from loopcount.session import cut_lineage, scratch_path
from loopcount.sources import archives, coords, ingest, redeliveries
from loopcount.sources.tables import (
    read_archive_entries,
    read_site_locations,
    read_table,
    read_volumes,
    volumes_from_raw,
)

DEPLOY_DAYS = 180
DEPLOY_FALLBACK_CUTOFF = "2025-01-01"


def archive_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period of each delivered archive, from its name."""
    return archives.archive_year_month(read_archive_entries(spark, data_dir))


def csv_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of each CSV entry from its name, with validity."""
    return archives.csv_file_date(read_archive_entries(spark, data_dir))


CSV_FILE_DATE_SQL = (
    "SELECT entry_name, CASE WHEN regexp_matches(entry_name, '^(?i)VSDATA_[0-9]{8}\\.csv') THEN "
    "try_strptime(regexp_extract(entry_name, '^(?i)VSDATA_([0-9]{8})\\.csv', 1), '%Y%m%d')::DATE END "
    "AS csv_date, csv_date IS NOT NULL AS valid FROM (SELECT DISTINCT entry_name FROM archive_entries "
    "WHERE entry_name IS NOT NULL)"
)


def validate_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of each CSV entry."""
    return archives.validate_header(read_archive_entries(spark, data_dir))


_EXPECTED_LIST_SQL = "[" + ", ".join(f"'{c}'" for c in EXPECTED_HEADER) + "]"

VALIDATE_HEADER_SQL = (
    "WITH c AS (SELECT source_zip, inner_zip, entry_name, list_transform(header, lambda h, i: trim(CASE WHEN "
    "i = 1 THEN regexp_replace(h, '^﻿', '') ELSE h END)) AS h FROM archive_entries WHERE entry_name IS "
    "NOT NULL AND header IS NOT NULL) SELECT source_zip, inner_zip, entry_name, h = " + _EXPECTED_LIST_SQL
    + " AS valid, list_sort(list_distinct(list_filter(" + _EXPECTED_LIST_SQL + ", lambda x: NOT "
    "list_contains(h, x)))) AS missing, list_sort(list_distinct(list_filter(h, lambda x: NOT list_contains("
    + _EXPECTED_LIST_SQL + ", x)))) AS unexpected FROM c"
)


def discover_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered archives with kind, period, CSV count and header validity."""
    return archives.discover_sources(read_archive_entries(spark, data_dir))


def select_months(spark: SparkSession, data_dir: str, months=("2024-03", "2025-06")) -> DataFrame:
    """Monthly batches of the delivered archives matching the requested months."""
    return archives.select_months(read_archive_entries(spark, data_dir), list(months))


def loaded_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of a full load: one delivery of every loadable file, with its row count."""
    listing = read_archive_entries(spark, data_dir)
    entries = archives.first_delivery(archives.loadable_entries(listing))
    return ingest.ingest_manifest(entries, read_volumes(spark, data_dir))


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of loading every valid, not yet loaded file of the delivered archives."""
    return loaded_manifest(spark, data_dir)


def load_archives(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the delivered zip archives into a store and rebuild the tables made from its volumes.

    Returns the manifest. ``store`` is the folder of the volumes, the manifest and the site,
    daily and health tables; by default a new one in the checkpoint folder.
    """
    store = store or scratch_path(spark, "store")
    manifest = ingest.load_archives(read_table(spark, data_dir, "archive_files"), store)
    rebuild_tables(volumes_from_raw(ingest.stored_volumes(spark, store)), store)
    return manifest


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day totals that a later delivery of the same file changed."""
    return redeliveries.delivery_changes(read_table(spark, data_dir, "archive_files"))


def rebuild_tables(volumes: DataFrame, store: str) -> None:
    """Replace the site, daily and health tables; missing days are filled with the site's mean.

    The filled days are part of the daily table, marked by zero detectors. Sites keep the
    coordinates and names that they have.
    """
    spark = volumes.sparkSession
    sites = aggregates.site_dimension(volumes, stored_sites(spark, store))
    cut_lineage(sites).write.mode("overwrite").parquet(f"{store}/sites")
    aggregates.detector_health(volumes).write.mode("overwrite").parquet(f"{store}/health")
    counted = cut_lineage(aggregates.daily_volumes(volumes))
    no_clusters = spark.createDataFrame([], "site_id long, cluster_id int")
    filled = quality.impute_missing_days(counted, no_clusters)
    counted.unionByName(filled).write.mode("overwrite").parquet(f"{store}/daily")


SITES_SCHEMA = (
    "site_id long, region string, detector_count int, first_seen date, last_seen date, latitude double, "
    "longitude double, intersection_name string")


def stored_sites(spark: SparkSession, store: str) -> DataFrame:
    """The site table of a store, empty if there is none yet."""
    spark.createDataFrame([], SITES_SCHEMA).write.mode("append").parquet(f"{store}/sites")
    return spark.read.schema(SITES_SCHEMA).parquet(f"{store}/sites")


def geocode_stored_sites(spark: SparkSession, store: str, raw_coords: DataFrame) -> int:
    """Fill coordinates and names into the site table of a store; returns the number of sites changed."""
    sites = stored_sites(spark, store)
    filled = cut_lineage(coords.geocode_sites(sites, raw_coords))
    updated = sites.select("site_id", "detector_count", "first_seen", "last_seen").join(filled, "site_id")
    cut_lineage(updated.select(sites.columns)).write.mode("overwrite").parquet(f"{store}/sites")
    return filled.where("matched = 1").count()


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and first/last file date of what the volume table holds."""
    return ingest.ingestion_summary(ingest.manifest_from_volumes(read_volumes(spark, data_dir)))


INGESTION_SUMMARY_SQL = (
    "WITH m AS (SELECT source_file, count(*) AS row_count, CASE WHEN regexp_matches(source_file, "
    "'^(?i)VSDATA_[0-9]{8}\\.csv') THEN try_strptime(regexp_extract(source_file, "
    "'^(?i)VSDATA_([0-9]{8})\\.csv', 1), '%Y%m%d')::DATE END AS csv_date FROM detector_volumes "
    "GROUP BY source_file) SELECT count(*) AS total_csvs, coalesce(sum(row_count), 0)::BIGINT AS total_rows, "
    "min(csv_date) AS min_date, max(csv_date) AS max_date FROM m"
)


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven post-load checks over volumes, manifest, sites and the daily table."""
    volumes = read_volumes(spark, data_dir)
    return ingest.integrity_checks(volumes, loaded_manifest(spark, data_dir),
                                   aggregates.site_dimension(volumes), aggregates.daily_volumes(volumes))


def read_site_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the coordinate file."""
    return coords.read_site_coords(read_site_locations(spark, data_dir))


def geocode_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site dimension with coordinates applied; matched marks updated sites."""
    sites = aggregates.site_dimension(read_volumes(spark, data_dir))
    return coords.geocode_sites(sites, read_site_locations(spark, data_dir))


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sites with coordinates."""
    return coords.geocode_coverage(geocode_sites(spark, data_dir))


def recent_daily(daily: DataFrame, days: int = DEPLOY_DAYS,
                 fallback_cutoff: str = DEPLOY_FALLBACK_CUTOFF) -> DataFrame:
    """Daily rows of the last ``days`` days before the latest date (fallback cut-off if none)."""
    latest = daily.select(F.max("date")).scalar()
    cutoff = F.date_sub(latest, days)
    any_recent = daily.select(F.count_if(F.col("date") >= F.date_sub(
        daily.select(F.max("date")).scalar(), days))).scalar()
    effective = F.when(any_recent > 0, cutoff).otherwise(F.lit(fallback_cutoff).cast("date"))
    return daily.where(F.col("date") >= effective)


def export_recent(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the copy that a dashboard is deployed with; returns its daily table.

    Sites, clusters, models, forecasts, site metrics and correlations are copied in full, the
    daily table from 180 days before its latest date on. By default the copy goes to a new
    folder in the checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "deploy-copy")
    volumes = read_volumes(spark, data_dir)
    forecasts = read_table(spark, data_dir, "forecast_log")
    tables = {
        "sites": serving.geocoded_sites(spark, data_dir),
        "clusters": clusters.kmeans_sites(cut_lineage(aggregates.hourly_profile(volumes))),
        "models": read_table(spark, data_dir, "model_runs"),
        "forecasts": forecasts,
        "site_metrics": evaluation.site_metrics(forecasts),
        "correlations": network.network_edges(spark, data_dir),
        "daily": recent_daily(cut_lineage(aggregates.daily_volumes(volumes))),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "daily"))
