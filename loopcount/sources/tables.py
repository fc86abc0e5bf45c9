"""Readers for the stored tables, one parquet dataset per table in a folder.

Readers stay lazy and rename the device column names to the names the operators
use, so that column pruning and filters still reach the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopcount.functions.columns import SLOT_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table: ``<data_dir>/<name>.parquet`` (file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def volumes_from_raw(raw: DataFrame) -> DataFrame:
    """Wide volume rows with operator column names.

    site_id, date, detector, region, the 96 slots v00..v95, source_file and the
    device summary columns.
    """
    return raw.select(
        F.col("source_file"),
        F.col("nb_scats_site").alias("site_id"),
        F.col("qt_interval_count").alias("date"),
        F.col("nb_detector").alias("detector"),
        *[F.col(c) for c in SLOT_COLUMNS],
        F.col("nm_region").alias("region"),
        F.col("ct_records"),
        F.col("qt_volume_24hour"),
        F.col("ct_alarm_24hour"),
    )


def read_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector volumes table (one row per loaded CSV line)."""
    return volumes_from_raw(read_table(spark, data_dir, "detector_volumes"))


def read_archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_entries")


def read_site_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinate file as text, with ``row_order``: file name, then row in the file."""
    return read_table(spark, data_dir, "site_locations").select(
        "*", F.struct("_metadata.file_name", "_metadata.row_index").alias("row_order"))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_weather")


def read_local_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "local_events")


def read_public_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "public_holidays")


def read_school_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "school_breaks")


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")
