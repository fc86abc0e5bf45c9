"""Counts that a later delivery of a daily file changed.

Loading keeps one delivery of each file name, so corrected counts that arrive later go
unnoticed. Here the first archive that a file came in is compared with the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.functions.columns import SLOT_COLUMNS
from loopcount.session import cut_lineage
from loopcount.sources.archives import csv_date_of, header_checks, list_archives, period_of
from loopcount.sources.ingest import CSV_SCHEMA, entry_lines

KEYS = ["csv_filename", "site_id", "date", "detector"]


def file_totals(files: DataFrame, entries: DataFrame, name: str) -> DataFrame:
    """Day total of each file, site, date and detector of the chosen entries, in a column ``name``.

    Equal lines of a file count once. A slot that holds no whole number adds nothing; a line
    without a whole-numbered site and detector or without a date is left out.
    """
    as_text = ", ".join(f"{field} string" for field in CSV_SCHEMA.fieldNames())
    lines = entry_lines(files, entries).distinct().select(
        F.col("source_file").alias("csv_filename"), F.from_csv("line", as_text).alias("r"))
    return lines.select(
        "csv_filename",
        F.expr("try_cast(r.nb_scats_site AS bigint)").alias("site_id"),
        F.when(F.col("r.qt_interval_count").rlike(r"^\d{4}-\d{2}-\d{2}$"),
               F.try_to_date("r.qt_interval_count", "yyyy-MM-dd")).alias("date"),
        F.expr("try_cast(r.nb_detector AS int)").alias("detector"),
        F.expr(" + ".join(f"coalesce(try_cast(r.{c} AS bigint), 0)" for c in SLOT_COLUMNS)).alias("total"),
    ).dropna(subset=KEYS).groupBy(*KEYS).agg(F.sum("total").alias(name))


def delivery_changes(files: DataFrame) -> DataFrame:
    """Day totals that differ between the first and the last delivery of a daily file.

    ``files`` holds the archives (zip_name, modified_at, content). Archives are in the order of
    their time, then their name. File names are compared in lower case. A total that only one
    of both deliveries has is compared with NULL.
    """
    valid, _, _ = header_checks(F.col("header"))
    named = F.col("source_zip").isNotNull() & period_of(F.col("source_zip")).isNotNull()
    entries = cut_lineage(
        list_archives(files).where(named & csv_date_of(F.col("entry_name")).isNotNull() & valid)
        .select("source_zip", "inner_zip", "entry_path", F.lower("entry_name").alias("entry_name"), "modified_at"))
    delivery = F.struct("modified_at", "source_zip")
    repeated = (entries.groupBy("entry_name").agg(F.min(delivery).alias("old"), F.max(delivery).alias("new"))
                .where("old.source_zip <> new.source_zip"))

    def totals(side: str) -> DataFrame:
        chosen = repeated.select("entry_name", f"{side}.source_zip")
        return file_totals(files, entries.join(chosen, ["entry_name", "source_zip"]), f"{side}_total")

    return totals("old").join(totals("new"), KEYS, "full_outer").where(
        ~F.col("old_total").eqNullSafe(F.col("new_total")))
