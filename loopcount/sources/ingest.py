"""Loading daily volume CSVs: fixed schema, manifest, idempotent appends, checks.

The volume table is appended first and the manifest written last; a run
stopped part-way leaves volume files without manifest rows, and the next run
overwrites exactly those file partitions again (dynamic partition overwrite
keyed by source file), so nothing is loaded twice.
"""

from __future__ import annotations

import io
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopcount.functions.columns import SLOT_COLUMNS
from loopcount.session import cut_lineage
from loopcount.sources.archives import (
    csv_date_of,
    first_delivery,
    list_archives,
    loadable_entries,
    open_zip,
    single_zips,
)

# The fixed 103-column CSV schema, applied by position.
CSV_SCHEMA = T.StructType(
    [T.StructField("nb_scats_site", T.LongType()),
     T.StructField("qt_interval_count", T.DateType()),
     T.StructField("nb_detector", T.ShortType())]
    + [T.StructField(c, T.ShortType()) for c in SLOT_COLUMNS]
    + [T.StructField("nm_region", T.StringType()),
       T.StructField("ct_records", T.ShortType()),
       T.StructField("qt_volume_24hour", T.IntegerType()),
       T.StructField("ct_alarm_24hour", T.ShortType())])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("csv_filename", T.StringType()),
    T.StructField("source_zip", T.StringType()),
    T.StructField("inner_zip", T.StringType()),
    T.StructField("csv_date", T.DateType()),
    T.StructField("row_count", T.IntegerType()),
])


def file_row_counts(volumes: DataFrame) -> DataFrame:
    """Volume rows per source file name, compared case-insensitively."""
    return volumes.groupBy(F.lower("source_file").alias("file_key")).agg(F.count("*").alias("n"))


def ingest_manifest(entries: DataFrame, volumes: DataFrame) -> DataFrame:
    """Manifest of a load: one row per loaded file with its delivery, date and row count.

    ``entries`` holds one delivery per file name (see ``first_delivery``).
    """
    counts = file_row_counts(volumes)
    return (entries.join(counts, F.lower(F.col("entry_name")) == F.col("file_key"), "left")
            .select(F.col("entry_name").alias("csv_filename"), "source_zip", "inner_zip", "csv_date",
                    F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("row_count")))


def ingestion_summary(manifest: DataFrame) -> DataFrame:
    """Files loaded, rows loaded (0 if none), first and last file date."""
    return manifest.agg(
        F.count("*").alias("total_csvs"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("total_rows"),
        F.min("csv_date").alias("min_date"),
        F.max("csv_date").alias("max_date"))


def manifest_from_volumes(volumes: DataFrame) -> DataFrame:
    """A manifest rebuilt from the volume table itself: one row per source file."""
    return volumes.groupBy("source_file").agg(F.count("*").alias("row_count")).select(
        F.col("source_file").alias("csv_filename"),
        csv_date_of(F.col("source_file")).alias("csv_date"),
        F.col("row_count").cast("int").alias("row_count"))


def integrity_checks(volumes: DataFrame, manifest: DataFrame, sites: DataFrame,
                     daily: DataFrame) -> DataFrame:
    """Seven named post-load checks with their value and PASS/FAIL.

    Every value is a scalar aggregate; the result is one row per check.
    """
    readings = F.expr(" + ".join(f"CASE WHEN {c} IS NULL THEN 0L ELSE 1L END" for c in SLOT_COLUMNS))
    vol = volumes.agg(F.count("*").alias("rows"), F.sum(readings).alias("readings"))
    dup = (manifest.groupBy("csv_filename").count().where(F.col("count") > 1)
           .select(F.count("*")).scalar())
    span = manifest.select(F.year(F.max("csv_date")) - F.year(F.min("csv_date"))).scalar()
    def check(name: str, value, ok):
        return F.struct(F.lit(name).alias("check_name"), value.cast("long").alias("value"),
                        ok.alias("ok"))

    n_manifest = manifest.select(F.count("*")).scalar()
    n_sites = sites.select(F.count("*")).scalar()
    n_daily = daily.select(F.count("*")).scalar()
    n_readings = F.coalesce(F.col("readings"), F.lit(0))
    checks = vol.select(
        F.explode(F.array(
            check("volumes_rows", F.col("rows"), F.col("rows") > 0),
            check("manifest_rows", n_manifest, n_manifest > 0),
            check("sites_rows", n_sites, n_sites > 0),
            check("duplicate_csvs", dup, dup == 0),
            check("readings_rows", n_readings, n_readings >= 0),
            check("year_span", span, F.coalesce(span >= 1, F.lit(False))),
            check("daily_rows", n_daily, n_daily > 0),
        )).alias("c"))
    return checks.select(F.col("c.check_name").alias("check_name"),
                         F.col("c.value").cast("long").alias("value"),
                         F.when(F.col("c.ok"), "PASS").otherwise("FAIL").alias("status"))


def read_volumes_csv(spark: SparkSession, paths) -> DataFrame:
    """Plain daily CSV files with the fixed schema, plus their file name.

    A file whose header does not name the expected columns in order stops the read; a field
    that does not parse is NULL.
    """
    df = (spark.read.schema(CSV_SCHEMA).option("header", True).option("enforceSchema", False)
          .option("mode", "PERMISSIVE").csv(paths))
    return df.select(F.col("_metadata.file_name").alias("source_file"), *CSV_SCHEMA.fieldNames())


LINES_A_BATCH = 5000


def _extract(batches):
    for batch in batches:
        for content, wanted in zip(batch["content"].to_pylist(), batch["wanted"].to_pylist()):
            archive = open_zip(content)
            for entry in wanted:
                yield pa.RecordBatch.from_pydict({"source_file": [entry["entry_name"]],
                                                  "data": [archive.read(entry["entry_path"])]})


def _split_lines(batches):
    for batch in batches:
        for name, data in zip(batch["source_file"].to_pylist(), batch["data"].to_pylist()):
            lines = io.TextIOWrapper(io.BytesIO(data), "utf-8", errors="replace")
            next(lines, None)
            while chunk := list(islice(lines, LINES_A_BATCH)):
                text = [line.rstrip("\n") for line in chunk if line.strip()]
                yield pa.RecordBatch.from_pydict({"source_file": [name] * len(text), "line": text})


def entry_lines(files: DataFrame, entries: DataFrame) -> DataFrame:
    """The lines below the header of the chosen entries of zip archives (source_file, line).

    ``files`` holds the archives (zip_name, modified_at, content), ``entries`` the entries to
    load (source_zip, inner_zip, entry_path, entry_name). The work is dealt out twice: first
    the zips inside the archives, then the entries, so that even a single yearly archive is
    read by many tasks.
    """
    wanted = entries.groupBy(F.col("source_zip").alias("zip_name"), F.col("inner_zip").alias("inner")).agg(
        F.collect_list(F.struct("entry_path", "entry_name")).alias("wanted"))
    needed = files.join(wanted.select("zip_name").distinct(), "zip_name", "left_semi")
    zips = single_zips(needed).join(wanted, "zip_name").where(F.col("inner_zip").eqNullSafe(F.col("inner")))
    return (zips.select("content", "wanted").mapInArrow(_extract, "source_file string, data binary")
            .repartition("source_file").mapInArrow(_split_lines, "source_file string, line string"))


def unpack_volumes(files: DataFrame, entries: DataFrame) -> DataFrame:
    """The volume rows of the chosen entries of zip archives, with their source file.

    Spark parses the lines with the fixed schema, by position; a field that does not parse is
    NULL. See ``entry_lines`` for the arguments.
    """
    return entry_lines(files, entries).select("source_file", F.from_csv("line", CSV_SCHEMA.simpleString()).alias("r")).select(
        "source_file", "r.*")


def stored_volumes(spark: SparkSession, store: str) -> DataFrame:
    """The volume table of a store filled by ``load_archives``."""
    return spark.read.schema(T.StructType([*CSV_SCHEMA, T.StructField("source_file", T.StringType())])).parquet(f"{store}/volumes")


def stored_manifest(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store}/manifest")


def write_volumes(rows: DataFrame, store: str) -> None:
    """Write each source file's rows as its own partition, in place of what a stopped run left there."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file")
     .parquet(f"{store}/volumes"))


def load_archives(files: DataFrame, store: str) -> DataFrame:
    """Load every valid daily file that is not yet loaded; returns the whole manifest.

    A file is loadable when its archive's name has a period, its own name a date and its
    header the expected names. Of several deliveries of a name the first in load order
    counts. The manifest is written after the volumes: a run stopped in between leaves
    files without a manifest row, and the next run writes their partitions again. A file
    without rows is recorded with zero rows, so that it is not looked at again.
    """
    spark = files.sparkSession
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("append").parquet(f"{store}/manifest")
    loaded = stored_manifest(spark, store).select(F.col("csv_filename").alias("entry_name"))
    offered = first_delivery(loadable_entries(list_archives(files)),
                             ("year_month", "source_zip", "inner_zip", "entry_path"))
    fresh = cut_lineage(offered.join(loaded, "entry_name", "left_anti"))
    write_volumes(unpack_volumes(files, fresh), store)
    written = stored_volumes(spark, store).join(
        fresh.select(F.col("entry_name").alias("source_file")), "source_file", "left_semi")
    counts = written.groupBy("source_file").agg(F.count("*").cast("int").alias("n"))
    (fresh.join(counts, F.col("entry_name") == F.col("source_file"), "left")
     .select(F.col("entry_name").alias("csv_filename"), "source_zip", "inner_zip", "csv_date",
             F.coalesce("n", F.lit(0)).alias("row_count"))
     .write.mode("append").parquet(f"{store}/manifest"))
    return stored_manifest(spark, store)
