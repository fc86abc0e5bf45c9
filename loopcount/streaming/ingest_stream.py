"""Continuous, exactly-once ingestion of arriving daily files.

Arrivals are read with Structured Streaming; each micro-batch is handled in
``foreachBatch``:

1. keep loadable entries (archive with a period, dated name, valid header),
   one delivery per file name;
2. drop names already in the manifest from earlier batches;
3. write the files' volume rows (dynamic overwrite of their source-file
   partitions, so a repeated batch rewrites, never duplicates);
4. write the batch's manifest rows last, into the batch's own partition.

The stream's checkpoint records which arrivals were consumed; a batch that
was cut off is replayed after a restart and, thanks to steps 2-4, ends with
the same manifest and volume rows as an uninterrupted run. Late files are
loaded like any other: nothing is dropped for lateness.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopcount.sources.archives import csv_date_of, header_checks, period_of
from loopcount.sources.ingest import MANIFEST_SCHEMA, file_row_counts, load_archives, stored_manifest

BATCH_MANIFEST = T.StructType([*MANIFEST_SCHEMA, T.StructField("batch_id", T.LongType())])
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _loadable(batch: DataFrame) -> DataFrame:
    valid, _, _ = header_checks(F.col("header"))
    d = csv_date_of(F.col("entry_name"))
    ok = (batch.where(F.col("entry_name").isNotNull() & F.col("header").isNotNull())
          .select("source_zip", "inner_zip", "entry_name", period_of(F.col("source_zip")).alias("ym"),
                  d.alias("csv_date"), valid.alias("valid"), "modified_at")
          .where(F.col("ym").isNotNull() & F.col("csv_date").isNotNull() & F.col("valid")))
    pick = F.min_by(F.struct("source_zip", "inner_zip", "csv_date"),
                    F.struct("modified_at", "ym", "source_zip", "inner_zip"))
    return ok.groupBy("entry_name").agg(pick.alias("d")).select(
        "entry_name", "d.source_zip", "d.inner_zip", "d.csv_date")


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest of all batches, empty before the first; none of them need hold a row."""
    spark.createDataFrame([], BATCH_MANIFEST).write.mode("append").partitionBy("batch_id").parquet(path)
    return spark.read.schema(BATCH_MANIFEST).parquet(path)


def make_batch_writer(volumes: DataFrame, volumes_path: str, manifest_path: str):
    """The ``foreachBatch`` function: load one micro-batch of arrivals exactly once."""
    counts = file_row_counts(volumes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _manifest(spark, manifest_path).where(F.col("batch_id") < batch_id)
        entries = _loadable(batch).join(done.select(F.col("csv_filename").alias("entry_name")), "entry_name",
                                        "left_anti").persist()
        keys = entries.select(F.lower("entry_name").alias("file_key"))
        rows = volumes.join(keys, F.lower(volumes["source_file"]) == keys["file_key"], "left_semi")
        (rows.withColumn("file_key", F.lower("source_file"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_key").parquet(volumes_path))
        manifest = (entries.join(counts, F.lower(F.col("entry_name")) == F.col("file_key"), "left")
                    .select(F.col("entry_name").alias("csv_filename"), "source_zip", "inner_zip", "csv_date",
                            F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("row_count"),
                            F.lit(batch_id).cast("long").alias("batch_id")))
        (manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(manifest_path))
        entries.unpersist()

    return write_batch


def stream_ingest(spark: SparkSession, arrivals_path: str, arrivals_schema, volumes: DataFrame,
                  out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Run the ingest stream over everything that has arrived, then return the manifest.

    ``arrivals_path`` is a folder (or file) of arrival listings read as a
    stream; ``volumes`` gives each file's rows. Outputs live under
    ``out_dir``: volumes/, manifest/ and the stream checkpoint. Calling it
    again resumes from the checkpoint and adds only new arrivals.
    """
    volumes_path = os.path.join(out_dir, "volumes")
    manifest_path = os.path.join(out_dir, "manifest")
    checkpoint = os.path.join(out_dir, "checkpoint")
    stream = (spark.readStream.schema(arrivals_schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(arrivals_path))
    query = (stream.writeStream
             .foreachBatch(make_batch_writer(volumes, volumes_path, manifest_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return _manifest(spark, manifest_path).select(MANIFEST_SCHEMA.fieldNames())


def stream_archives(spark: SparkSession, folder: str, store: str, archives_per_batch: int = 1) -> DataFrame:
    """Load the zip archives that have arrived in a folder into a store; returns the manifest.

    Called again, it goes on with the archives that came since. A batch that was stopped is
    loaded again from the start, which ``load_archives`` turns into the same volumes and
    manifest as without the stop.
    """
    arriving = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                .option("pathGlobFilter", "*.zip").option("maxFilesPerTrigger", archives_per_batch).load(folder))
    files = arriving.select(F.element_at(F.split("path", "/"), -1).alias("zip_name"),
                            F.col("modificationTime").alias("modified_at"), "content")
    query = (files.writeStream.foreachBatch(lambda batch, _: load_archives(batch, store))
             .option("checkpointLocation", f"{store}/archive-stream").trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_manifest(spark, store)
