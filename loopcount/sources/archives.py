"""The listing of delivered zip archives: periods, CSV dates, headers, batches.

A listing has one row per archive entry: source_zip, inner_zip (a monthly zip
inside a yearly one, else NULL), entry_name (NULL for an empty archive),
header (first CSV line split at commas), entry_bytes, modified_at. It can be
produced from the zip files themselves with ``list_archives`` or be
delivered as a table.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopcount.functions.columns import EXPECTED_HEADER

# English month names in calendar order, as they appear in archive names.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]

BOM = "﻿"


def period_of(name: Column) -> Column:
    """Period of an archive from its file name, 'YYYY-MM', 'YYYY' or NULL.

    On the lower-cased name: a month name anywhere with the name's first four
    digits; else the first '_' + six digits as 'YYYY-MM'; else '_' + four
    digits as 'YYYY'. The first month name in calendar order wins.
    """
    low = F.lower(name)
    year4 = F.regexp_extract(low, r"(\d{4})", 1)
    month_num = None
    for i in range(len(MONTH_NAMES) - 1, -1, -1):
        m = MONTH_NAMES[i]
        month_num = F.when(low.contains(m), F.lit(f"{i + 1:02d}")) if month_num is None else \
            F.when(low.contains(m), F.lit(f"{i + 1:02d}")).otherwise(month_num)
    ym6 = F.regexp_extract(low, r"_(\d{4})(\d{2})", 0)
    y4 = F.regexp_extract(low, r"_(\d{4})", 1)
    return (F.when(month_num.isNotNull() & (year4 != ""), F.concat(year4, F.lit("-"), month_num))
            .when(ym6 != "", F.concat(F.regexp_extract(low, r"_(\d{4})(\d{2})", 1), F.lit("-"),
                                      F.regexp_extract(low, r"_(\d{4})(\d{2})", 2)))
            .when(y4 != "", y4))


def archive_year_month(listing: DataFrame) -> DataFrame:
    """One row per archive: its period parsed from the name (NULL if none)."""
    return listing.select("source_zip").distinct().select(
        "source_zip", period_of(F.col("source_zip")).alias("year_month"))


def csv_date_of(name: Column) -> Column:
    """Day of a CSV from its name VSDATA_YYYYMMDD.csv (case ignored); NULL if not a real date."""
    digits = F.regexp_extract(name, r"(?i)^VSDATA_(\d{8})\.csv", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def csv_file_date(listing: DataFrame) -> DataFrame:
    """One row per distinct CSV entry name with its parsed day and validity."""
    names = listing.where(F.col("entry_name").isNotNull()).select("entry_name").distinct()
    d = csv_date_of(F.col("entry_name"))
    return names.select("entry_name", d.alias("csv_date"), d.isNotNull().alias("valid"))


def clean_header(header: Column) -> Column:
    """Header names with a leading byte-order mark removed from the first and each trimmed."""
    return F.transform(header, lambda h, i: F.regexp_replace(
        F.when(i == 0, F.regexp_replace(h, "^" + BOM, "")).otherwise(h), r"^\s+|\s+$", ""))


def header_checks(header: Column) -> tuple[Column, Column, Column]:
    """(valid, missing, unexpected) for a header array against the expected 103 names."""
    expected = F.array(*[F.lit(c) for c in EXPECTED_HEADER])
    cleaned = clean_header(header)
    valid = F.coalesce(cleaned == expected, F.lit(False))
    missing = F.array_sort(F.array_except(expected, cleaned))
    unexpected = F.array_sort(F.array_except(cleaned, expected))
    return valid, missing, unexpected


def validate_header(listing: DataFrame) -> DataFrame:
    """Per CSV entry: whether its header equals the expected list, and the differences."""
    rows = listing.where(F.col("entry_name").isNotNull() & F.col("header").isNotNull())
    valid, missing, unexpected = header_checks(F.col("header"))
    return rows.select("source_zip", "inner_zip", "entry_name", valid.alias("valid"),
                       missing.alias("missing"), unexpected.alias("unexpected"))


def _is_csv(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def discover_sources(listing: DataFrame) -> DataFrame:
    """One row per archive with a period: kind, period, inner zips, CSV count, header validity.

    kind is 'yearly' with inner zips, 'monthly' with CSV entries only, 'empty'
    otherwise. header_valid is that of the first CSV entry by (inner_zip,
    entry_name); NULL without CSVs.
    """
    is_csv = F.coalesce(_is_csv(F.col("entry_name")), F.lit(False))
    valid, _, _ = header_checks(F.col("header"))
    per_zip = listing.groupBy("source_zip").agg(
        F.count_distinct("inner_zip").cast("int").alias("n_inner"),
        F.count_if(is_csv).cast("int").alias("n_csv"),
        F.min_by(valid, F.when(is_csv, F.struct(F.col("inner_zip"), F.col("entry_name"))))
        .alias("first_valid"))
    ym = period_of(F.col("source_zip"))
    kind = (F.when(F.col("n_inner") > 0, "yearly").when(F.col("n_csv") > 0, "monthly").otherwise("empty"))
    return (per_zip.select("source_zip", kind.alias("kind"), ym.alias("year_month"), "n_inner", "n_csv",
                           F.when(F.col("n_csv") > 0, F.col("first_valid")).alias("header_valid"))
            .where(F.col("year_month").isNotNull()))


def select_months(listing: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Monthly batches: one per inner zip of a yearly archive, one per monthly archive.

    A batch is labelled with the period parsed from its own zip name; with a
    month list only batches whose parsed period equals one of the months are
    kept (a bare year never matches). Listing the batches is the dry run.
    """
    is_csv = F.coalesce(_is_csv(F.col("entry_name")), F.lit(False))
    src = discover_sources(listing).where(F.col("kind") != "empty").select("source_zip", "kind",
                                                                            F.col("year_month").alias("zym"))
    batches = (listing.join(src, "source_zip")
               .where(((F.col("kind") == "yearly") & F.col("inner_zip").isNotNull())
                      | (F.col("kind") == "monthly"))
               .groupBy("source_zip", "inner_zip", "kind", "zym")
               .agg(F.count_if(is_csv).cast("int").alias("n_csv")))
    label = F.when(F.col("kind") == "yearly", period_of(F.col("inner_zip"))).otherwise(F.col("zym"))
    out = batches.select("source_zip", "inner_zip", label.alias("year_month"), "n_csv")
    if months:
        out = out.where(F.col("year_month").isin(list(months)))
    return out


def loadable_entries(listing: DataFrame) -> DataFrame:
    """CSV entries that may be loaded: archive with a period and CSVs, named date, valid header.

    Keeps the other columns of the listing and adds year_month (the archive's period)
    and csv_date.
    """
    src = discover_sources(listing).where(F.col("n_csv") > 0).select("source_zip", "year_month")
    valid, _, _ = header_checks(F.col("header"))
    d = csv_date_of(F.col("entry_name"))
    return (listing.join(src, "source_zip")
            .where(F.col("entry_name").isNotNull() & d.isNotNull() & valid)
            .withColumn("csv_date", d).drop("header"))


def first_delivery(entries: DataFrame,
                   order: tuple[str, ...] = ("year_month", "source_zip", "inner_zip")) -> DataFrame:
    """One delivery per entry name: the first in load order (period, zip, inner zip)."""
    rest = [c for c in entries.columns if c != "entry_name"]
    return (entries.groupBy("entry_name").agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("d"))
            .select("entry_name", "d.*"))


def new_files_only(entries: DataFrame, manifest: DataFrame) -> DataFrame:
    """Entries whose name (exact string) is not in the manifest; repeated deliveries each kept."""
    names = manifest.select(F.col("csv_filename").alias("entry_name"))
    return entries.join(names, "entry_name", "left_anti").select(
        "source_zip", "inner_zip", "entry_name", "csv_date")


LISTING_SCHEMA = T.StructType([
    T.StructField("source_zip", T.StringType()),
    T.StructField("inner_zip", T.StringType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("entry_path", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("entry_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])


def open_zip(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or None if it cannot be opened."""
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None


def members(archive: zipfile.ZipFile | None) -> list[zipfile.ZipInfo]:
    """The files of an archive by path, without folders."""
    return sorted((i for i in archive.infolist() if not i.is_dir()), key=lambda i: i.filename) if archive else []


def _is_zip(info: zipfile.ZipInfo) -> bool:
    return info.filename.lower().endswith(".zip")


SINGLE_ZIPS_SCHEMA = "zip_name string, modified_at timestamp, inner_zip string, content binary"


def _single_zips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, modified, content in zip(batch["zip_name"], batch["modified_at"], batch["content"]):
            archive = open_zip(content)
            files = members(archive)
            found = [(name, modified, info.filename, archive.read(info)) for info in files if _is_zip(info)]
            if len(found) < len(files) or not files:
                found.append((name, modified, None, content))
            for row in found:  # one by one: each may be large
                yield pd.DataFrame([row], columns=["zip_name", "modified_at", "inner_zip", "content"])


def single_zips(files: DataFrame) -> DataFrame:
    """Archives (zip_name, modified_at, content) and the zips inside them, one row each, dealt anew.

    A yearly archive is so read by as many tasks as it has months. ``inner_zip`` is null for
    an archive's own row, which it has if it holds files other than zips, or none at all.
    """
    return (files.select("zip_name", "modified_at", "content").mapInPandas(_single_zips, SINGLE_ZIPS_SCHEMA)
            .repartition("zip_name", "inner_zip"))


def _header_of(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> list[str] | None:
    """The first line split at commas; None for damaged bytes anywhere in the entry or no UTF-8."""
    try:
        with archive.open(entry) as file:
            line = file.readline()
            while file.read(1 << 20):
                pass
        return line.decode("utf-8").rstrip("\r\n").split(",")
    except (UnicodeDecodeError, zipfile.BadZipFile, zlib.error, EOFError):
        return None


def _list_archives(batches):
    for pdf in batches:
        rows = []
        for name, modified, inner, content in zip(pdf["zip_name"], pdf["modified_at"], pdf["inner_zip"], pdf["content"]):
            archive = open_zip(content)
            listed = [info for info in members(archive) if inner or not _is_zip(info)]
            rows += [(name, inner, info.filename.rsplit("/", 1)[-1], info.filename, _header_of(archive, info),
                      info.file_size, modified) for info in listed]
            if not listed:
                rows.append((name, inner, None, None, None, 0, modified))
        yield pd.DataFrame(rows, columns=LISTING_SCHEMA.fieldNames())


def list_archives(files: DataFrame) -> DataFrame:
    """The listing of zip archives given as rows (zip_name, modified_at, content).

    Entries are read through once, so a damaged one shows no header and is never
    loaded; ``entry_path`` is the entry's place in its zip. A zip that is empty or
    cannot be opened keeps one row without an entry.
    """
    return single_zips(files).mapInPandas(_list_archives, LISTING_SCHEMA)


def archive_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The zip archives of a folder as rows (zip_name, modified_at, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(raw_dir)
            .select(F.col("_metadata.file_name").alias("zip_name"),
                    F.col("modificationTime").alias("modified_at"), "content"))
