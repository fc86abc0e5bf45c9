"""Site coordinates: parse the coordinate file, apply it to the site table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

# Plain decimal numbers with '.' as the point: no letters, no comma decimals.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _clean(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{BOM}?\s+|^{BOM}|\s+$", "")


def parse_site_coords(raw: DataFrame) -> DataFrame:
    """Typed coordinate rows from the raw text columns site_no, latitude, longitude, site_name.

    Fields lose a leading byte-order mark and surrounding white space; a row
    is skipped when its id or either coordinate is blank or not a number.
    Blank names become NULL; ids beyond 64 bits are skipped. Repeated ids are
    kept; ``row_order`` gives their order in the table, taken from the input
    if it has that column.
    """
    order = [] if "row_order" in raw.columns else [F.monotonically_increasing_id().alias("row_order")]
    sid, lat, lon = _clean(F.col("site_no")), _clean(F.col("latitude")), _clean(F.col("longitude"))
    name = _clean(F.col("site_name"))
    ok = (sid.rlike(INTEGER_PATTERN) & lat.rlike(DECIMAL_PATTERN) & lon.rlike(DECIMAL_PATTERN))
    return (raw.select("*", *order)
            .where(F.coalesce(ok, F.lit(False)) & sid.try_cast("long").isNotNull())
            .select("row_order",
                    sid.try_cast("long").alias("site_id"),
                    lat.cast("double").alias("latitude"),
                    lon.cast("double").alias("longitude"),
                    F.when(name != "", name).alias("site_name")))


def read_site_coords(raw: DataFrame) -> DataFrame:
    """Parsed coordinate rows (site_id, latitude, longitude, site_name)."""
    return parse_site_coords(raw).select("site_id", "latitude", "longitude", "site_name")


def read_site_coords_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw coordinate CSV (SITE_NO, LATITUDE, LONGITUDE, SITE_NAME) as text columns."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = {c.lower().lstrip(BOM): c for c in raw.columns}
    return raw.select(*[F.col(cols[k]).alias(k) for k in ["site_no", "latitude", "longitude", "site_name"]])


def geocode_sites(sites: DataFrame, raw_coords: DataFrame) -> DataFrame:
    """Fill coordinates and names of sites that lack them; ``matched`` marks sites updated.

    For an id with several parsed rows the first in file order is used; ids
    not among the sites are ignored; sites that already have coordinates
    keep them.
    """
    parsed = parse_site_coords(raw_coords)
    first = parsed.groupBy("site_id").agg(
        F.min_by(F.struct("latitude", "longitude", "site_name"), F.col("row_order")).alias("c"))
    j = sites.join(first, "site_id", "left")
    lacks = F.col("latitude").isNull() | F.col("longitude").isNull()
    hit = lacks & F.col("c").isNotNull()
    return j.select(
        "site_id", "region",
        F.when(hit, F.col("c.latitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(hit, F.col("c.longitude")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(hit, F.coalesce(F.col("c.site_name"), F.col("intersection_name")))
        .otherwise(F.col("intersection_name")).alias("intersection_name"),
        F.when(hit, 1).otherwise(0).alias("matched"))


def geocode_coverage(sites: DataFrame) -> DataFrame:
    """Number of sites, sites with coordinates, and the share in percent (1 decimal)."""
    return sites.agg(F.count("*").alias("total_sites"),
                     F.count("latitude").alias("sites_with_coords")).select(
        "total_sites", "sites_with_coords",
        F.when(F.col("total_sites") > 0,
               F.round(F.col("sites_with_coords") * 100.0 / F.col("total_sites"), 1)).alias("coverage_pct"))
