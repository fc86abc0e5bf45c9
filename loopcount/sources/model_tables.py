"""Result tables that hold rows of many models, of which one model's can be replaced.

Every model's rows lie in a folder of their own, one for each version, and a small table
says which version counts. Replacing a model's rows writes the next version and then its
number: nothing is deleted, other models' files are never touched, and a run that is
stopped leaves the rows as they were. Repeated, it writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopcount.session import cut_lineage

VERSION_SCHEMA = "model_id string, version long"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions").groupBy("model_id").agg(
        F.max("version").alias("version"))


def replace_for_model(rows: DataFrame, models: DataFrame, path: str) -> None:
    """Let ``rows`` take the place of all stored rows of the given ``models`` (column ``model_id``).

    A model without new rows has none afterwards. ``rows`` may be made from the stored
    table itself. The table is created if ``path`` does not exist.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], VERSION_SCHEMA).write.mode("append").parquet(f"{path}/versions")
    following = cut_lineage(models.select("model_id").distinct().join(_versions(spark, path), "model_id", "left").select(
        "model_id", (F.coalesce("version", F.lit(0)) + 1).alias("version")))
    (rows.join(following, "model_id").withColumn("model", F.col("model_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model", "version")
     .parquet(f"{path}/rows"))
    following.write.mode("append").parquet(f"{path}/versions")


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all models as last replaced; ``schema`` gives their columns, as in DDL."""
    rows = spark.read.schema(f"{schema}, model string, version long").parquet(f"{path}/rows")
    return rows.join(_versions(spark, path), ["model_id", "version"], "left_semi").select(
        [c for c in rows.columns if c not in ("model", "version")])
