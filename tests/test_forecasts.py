"""Forecasts day by day and time-ordered folds, with formulas in place of fitted models."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from loopcount.operators import features

ORIGIN = dt.date(2025, 12, 30)
CODES = {"region": ["MAR"], "day_of_week": [str(d) for d in range(1, 8)], "month": ["1", "12"], "quarter": ["4"]}


def formula(text: str) -> PipelineModel:
    return PipelineModel([SQLTransformer(statement=f"SELECT *, CAST({text} AS double) AS prediction FROM __THIS__")])


def test_weather_and_events_are_those_of_the_day_before(spark):
    measures = features.WEATHER_MEASURES + features.EVENT_MEASURES
    rows = spark.createDataFrame([(1, dt.date(2025, 1, d), d) for d in (1, 2, 5)], "site_id long, date date, v int")
    found = features.known_before(rows.select("*", *[F.col("v").alias(c) for c in measures])).orderBy("date").collect()
    assert all([r[c] for r in found] == [None, 1, 2] for c in measures)
