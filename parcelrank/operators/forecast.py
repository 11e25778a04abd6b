"""Forecasting next year's violations of every registered building.

A Poisson regression learns how the violations of a year follow from what was
known before it began: the building's violations in the year before, its yearly
average so far and its size. It is trained on the last full year and then
applied one year later, so both times it sees a building as it looked on 1 January.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["last_year", "yearly", "units"]


def _moment(at: dt.datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def _time(column: str) -> Column:
    return F.col(column).cast("timestamp_ntz")


def found_in_year(violations_prepared: DataFrame, start: dt.datetime) -> DataFrame:
    """(bbl, ``found``): violations inspected in the year from ``start``; every row counts."""
    within = (_time("inspectiondate") >= _moment(start)) & (_time("inspectiondate") < _moment(start.replace(year=start.year + 1)))
    return violations_prepared.filter(within).groupBy("bbl").agg(F.count(F.lit(1)).alias("found"))


def known_before(lots_prepared: DataFrame, violations_prepared: DataFrame, moment: dt.datetime) -> DataFrame:
    """One row per building with its features, on a log scale, from the violations that had arrived before ``moment``."""
    arrived = violations_prepared.filter((_time("loaded_at") < _moment(moment)) & (_time("inspectiondate") < _moment(moment)))
    first = arrived.agg(F.min(_time("inspectiondate"))).first()[0]
    years = max((moment - first).days / 365.25, 1.0) if first else 1.0
    recent = _time("inspectiondate") >= _moment(moment.replace(year=moment.year - 1))
    past = arrived.groupBy("bbl").agg(F.count_if(recent).alias("last_year"), (F.count(F.lit(1)) / years).alias("yearly"))
    buildings = lots_prepared.groupBy("bbl").agg(F.max("unitsres").alias("units"))
    # Units are between 0 and a million, so that a mistyped number cannot carry a forecast away.
    size = F.least(F.greatest(F.coalesce("units", F.lit(0.0)), F.lit(0.0)), F.lit(1e6))
    return buildings.join(past, "bbl", "left").select(
        "bbl",
        F.log(F.coalesce("last_year", F.lit(0)) + 0.5).alias("last_year"),
        F.log(F.coalesce("yearly", F.lit(0.0)) + 0.1).alias("yearly"),
        F.log1p(size).alias("units"),
    )


def violation_forecast(
    lots_prepared: DataFrame, registrations_prepared: DataFrame, violations_prepared: DataFrame, start: dt.datetime
) -> DataFrame:
    """Per registered building: violations expected in the year from ``start``, and those found in it.

    The model learns from parcels and from violations that had arrived before
    ``start``, so later records change no forecast. Buildings without past
    violations have a forecast too. If no violation at all is known for the year
    before ``start``, nothing is expected.
    """
    before = start.replace(year=start.year - 1)
    arrived = violations_prepared.filter(_time("loaded_at") < _moment(start))
    target = found_in_year(arrived, before)
    listed = lots_prepared.select("bbl").distinct().join(registrations_prepared.select("bbl"), "bbl", "left_semi")
    now = known_before(lots_prepared, violations_prepared, start).join(listed, "bbl", "left_semi")

    training = known_before(lots_prepared, violations_prepared, before).join(target, "bbl", "left").na.fill(0, ["found"])
    if training.filter("found > 0").isEmpty():
        forecast = now.withColumn("expected", F.lit(0.0))
    else:
        columns = VectorAssembler(inputCols=FEATURES, outputCol="features")
        regression = GeneralizedLinearRegression(family="poisson", link="log", labelCol="found", predictionCol="expected", regParam=1e-3)
        forecast = regression.fit(columns.transform(training)).transform(columns.transform(now))
    actual = found_in_year(violations_prepared, start)
    return forecast.join(actual, "bbl", "left").select(
        "bbl", F.col("expected").alias("expected_violations"), F.coalesce("found", F.lit(0)).cast("bigint").alias("actual_violations")
    )
