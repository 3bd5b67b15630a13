"""A model of equipment failures, learnt from the alarms that came before earlier ones.

Each site-hour is described by the alarm minutes of its last day, against those of the week before, and
by how long ago the site last failed. A logistic regression learns from hours whose outcome was known
when it was trained which of these announce a failure. Readings are reduced to site-hours first;
everything after that works on one row per site and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.operators.prepare import QUALITY_START

#: A failure within this many hours is what is predicted.
HORIZON_HOURS = 48
_ALARMS = ("alarm_low_pressure", "alarm_high_pressure", "alarm_high_temp")
SIGNS = (*(f"{a}_day" for a in _ALARMS), *(f"{a}_change" for a in _ALARMS), "since_failure")


def signs_of_failure(readings: DataFrame, failures: DataFrame, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """One row per site-hour with readings: the signs, and the site's next failure after that hour.

    ``fails`` tells whether it comes within ``horizon_hours``. Rows from before 2024 (reset clocks) don't count.
    """
    hours = (readings.where(F.col("timestamp") >= F.lit(QUALITY_START)).groupBy("installation_id", F.date_trunc("hour", "timestamp").alias("hour"))
             .agg(*(F.count_if(a).alias(a) for a in _ALARMS)).withColumn("at", F.col("hour") + F.expr("INTERVAL 1 HOUR")))
    failed = failures.where("failed_at IS NOT NULL").select("installation_id", F.col("failed_at").alias("at"), F.col("failed_at").alias("failure"))
    order = Window.partitionBy("installation_id").orderBy(F.unix_seconds("at"))
    both = hours.unionByName(failed, allowMissingColumns=True)

    def minutes(alarm: str, first: int, last: int):
        return F.coalesce(F.sum(alarm).over(order.rangeBetween(-first * 3600, -last * 3600)), F.lit(0))

    columns = {"next_failure": F.min("failure").over(order.rangeBetween(0, Window.unboundedFollowing)),
               "last_failure": F.max("failure").over(order.rangeBetween(Window.unboundedPreceding, -1))}
    for a in _ALARMS:
        day, week = minutes(a, 23, 0), minutes(a, 191, 24)
        columns[f"{a}_day"] = F.log1p(day)
        columns[f"{a}_change"] = F.log1p(day) - F.log1p(week / 7)
    known = both.withColumns(columns).where("hour IS NOT NULL")
    days = (F.unix_seconds("at") - F.unix_seconds("last_failure")) / 86400
    within = F.col("next_failure") < F.col("at") + F.expr(f"INTERVAL {horizon_hours} HOURS")
    return known.select("installation_id", "hour", "at", *SIGNS[:-1], F.log1p(F.coalesce(days, F.lit(365.0))).alias("since_failure"),
                        F.coalesce(within, F.lit(False)).alias("fails"))


def _vectors(signs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(SIGNS), outputCol="signs").transform(signs)


def fit(signs: DataFrame, known_at: dt.datetime, horizon_hours: int = HORIZON_HOURS) -> LogisticRegressionModel:
    """Learn from the hours whose horizon had passed at ``known_at``.

    The model's threshold marks as many of these hours as were followed by a failure.
    """
    past = _vectors(signs.where(F.col("at") + F.expr(f"INTERVAL {horizon_hours} HOURS") <= F.lit(known_at)))
    past = past.select("signs", F.col("fails").cast("double").alias("label"))
    if past.isEmpty():
        raise ValueError(f"no site-hour has a known outcome at {known_at}")
    model = LogisticRegression(featuresCol="signs", regParam=0.01).fit(past)
    share = past.agg(F.avg("label")).first()[0]
    risk = model.transform(past).select(vector_to_array("probability")[1].alias("risk"))
    return model.setThreshold(min(max(risk.approxQuantile("risk", [1 - share], 0.001)[0], 0.0), 1.0))


def forecast(signs: DataFrame, model: LogisticRegressionModel, since: dt.datetime) -> DataFrame:
    """Risk of a failure within the horizon for every site-hour from ``since`` on, and whether it was marked.

    ``fails`` is what happened; for the last hours of the data it isn't known yet and counts as no failure.
    """
    scored = model.transform(_vectors(signs.where(F.col("hour") >= F.lit(since))))
    return scored.select("installation_id", "hour", vector_to_array("probability")[1].alias("risk"), (F.col("prediction") == 1).alias("at_risk"), "fails")


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """One row: share of failing hours, and precision and recall of the marked ones."""
    hit = F.count_if(F.col("at_risk") & F.col("fails"))
    return forecasts.agg(F.count("*").alias("hours"), F.avg(F.col("fails").cast("double")).alias("failing_share"),
                         F.try_divide(hit, F.count_if("at_risk")).alias("precision"), F.try_divide(hit, F.count_if("fails")).alias("recall"))
