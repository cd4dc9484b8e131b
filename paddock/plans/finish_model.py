"""Predicting whether an entry finishes in the top ten, from grid slot, qualifying and past form.

Features per entry: grid slot (0 means a pit-lane start, flagged), qualifying
position (flagged when missing), and the driver's form in the previous season
(top-ten rate and mean classified position, flagged for a first season). Form
is an aggregation per (driver, season) joined to the next season, so it is
partially aggregated and a driver who starts every race is no hotter than
any other key. A logistic regression is fitted with Spark ML on the earlier
seasons and scored on the later ones, which are held out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["grid_slot", "pit_lane", "quali_position", "no_quali", "prior_top10_rate", "prior_mean_position",
            "first_season"]


def entry_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per result of a known race with a driver: features and the top-ten label."""
    rows = results.filter(F.col("driver_id").isNotNull()).join(races.select("race_id", "race_year"), ["race_id"])
    form = rows.groupBy("driver_id", "race_year").agg(
        F.avg(F.when(F.col("position") <= 10, 1.0).otherwise(0.0)).alias("prior_top10_rate"),
        F.avg("position").alias("prior_mean_position"),
    ).withColumn("race_year", F.col("race_year") + 1)
    quali = qualifying.filter(F.col("driver_id").isNotNull()).groupBy("race_id", "driver_id").agg(
        F.min("position").alias("quali_position"))
    joined = rows.join(form, ["driver_id", "race_year"], "left").join(quali, ["race_id", "driver_id"], "left")
    return joined.select(
        "result_id", "race_id", "driver_id", "race_year",
        F.coalesce(F.col("grid"), F.lit(0)).cast("double").alias("grid_slot"),
        (F.coalesce(F.col("grid"), F.lit(0)) == 0).cast("double").alias("pit_lane"),
        F.coalesce(F.col("quali_position"), F.lit(0)).cast("double").alias("quali_position"),
        F.col("quali_position").isNull().cast("double").alias("no_quali"),
        F.coalesce(F.col("prior_top10_rate"), F.lit(0.0)).alias("prior_top10_rate"),
        F.coalesce(F.col("prior_mean_position"), F.lit(0.0)).alias("prior_mean_position"),
        F.col("prior_top10_rate").isNull().cast("double").alias("first_season"),
        F.coalesce(F.col("position") <= 10, F.lit(False)).cast("double").alias("label"),
    )


def split_year(features: DataFrame, held_out_share: float = 0.2) -> int:
    """First season of the held-out part: the latest seasons holding about ``held_out_share`` of entries."""
    per_year = sorted((r.race_year, r["count"]) for r in features.groupBy("race_year").count().collect())
    total = sum(n for _, n in per_year)
    seen = 0
    for year, n in reversed(per_year):
        seen += n
        if seen >= held_out_share * total:
            return year
    return per_year[0][0]


def top_ten_predictions(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Held-out entries with the model's probability and prediction of a top-ten finish."""
    features = entry_features(results, races, qualifying).cache()
    cut = split_year(features)
    train = features.filter(F.col("race_year") < cut)
    test = features.filter(F.col("race_year") >= cut)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "result_id", "race_id", "driver_id", "race_year", "grid_slot", "quali_position", "prior_top10_rate",
        F.col("label").cast("int").alias("top_ten"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )
