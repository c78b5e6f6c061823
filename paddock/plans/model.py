"""A top-ten finish model: the chance that a car finishes in the top ten.

Features use only what is known before the start: the grid slot (0 means a
pit-lane start), the qualifying position and best session time relative to the
race's best, and the driver's and team's top-ten share in the previous season.
The season-level shares are aggregations joined by (id, season), so no window
runs over one driver's whole history. A logistic regression (Spark MLlib,
distributed) is trained on past seasons and scores the later ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import parse_clock_ms

TRAIN_YEARS = (1996, 2020)
SCORE_YEARS = (2021, 2026)
FEATURES = ["grid_slot", "pit_lane_start", "quali_position", "quali_missing", "quali_gap",
            "driver_prev_share", "team_prev_share", "driver_prev_known", "team_prev_known"]


def _season_share(results: DataFrame, key: str, name: str) -> DataFrame:
    """Top-ten share of a driver or team in each season, keyed to the following season."""
    return (results.groupBy(key, "race_year")
            .agg(F.avg(F.col("label")).alias(name))
            .select(key, (F.col("race_year") + 1).alias("race_year"), name))


def feature_table(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """One row per stored result with its season, label and pre-race features."""
    r = (results.join(races.select("race_id", "race_year"), "race_id")
         .withColumn("label", F.when(F.col("position").between(1, 10), 1.0).otherwise(0.0)))
    q = (qualifying.select("race_id", "driver_id", "position",
                           F.least(parse_clock_ms("q1"), parse_clock_ms("q2"),
                                   parse_clock_ms("q3")).alias("best_ms"))
         .groupBy("race_id", "driver_id")
         .agg(F.min("position").alias("quali_position"), F.min("best_ms").alias("best_ms")))
    race_best = q.groupBy("race_id").agg(F.min("best_ms").alias("race_best_ms"))
    q = q.join(race_best, "race_id").withColumn(
        "quali_gap", (F.col("best_ms") - F.col("race_best_ms")) / F.col("race_best_ms"))
    f = (r.join(q.select("race_id", "driver_id", "quali_position", "quali_gap"),
                ["race_id", "driver_id"], "left")
         .join(_season_share(r, "driver_id", "driver_prev_share"), ["driver_id", "race_year"], "left")
         .join(_season_share(r, "constructor_id", "team_prev_share"),
               ["constructor_id", "race_year"], "left"))
    return f.select(
        "result_id", "race_id", "race_year", "label",
        F.coalesce(F.when(F.col("grid") > 0, F.col("grid")), F.lit(30)).cast("double").alias("grid_slot"),
        F.when(F.coalesce(F.col("grid"), F.lit(0)) <= 0, 1.0).otherwise(0.0).alias("pit_lane_start"),
        F.coalesce(F.col("quali_position"), F.lit(30)).cast("double").alias("quali_position"),
        F.when(F.col("quali_position").isNull(), 1.0).otherwise(0.0).alias("quali_missing"),
        F.least(F.coalesce(F.col("quali_gap"), F.lit(0.1)), F.lit(0.5)).cast("double").alias("quali_gap"),
        F.coalesce(F.col("driver_prev_share"), F.lit(0.0)).alias("driver_prev_share"),
        F.coalesce(F.col("team_prev_share"), F.lit(0.0)).alias("team_prev_share"),
        F.when(F.col("driver_prev_share").isNull(), 0.0).otherwise(1.0).alias("driver_prev_known"),
        F.when(F.col("team_prev_share").isNull(), 0.0).otherwise(1.0).alias("team_prev_known"))


def fit(features: DataFrame):
    """Train the logistic regression on the training seasons."""
    train = features.where(F.col("race_year").between(*TRAIN_YEARS))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
    ])
    return pipe.fit(train)


def score(model, features: DataFrame) -> DataFrame:
    """p_top_ten for every result of the scoring seasons."""
    s = features.where(F.col("race_year").between(*SCORE_YEARS))
    return (model.transform(s)
            .select("result_id", "race_id",
                    vector_to_array("probability")[1].cast("double").alias("p_top_ten")))


def top_ten_finish_model(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Fit on the training seasons and score the later ones.

    The feature table feeds both steps, so it is written once to the session's
    checkpoint folder (a reliable checkpoint): scoring does not recompute the
    joins, and a lost executor is recovered from the written table.
    """
    feats = feature_table(results, qualifying, races)
    if feats.sparkSession.sparkContext.getCheckpointDir():
        feats = feats.checkpoint(eager=True)
    return score(fit(feats), feats)
