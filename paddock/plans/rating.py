"""Driver strength apart from the car, from duels between teammates."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import written


def duel_records(head_to_head: DataFrame) -> DataFrame:
    """Wins of every driver over every teammate, all seasons and teams together.

    Each pair has two rows, one from the view of either driver.
    """
    def view(driver, rival, won, lost):
        return head_to_head.select(F.col(driver).alias("driver_id"), F.col(rival).alias("rival_id"),
                                   F.col(won).alias("won"), F.col(lost).alias("lost"))
    return (view("driver_a", "driver_b", "a_ahead", "b_ahead")
            .unionByName(view("driver_b", "driver_a", "b_ahead", "a_ahead"))
            .groupBy("driver_id", "rival_id").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost")))


def driver_skill_rating(head_to_head: DataFrame) -> DataFrame:
    """Each driver's duels, wins and chance of beating an average driver in an equal car.

    A driver rated r beats one rated s with probability 1 / (1 + exp(s - r)). That
    is a logistic regression on +1 for one driver and -1 for the other; its penalty
    is set so that every rating has a standard normal prior. The fit holds one
    number per driver, never the duels. Drivers without a duel stay at one half.
    """
    # Read by every step of the fit, so the results behind them are compared only once.
    pairs = written(duel_records(head_to_head), "duels")
    totals = pairs.groupBy("driver_id").agg(F.sum(F.col("won") + F.col("lost")).alias("duels"), F.sum("won").alias("won"))
    duels = totals.agg(F.sum("duels")).first()[0]
    if not duels:
        return totals.withColumn("strength", F.lit(0.5))
    names = StringIndexer(inputCols=["driver", "rival"], outputCols=["i", "j"], stringOrderType="alphabetAsc").fit(
        pairs.select(F.col("driver_id").cast("string").alias("driver"), F.col("rival_id").cast("string").alias("rival")))
    size = len(names.labelsArray[0])

    @F.udf(VectorUDT())
    def sides(i, j):
        return SparseVector(size, {int(i): 1.0, int(j): -1.0})

    indexed = names.transform(pairs.withColumn("driver", F.col("driver_id").cast("string"))
                              .withColumn("rival", F.col("rival_id").cast("string")))
    # Both views of a pair are present, so each outcome is counted twice: `duels` is the weight of all rows.
    rows = (indexed.select(sides("i", "j").alias("features"),
                           F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("won").cast("double").alias("weight")),
                                             F.struct(F.lit(0.0).alias("label"), F.col("lost").cast("double").alias("weight"))))
                           .alias("outcome"))
            .select("features", "outcome.*").where("weight > 0"))
    fit = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, regParam=2.0 / duels,
                             elasticNetParam=0.0, tol=1e-12, maxIter=1000).fit(rows)
    spark = head_to_head.sparkSession
    ratings = spark.createDataFrame([(int(name), float(r)) for name, r in zip(names.labelsArray[0], fit.coefficients.toArray())],
                                    "driver_id bigint, rating double")
    return totals.join(ratings, "driver_id").select("driver_id", "duels", "won",
                                                    (1 / (1 + F.exp(-F.col("rating")))).alias("strength"))
