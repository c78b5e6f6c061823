"""The top-ten model beats the constant baseline on held-out seasons."""

from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans.model import feature_table


def test_model_beats_training_share(spark, sf001):
    raws = jobs.load_feeds(spark, sf001, ["results", "qualifying", "races"])
    L = max(r[0] for r in raws["results"].select(F.max("file_date")).collect())
    feats = feature_table(jobs.state(raws, "results", L), jobs.state(raws, "qualifying", L),
                          jobs._races_current(raws, L))
    share = feats.where(F.col("race_year").between(1996, 2020)).agg(F.avg("label")).first()[0]
    scored = jobs.top_ten_finish_model(spark, sf001)
    j = scored.join(feats.select("result_id", "race_id", "label"), ["result_id", "race_id"])
    m = j.agg(F.avg((F.col("p_top_ten") - F.col("label")) ** 2).alias("mse"),
              F.avg((F.lit(share) - F.col("label")) ** 2).alias("base"),
              F.min("p_top_ten").alias("lo"), F.max("p_top_ten").alias("hi"),
              F.count(F.lit(1)).alias("n")).first()
    assert m.n == feats.where(F.col("race_year").between(2021, 2026)).count()
    assert 0.0 <= m.lo and m.hi <= 1.0
    assert m.mse < m.base
