"""Every job with reference SQL returns the SQL's rows on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import sql as refsql

from compare import assert_same, data_dir

OPEN = ("ingestion_date", "created_date", "updated_date", "data_source")
ORDERED = {n for n in refsql.names() if n.startswith("dominant_") or n.endswith("_by_year")}
ORDERED.discard("dominant_drivers_by_id")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_sql(spark, name, tables):
    folder = os.path.join(data_dir(), tables)
    df = getattr(jobs, name)(spark, folder)
    if name == "calculated_race_results_refresh":
        df = df.withColumn("updated", F.col("updated_date").isNotNull())
    assert_same(df, folder, refsql.load(name), exclude=OPEN, ordered=name in ORDERED)
