"""What the ways of loading results lose, compared version by version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = ["result_id", "race_id", "file_date"]


def lost_versions(appended: DataFrame, upserted: DataFrame, overwritten: DataFrame) -> DataFrame:
    """Delivered results that the upsert or the partition overwrite no longer holds.

    `appended` holds every delivered version. `car_lost` tells that the overwritten
    table has no result at all for that car in that race.
    """
    versions = appended.select(*VERSION, "driver_id").distinct()
    kept = [table.select(*VERSION, F.lit(True).alias(flag)).distinct() for table, flag in ((upserted, "in_upsert"), (overwritten, "in_overwrite"))]
    cars = overwritten.select("race_id", "driver_id", F.lit(True).alias("has_car")).distinct()
    flags = {c: F.coalesce(c, F.lit(False)) for c in ("in_upsert", "in_overwrite")}
    return (versions.join(kept[0], VERSION, "left").join(kept[1], VERSION, "left").withColumns(flags).where("NOT (in_upsert AND in_overwrite)")
            .join(cars, ["race_id", "driver_id"], "left")
            .select("result_id", "race_id", "driver_id", "file_date", "in_upsert", "in_overwrite", F.col("has_car").isNull().alias("car_lost")))
