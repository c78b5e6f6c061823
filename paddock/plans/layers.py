"""Where the processed, presentation and quarantine tables live.

A warehouse is one database per layer, each with its own folder under a root.
Race-keyed tables are partitioned by a storage-only
`race_bucket = race_id div width`, so a partition holds many races instead of
one directory per race; readers drop the bucket column.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.feeds import FEEDS
from paddock.operators.tables import read_table

BUCKET = "race_bucket"

# Each layer's tables and the column that partitions them, if any.
LAYER_TABLES = {
    "processed": {feed.name: feed.partition for feed in FEEDS},
    "presentation": {"race_results": BUCKET, "driver_standings": "race_year", "constructor_standings": "race_year",
                     "calculated_race_results": BUCKET},
}


def with_bucket(df: DataFrame, width: int, column: str = "race_id") -> DataFrame:
    """Add the storage bucket of a race-keyed row."""
    return df.withColumn(BUCKET, F.floor(F.col(column) / F.lit(width)).cast("int"))


class Warehouse:
    """The stored layers under one root folder, as databases in Spark's catalog.

    Databases are called `<name>_processed` and so on; without a name, one is made from
    the root. They outlive the session if its catalog does.
    """

    LAYERS = ("processed", "presentation", "quarantine")

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        last = re.sub(r"\W+", "_", self.root.rsplit("/", 1)[-1]).lower()
        self.name = name or f"{last}_{hashlib.sha256(self.root.encode()).hexdigest()[:8]}"
        for layer in self.LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'")

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table(self, layer: str, table: str) -> str:
        """The name by which SQL finds a table."""
        return f"{self.database(layer)}.{table}"

    def read_stored(self, layer: str, table: str) -> DataFrame | None:
        """The table as stored, storage columns included; None if never written."""
        return read_table(self.spark, self.table(layer, table))

    def read(self, layer: str, table: str, columns=None) -> DataFrame | None:
        """The table's rows without storage-only columns, in the given column order."""
        df = self.read_stored(layer, table)
        if df is None:
            return None
        if BUCKET in df.columns:
            df = df.drop(BUCKET)
        if columns is not None:
            df = df.select(*columns)
        return df
