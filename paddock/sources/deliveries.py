"""Landed deliveries as a streaming source whose offsets are delivery dates.

Feeds land under one folder as `<feed>/file_date=<date>/`. The stream announces each
delivery as rows of (feed, file_date), in date order whatever the times of the files,
and a batch holds as many deliveries as asked, one by default. Progress is the last
date announced, so a restarted query goes on with the next one.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class DeliveryReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.root, self.feeds = options["path"], options["feeds"].split(",")
        self.most = int(options.get("deliveries", "1"))

    def landed(self, after: str, upto: str | None = None) -> list[tuple[str, str]]:
        """Each feed's deliveries later than `after`, as (file_date, feed), in order."""
        store, root = fs.FileSystem.from_uri(self.root if "://" in self.root else "file://" + self.root.removeprefix("file:"))
        found = []
        for feed in self.feeds:
            folders = store.get_file_info(fs.FileSelector(f"{root}/{feed}", allow_not_found=True))
            dates = [f.base_name.partition("=")[2] for f in folders if f.base_name.startswith("file_date=")]
            found += [(date, feed) for date in dates if date > after and (upto is None or date <= upto)]
        return sorted(found)

    def initialOffset(self) -> dict:
        return {"date": ""}

    def read(self, start: dict):
        found = self.landed(start["date"])
        dates = sorted({date for date, _ in found})[:self.most]
        if not dates:
            return iter([]), start
        return iter([(feed, date) for date, feed in found if date <= dates[-1]]), {"date": dates[-1]}

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter([(feed, date) for date, feed in self.landed(start["date"], end["date"])])


class LandedDeliveries(DataSource):
    """Options: `path` (the landing folder), `feeds` (names, comma-separated) and `deliveries` (most per batch)."""

    @classmethod
    def name(cls) -> str:
        return "landed_deliveries"

    def schema(self) -> str:
        return "feed string, file_date string"

    def simpleStreamReader(self, schema) -> DeliveryReader:
        return DeliveryReader(self.options)


def delivery_announcements(spark: SparkSession, landing: str, feeds: list[str], deliveries: int = 1) -> DataFrame:
    """The stream of deliveries of some feeds as they land.

    A delivery must land whole: its folders appear when all their files are there. One that
    arrives after a later date has been announced isn't seen; `plans.maintenance` loads such late ones.
    """
    spark.dataSource.register(LandedDeliveries)
    return (spark.readStream.format("landed_deliveries").option("path", landing).option("feeds", ",".join(feeds))
            .option("deliveries", str(deliveries)).load())
