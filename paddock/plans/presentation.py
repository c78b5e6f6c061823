"""The presentation layer: race results, standings and scored top-ten finishes.

Each table has a one-pass form (`*_state`) that equals refreshing every delivery
in date order, and a per-delivery refresh that maintains the stored table:

* race results: a delivery's cleaned results joined to the dimension snapshots
  current at that delivery, upserted per (race, driver);
* standings: the seasons a delivery touched are recomputed from all their race
  results and only those `race_year` partitions are rewritten;
* scored finishes: top-ten results with a position score; a match updates only
  the score columns and results corrected out of the top ten are removed.

Dimension snapshots are matched to deliveries by an as-of expression over the
few snapshot dates (resent whole a few times a year, so bounded by the
calendar), so the fact-to-dimension joins stay equi-joins on (id, snapshot
date) with no range condition.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.functions import audit_timestamp, flag_when, position_points, truncate_points
from paddock.operators import tables as K
from paddock.operators.ranking import rank_within
from paddock.operators.versions import asof_date, snapshot_dates
from paddock.plans.layers import BUCKET, LAYER_TABLES, Warehouse, with_bucket
from paddock.plans.processed import clean, deliveries_deduped, read_or_empty
from paddock.session import at_once, written

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
    "driver_name", "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
    "race_time", "points", "position", "file_date", "created_date"]
DRIVER_STANDINGS_COLUMNS = ["race_year", "driver_id", "driver_name", "driver_nationality",
                            "total_points", "wins", "rank"]
CONSTRUCTOR_STANDINGS_COLUMNS = ["race_year", "team", "total_points", "wins", "rank"]
CRR_COLUMNS = ["race_year", "team", "driver_id", "driver_name", "race_id", "position", "points",
               "calculated_points", "created_date", "updated_date"]
CRR_SCHEMA = ("race_year int, team string, driver_id bigint, driver_name string, race_id bigint, "
              "position int, points int, calculated_points int, created_date timestamp, "
              "updated_date timestamp")
RACE_BUCKET_WIDTH = FD.RACES_PER_PARTITION
# Presentation tables are sorted by season inside each bucket file, so recomputing
# the seasons a delivery touched skips the row groups of all other seasons.
PRESENTATION_SORT = ("race_year", "race_id")
# Results columns the presentation tables use; the rest are never read.
RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                  "time", "points", "position"]


# ---------------------------------------------------------------- dimensions

def _dims(raws: dict, upto: str, zone: str) -> dict:
    """Cleaned snapshot rows (every snapshot up to `upto`) keyed by (id, snapshot date)."""
    def rows(feed):
        return clean(feed, raws[feed.name].where(F.col("file_date") <= F.lit(upto)), zone)
    return {
        "races": rows(FD.RACES).select(
            "race_id", "race_year", F.col("name").alias("race_name"),
            F.col("race_timestamp").alias("race_date"), "circuit_id",
            F.col("file_date").alias("races_date")),
        "circuits": rows(FD.CIRCUITS).select(
            "circuit_id", F.col("location").alias("circuit_location"),
            F.col("file_date").alias("circuits_date")),
        "drivers": rows(FD.DRIVERS).select(
            "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
            F.col("nationality").alias("driver_nationality"),
            F.col("file_date").alias("drivers_date")),
        "constructors": rows(FD.CONSTRUCTORS).select(
            "constructor_id", F.col("name").alias("team"),
            F.col("file_date").alias("constructors_date")),
    }


def staged_results(raws: dict, upto: str, zone: str = "UTC", circuits: bool = True) -> DataFrame:
    """Every delivery's cleaned results joined to the snapshots current at that delivery.

    Rows lacking a race, driver or constructor (or circuit, when asked) drop out.
    """
    res = deliveries_deduped(FD.RESULTS, raws["results"].where(F.col("file_date") <= F.lit(upto)),
                             zone, RESULT_COLUMNS)
    names = ["races", "drivers", "constructors"] + (["circuits"] if circuits else [])
    dims = _dims(raws, upto, zone)
    snaps = snapshot_dates({n: raws[n] for n in names}, upto)
    j = res.select("*", *[asof_date("file_date", snaps[n]).alias(f"{n}_date") for n in names])
    j = j.join(dims["races"], ["race_id", "races_date"])
    if circuits:
        j = j.join(dims["circuits"], ["circuit_id", "circuits_date"])
    j = j.join(dims["drivers"], ["driver_id", "drivers_date"])
    j = j.join(dims["constructors"], ["constructor_id", "constructors_date"])
    return j


def _race_results_rows(j: DataFrame, now=None) -> DataFrame:
    return j.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
        "driver_name", "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
        audit_timestamp(now).alias("created_date"))


def race_results_state(raws: dict, upto: str, zone: str = "UTC", now=None) -> DataFrame:
    """race_results after refreshing every delivery up to `upto` in date order.

    Per (race, driver) the latest staged row wins, with the dimension values of
    its own delivery.
    """
    rows = _race_results_rows(staged_results(raws, upto, zone), now)
    rest = [c for c in RACE_RESULTS_COLUMNS if c not in ("race_id", "driver_id")]
    return (rows.groupBy("race_id", "driver_id")
                .agg(F.max_by(F.struct(*rest), F.col("file_date")).alias("_r"))
                .select("race_id", "driver_id", *[F.col("_r").getField(c).alias(c) for c in rest])
                .select(*RACE_RESULTS_COLUMNS))


# ---------------------------------------------------------------- standings

def driver_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season and driver id.

    Name and nationality come from the driver's row with the greatest race id in
    the season, so a renamed driver keeps one row. Drivers without points count.
    """
    agg = (race_results.groupBy("race_year", "driver_id")
           .agg(F.max_by(F.struct("driver_name", "driver_nationality"), F.col("race_id")).alias("_d"),
                F.sum("points").cast("double").alias("total_points"),
                F.count(flag_when(F.col("position") == 1)).alias("wins"))
           .select("race_year", "driver_id", F.col("_d.driver_name").alias("driver_name"),
                   F.col("_d.driver_nationality").alias("driver_nationality"),
                   "total_points", "wins"))
    return rank_within(agg, ["race_year"], ["total_points", "wins"]).select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season and team name (names compared exactly)."""
    agg = (race_results.groupBy("race_year", "team")
           .agg(F.sum("points").cast("double").alias("total_points"),
                F.count(flag_when(F.col("position") == 1)).alias("wins")))
    return rank_within(agg, ["race_year"], ["total_points", "wins"]).select(
        *CONSTRUCTOR_STANDINGS_COLUMNS)


# ---------------------------------------------------------------- scored finishes

def _scored(j: DataFrame) -> DataFrame:
    return j.select(
        "race_year", "team", "driver_id", "driver_name", "race_id", "position",
        truncate_points("points").alias("points"),
        position_points("position").alias("calculated_points"), "file_date")


def calculated_race_results_state(raws: dict, upto: str, zone: str = "UTC", now=None) -> DataFrame:
    """calculated_race_results after refreshing every delivery up to `upto` in date order.

    Per (driver, race), deliveries give events: staged (top ten, dimensions
    found), removed (NULL or worse than tenth) or nothing (top ten, dimension
    missing). The row exists when a staged event follows the last removal; it
    was inserted by the first such staged event (race year, team and name come
    from it) and carries the scores of the last one. It was updated when there
    were several.
    """
    res = deliveries_deduped(FD.RESULTS, raws["results"].where(F.col("file_date") <= F.lit(upto)),
                             zone, RESULT_COLUMNS)
    staged = _scored(staged_results(raws, upto, zone, circuits=False)
                     .where(F.col("position").between(1, 10)))
    removed = (res.where(F.col("position").isNull() | (F.col("position") > 10))
                  .select("driver_id", "race_id", "file_date"))
    ev = (staged.withColumn("_stage", F.lit(True))
                .unionByName(removed.withColumn("_stage", F.lit(False)), allowMissingColumns=True))
    w = Window.partitionBy("driver_id", "race_id")
    ev = ev.withColumn("_last_removed", F.max(F.when(~F.col("_stage"), F.col("file_date"))).over(w))
    alive = ev.where(F.col("_stage") & (F.col("_last_removed").isNull()
                                        | (F.col("file_date") > F.col("_last_removed"))))
    stamp = audit_timestamp(now)
    return (alive.groupBy("driver_id", "race_id")
                 .agg(F.min_by(F.struct("race_year", "team", "driver_name"), F.col("file_date")).alias("_i"),
                      F.max_by(F.struct("position", "points", "calculated_points"),
                               F.col("file_date")).alias("_c"),
                      F.count(F.lit(1)).alias("_n"))
                 .select(F.col("_i.race_year").alias("race_year"), F.col("_i.team").alias("team"),
                         "driver_id", F.col("_i.driver_name").alias("driver_name"), "race_id",
                         F.col("_c.position").alias("position"), F.col("_c.points").alias("points"),
                         F.col("_c.calculated_points").alias("calculated_points"),
                         stamp.alias("created_date"),
                         F.when(F.col("_n") > 1, stamp).cast("timestamp").alias("updated_date")))


# ---------------------------------------------------------------- per-delivery refresh

def _processed_dims(wh: Warehouse) -> dict:
    races = read_or_empty(wh, "races")
    circuits = read_or_empty(wh, "circuits")
    drivers = read_or_empty(wh, "drivers")
    constructors = read_or_empty(wh, "constructors")
    return {
        "races": races.select("race_id", "race_year", F.col("name").alias("race_name"),
                              F.col("race_timestamp").alias("race_date"), "circuit_id"),
        "circuits": circuits.select("circuit_id", F.col("location").alias("circuit_location")),
        "drivers": drivers.select("driver_id", F.col("name").alias("driver_name"),
                                  F.col("number").alias("driver_number"),
                                  F.col("nationality").alias("driver_nationality")),
        "constructors": constructors.select("constructor_id", F.col("name").alias("team")),
    }


def _delivered(wh: Warehouse, file_date: str) -> DataFrame:
    """Rows of the stored results table written by delivery `file_date`."""
    return read_or_empty(wh, "results").where(F.col("file_date") == F.lit(file_date))


def refresh_race_results(spark: SparkSession, wh: Warehouse, file_date: str, now=None) -> list:
    """Upsert a delivery's results, joined to the current snapshots, into race_results.

    Returns the seasons of the upserted rows (the seasons the delivery touched).
    """
    d = _processed_dims(wh)
    j = (_delivered(wh, file_date)
         .join(d["races"], "race_id").join(d["circuits"], "circuit_id")
         .join(d["drivers"], "driver_id").join(d["constructors"], "constructor_id"))
    rows = written(with_bucket(_race_results_rows(j, now).select(*RACE_RESULTS_COLUMNS), RACE_BUCKET_WIDTH), "race-results")
    seasons = K.touched_values(rows, "race_year")
    if not seasons:
        return []
    # One row per (race, driver) by construction: a delivery holds one result per pair.
    K.upsert(rows, wh.table("presentation", "race_results"), ["race_id", "driver_id"], BUCKET,
             check=False, newer_only="file_date", sort_by=PRESENTATION_SORT)
    return seasons


def read_race_results(wh: Warehouse) -> DataFrame | None:
    return wh.read("presentation", "race_results", RACE_RESULTS_COLUMNS)


def refresh_standings(spark: SparkSession, wh: Warehouse, seasons: list) -> list:
    """Recompute only the given seasons from all their race results and rewrite them."""
    if not seasons:
        return []
    rr = read_race_results(wh).where(K.in_partitions("race_year", seasons))
    at_once(lambda: K.overwrite_partitions(driver_standings(rr), wh.table("presentation", "driver_standings"), "race_year"),
            lambda: K.overwrite_partitions(constructor_standings(rr), wh.table("presentation", "constructor_standings"), "race_year"))
    return seasons


def refresh_calculated_race_results(spark: SparkSession, wh: Warehouse, file_date: str,
                                    now=None) -> None:
    """Maintain scored top-ten finishes for one delivery.

    Staged rows (top ten with driver, team and race found) update position,
    points and score on a match and are inserted otherwise; pairs whose result
    in this delivery is unclassified or worse than tenth are removed.
    """
    table = wh.table("presentation", "calculated_race_results")
    empty = spark.createDataFrame([], CRR_SCHEMA)
    K.ensure_table(spark, table, with_bucket(empty, RACE_BUCKET_WIDTH).schema, BUCKET)
    d = _processed_dims(wh)
    res = _delivered(wh, file_date)
    staged = (res.where(F.col("position").between(1, 10))
                 .join(d["drivers"], "driver_id").join(d["constructors"], "constructor_id")
                 .join(d["races"], "race_id"))
    staged = with_bucket(_scored(staged).drop("file_date"), RACE_BUCKET_WIDTH)
    removed = (res.where(F.col("position").isNull() | (F.col("position") > 10))
                  .select("driver_id", "race_id"))
    removed = with_bucket(removed, RACE_BUCKET_WIDTH)
    K.upsert_columns(staged, table, ["driver_id", "race_id"], BUCKET,
                     ["position", "points", "calculated_points"], now=now, delete=removed,
                     check=False, sort_by=PRESENTATION_SORT)


def read_calculated_race_results(wh: Warehouse) -> DataFrame | None:
    return wh.read("presentation", "calculated_race_results", CRR_COLUMNS)


def refresh_presentation(spark: SparkSession, wh: Warehouse, file_date: str, now=None) -> DataFrame:
    """Refresh the four presentation tables for one delivery; standings follow the race results."""
    update_presentation(spark, wh, file_date, now)
    return presentation_counts(spark, wh)


def update_presentation(spark: SparkSession, wh: Warehouse, file_date: str, now=None) -> list:
    """Refresh the four tables and return the seasons that the delivery touched."""
    return at_once(lambda: refresh_standings(spark, wh, refresh_race_results(spark, wh, file_date, now)),
                   lambda: refresh_calculated_race_results(spark, wh, file_date, now))[0]


def presentation_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    def count(name: str) -> tuple:
        stored = wh.read_stored("presentation", name)
        return name, 0 if stored is None else stored.count()

    return spark.createDataFrame(at_once(*[partial(count, name) for name in LAYER_TABLES["presentation"]]), "table_name string, row_count bigint")


def write_presentation_state(spark: SparkSession, wh: Warehouse, raws: dict, upto: str,
                             zone: str = "UTC", now=None) -> None:
    """Write all presentation tables as they stand after every delivery up to `upto`."""
    def results() -> None:
        rr = race_results_state(raws, upto, zone, now)
        K.replace_partitioned(with_bucket(rr, RACE_BUCKET_WIDTH), wh.table("presentation", "race_results"), BUCKET, PRESENTATION_SORT)
        stored = read_race_results(wh)
        at_once(lambda: K.replace_partitioned(driver_standings(stored), wh.table("presentation", "driver_standings"), "race_year"),
                lambda: K.replace_partitioned(constructor_standings(stored), wh.table("presentation", "constructor_standings"), "race_year"))

    def scored() -> None:
        crr = calculated_race_results_state(raws, upto, zone, now)
        K.replace_partitioned(with_bucket(crr, RACE_BUCKET_WIDTH), wh.table("presentation", "calculated_race_results"), BUCKET, PRESENTATION_SORT)

    at_once(results, scored)
