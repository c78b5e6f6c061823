"""Repairs of a loaded warehouse: late and withdrawn deliveries, resets, restated names.

A delivery that arrives late or is withdrawn changes the tables only where its own
rows lie and, if it carries snapshots, where later deliveries took their details
from them. Those race buckets are computed again from the raw history; all other
partitions keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.operators import tables as K
from paddock.operators.versions import latest_date, latest_per_key, snapshot_dates
from paddock.plans import presentation as G
from paddock.plans import processed as P
from paddock.plans.layers import BUCKET, LAYER_TABLES, Warehouse, with_bucket
from paddock.session import new_work_dir


# ---------------------------------------------------------------- reset

def reset_layers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Drop both layers, create them again, and report each table's rows; missing and empty tables have no row.

    Afterwards no table or view of the old layers can be read, neither by name nor from its files.
    """
    dropped = []
    for layer, tables in LAYER_TABLES.items():
        for name in tables:
            stored = wh.read_stored(layer, name)
            rows = stored.count() if stored is not None else 0
            if rows:
                dropped.append((layer, name, rows))
        K.reset_layer(spark, wh.database(layer))
    return spark.createDataFrame(dropped, "layer string, table_name string, rows_dropped bigint")


# ---------------------------------------------------------------- late and withdrawn deliveries

def _buckets(results: DataFrame, width: int) -> list:
    return K.touched_values(with_bucket(results.where("raceId IS NOT NULL"), width, "raceId"), BUCKET)


def _in_buckets(raw: DataFrame, buckets: list, width: int) -> DataFrame:
    return with_bucket(raw, width, "raceId").where(F.col(BUCKET).isin(buckets)).drop(BUCKET)


def _affected_results(raws: dict, changed: str) -> DataFrame:
    """Results of the deliveries whose rows or details depend on the delivery `changed`.

    These are its own and, for each snapshot it carries, those up to the next snapshot of that feed.
    """
    results = raws["results"]
    dates = snapshot_dates({feed.name: raws[feed.name] for feed in FD.SNAPSHOT_FEEDS})
    ends = [min([d for d in known if d > changed], default=None) for known in dates.values() if changed in known]
    if not ends:
        return results.where(F.col("file_date") == changed)
    later = results.where(F.col("file_date") >= changed)
    return later if None in ends else later.where((F.col("file_date") < max(ends)) | (F.col("file_date") == changed))


def restore_presentation(spark: SparkSession, wh: Warehouse, raws: dict, affected: DataFrame) -> None:
    """Compute the presentation tables again for the races of the `affected` results."""
    width = G.RACE_BUCKET_WIDTH
    buckets = _buckets(affected, width)
    if not buckets:
        return
    part = raws | {"results": _in_buckets(raws["results"], buckets, width)}
    upto = latest_date(raws["results"]) or ""
    table = wh.table("presentation", "race_results")
    stored = K.read_table(spark, table)
    here = F.col(BUCKET).isin(buckets)
    seasons = set(K.touched_values(stored.where(here), "race_year")) if stored is not None else set()
    K.replace_parts(with_bucket(G.race_results_state(part, upto), width), table, BUCKET, buckets, G.PRESENTATION_SORT)
    stored = K.read_table(spark, table)
    if stored is not None:
        seasons |= set(K.touched_values(stored.where(here), "race_year"))
    restore_standings(wh, seasons)
    K.replace_parts(with_bucket(G.calculated_race_results_state(part, upto), width),
                   wh.table("presentation", "calculated_race_results"), BUCKET, buckets, G.PRESENTATION_SORT)


def restore_standings(wh: Warehouse, seasons) -> None:
    """Recompute both standings of the given seasons; a season without results loses its rows."""
    results = G.read_race_results(wh)
    if not seasons or results is None:
        return
    of_seasons = results.where(K.in_partitions("race_year", seasons))
    for name, standings in (("driver_standings", G.driver_standings), ("constructor_standings", G.constructor_standings)):
        K.replace_parts(standings(of_seasons), wh.table("presentation", name), "race_year", list(seasons))


def load_late_delivery(spark: SparkSession, wh: Warehouse, raws: dict, late: str, data_source: str) -> None:
    """Load a delivery after newer ones, so that all tables end as if it had come in time.

    `raws` is the raw history including the late delivery. Newer rows and newer
    snapshots stay; loading it again changes only audit stamps.
    """
    for feed in FD.FEEDS:
        stored = P.read_processed(wh, feed.name) if feed.kind == "snapshot" else None
        newest = latest_date(stored) if stored is not None else None
        if newest is None or newest <= late:
            P.ingest_feed(spark, wh, feed, raws[feed.name], late, data_source)
    restore_presentation(spark, wh, raws, _affected_results(raws, late))


def withdraw_delivery(spark: SparkSession, wh: Warehouse, raws: dict, faulty: str, data_source: str) -> DataFrame:
    """Undo one delivery and list the driver standings that this changes.

    `raws` is the whole raw history, which keeps the delivery. All tables end as if
    it had never arrived: replaced values return and rows that only it brought go.
    """
    rest = {name: raw.where(F.col("file_date") != faulty) for name, raw in raws.items()}
    before = _kept_standings(spark, wh)
    for feed in FD.FEEDS:
        if feed.kind == "snapshot":
            stored = P.read_processed(wh, feed.name)
            if stored is not None and latest_date(stored) == faulty:
                P.write_state(wh, feed, rest[feed.name], faulty, data_source)
            continue
        buckets = _buckets(raws[feed.name].where(F.col("file_date") == faulty), feed.bucket_width)
        if buckets:
            state = P.stored_state(feed, _in_buckets(rest[feed.name], buckets, feed.bucket_width), data_source)
            K.replace_parts(state, wh.table("processed", feed.name), BUCKET, buckets, together=True)
    rejects = wh.read_stored("quarantine", "results_rejects")
    if rejects is not None and not rejects.where(F.col("file_date") == faulty).isEmpty():
        K.empty_folders(spark, wh.table("quarantine", "results_rejects"), [K.folder_name("file_date", faulty)])
    restore_presentation(spark, wh, rest, _affected_results(raws, faulty))
    return standings_changes(before, wh.read("presentation", "driver_standings", G.DRIVER_STANDINGS_COLUMNS))


def _kept_standings(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """A copy of the driver standings that later writes leave alone."""
    path = new_work_dir(spark, "standings-before")
    K.write_parquet(wh.read("presentation", "driver_standings", G.DRIVER_STANDINGS_COLUMNS), path)
    return spark.read.parquet(path)


def standings_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Drivers whose points, wins or rank in a season differ, or that have a row on one side only."""
    figures = {"points": "total_points", "wins": "wins", "rank": "rank"}
    both = (before.withColumn("side", F.lit("before")).unionByName(after.withColumn("side", F.lit("after")))
            .groupBy("race_year", "driver_id")
            .agg(*[F.max(F.when(F.col("side") == side, F.struct(*figures.values()))).alias(side) for side in ("before", "after")]))
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "race_year", "driver_id",
        *[F.col(f"{side}.{column}").alias(f"{name}_{side}") for name, column in figures.items() for side in ("before", "after")])


# ---------------------------------------------------------------- restated names

RESTATED = ["race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
            "driver_nationality", "team"]


def newest_details(raws: dict, upto: str, zone: str = "UTC") -> dict:
    """For each id, its row in the latest snapshot up to a date that lists it."""
    return {feed.name: latest_per_key(P.clean(feed, P.usable(feed, raws[feed.name]).where(F.col("file_date") <= upto), zone), feed.keys)
            for feed in FD.SNAPSHOT_FEEDS}


def restate_race_results(spark: SparkSession, wh: Warehouse, raws: dict) -> DataFrame:
    """Give stored race results the newest known names and details; list every changed value.

    Where a race, circuit, driver or team is missing from all snapshots, the stored
    values stay. Both standings of the changed seasons and the names in the scored
    finishes follow. Running it again finds nothing to change.
    """
    upto = latest_date(raws["results"]) or ""
    new = newest_details(raws, upto)

    def known(name, key, alias, **columns):
        return new[name].select(F.col(key), F.struct(*[F.col(c).alias(a) for a, c in columns.items()]).alias(alias))

    teams = P.read_or_empty(wh, "results").select("race_id", "driver_id", "file_date", "constructor_id")
    joined = (G.read_race_results(wh)
              .join(known("races", "race_id", "r", race_year="race_year", race_name="name", race_date="race_timestamp",
                          circuit_id="circuit_id"), "race_id", "left")
              .withColumn("circuit_id", F.col("r.circuit_id"))
              .join(known("circuits", "circuit_id", "c", circuit_location="location"), "circuit_id", "left")
              .join(known("drivers", "driver_id", "d", driver_name="name", driver_number="number",
                          driver_nationality="nationality"), "driver_id", "left")
              .join(teams, ["race_id", "driver_id", "file_date"], "left")
              .join(known("constructors", "constructor_id", "t", team="name"), "constructor_id", "left"))
    source = dict(zip(RESTATED, "rrrcdddt"))
    renewed = {a: F.when(F.col(source[a]).isNotNull(), F.col(f"{source[a]}.{a}")).otherwise(F.col(a)) for a in RESTATED}

    def text(value, name):
        if name != "race_date":
            return value.cast("string")
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")

    changes = F.filter(F.array(*[F.struct(F.lit(a).alias("attribute"), text(F.col(a), a).alias("old_value"),
                                          text(renewed[a], a).alias("new_value")) for a in RESTATED]),
                       lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    changed = joined.select(*[renewed[c].alias(c) if c in renewed else F.col(c) for c in G.RACE_RESULTS_COLUMNS],
                            F.col("race_year").alias("old_year"), changes.alias("changes")).where(F.size("changes") > 0)
    # The table it reads is about to be rewritten.
    path = new_work_dir(spark, "restated")
    changed.write.parquet(path)
    changed = spark.read.parquet(path)
    if not changed.isEmpty():
        K.upsert(with_bucket(changed.select(*G.RACE_RESULTS_COLUMNS), G.RACE_BUCKET_WIDTH), wh.table("presentation", "race_results"),
                 ["race_id", "driver_id"], BUCKET, sort_by=G.PRESENTATION_SORT)
        restore_standings(wh, {*K.touched_values(changed, "race_year"), *K.touched_values(changed, "old_year")})
    restate_scored_finishes(wh)
    return changed.select("race_id", "driver_id", F.explode("changes").alias("c")).select("race_id", "driver_id", "c.*")


def restate_scored_finishes(wh: Warehouse) -> None:
    """Take season, team and driver names of scored finishes from the race results."""
    finishes = G.read_calculated_race_results(wh)
    if finishes is None:
        return
    names = ["race_year", "team", "driver_name"]
    stored = F.struct(*names)
    other = G.read_race_results(wh).select("race_id", "driver_id", F.struct(*names).alias("now"))
    stale = (finishes.join(other, ["race_id", "driver_id"]).where(~stored.eqNullSafe(F.col("now")))
             .drop(*names, "created_date", "updated_date").select("*", "now.*").drop("now"))
    K.upsert_columns(with_bucket(stale, G.RACE_BUCKET_WIDTH), wh.table("presentation", "calculated_race_results"),
                     ["driver_id", "race_id"], BUCKET, names, check=False, sort_by=G.PRESENTATION_SORT)
