"""Race analyses over the processed and presentation tables.

Every function takes DataFrames and returns a DataFrame plan. Per-driver
questions use aggregations (partial, map-side combined) rather than windows
keyed by driver alone, because one driver can hold a large share of the rows;
windows are keyed by (race, driver) or (race, lap), which stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import flag_when, parse_clock_ms
from paddock.operators.ranking import rank_within


# ---------------------------------------------------------------- results

def race_winners(race_results: DataFrame) -> DataFrame:
    """Every classified winner with race, driver and team names."""
    return (race_results.where(F.col("position") == 1)
            .select("race_id", "race_year", "race_name", "driver_id", "driver_name", "team",
                    "points"))


def driver_career_summary(race_results: DataFrame) -> DataFrame:
    """Whole-career seasons, starts, wins and points per driver id."""
    return (race_results.groupBy("driver_id")
            .agg(F.max_by("driver_name", "race_id").alias("driver_name"),
                 F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"),
                 F.countDistinct("race_year").alias("seasons"),
                 F.count(F.lit(1)).alias("starts"),
                 F.count(flag_when(F.col("position") == 1)).alias("wins"),
                 F.sum("points").cast("double").alias("total_points")))


def circuit_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Wins per driver at each circuit; orphan drivers still count."""
    return (results.where(F.col("position") == 1).select("race_id", "driver_id")
            .join(races.select("race_id", "circuit_id"), "race_id")
            .groupBy("circuit_id", "driver_id").agg(F.count(F.lit(1)).alias("wins")))


def teammate_head_to_head(race_results: DataFrame) -> DataFrame:
    """Per season and team, how often each of two teammates finished ahead.

    Pairs are formed inside one (race, team), which holds a handful of cars, so
    the self-join emits only the few pairs per race that the answer needs.
    """
    cars = (race_results.where(F.col("team").isNotNull() & F.col("position").isNotNull())
            .select("race_id", "race_year", "team", "driver_id", "position"))
    a = cars.alias("a")
    b = cars.select("race_id", "team", "driver_id", "position").alias("b")
    pairs = a.join(b, (F.col("a.race_id") == F.col("b.race_id")) & (F.col("a.team") == F.col("b.team"))
                   & (F.col("a.driver_id") < F.col("b.driver_id")))
    return (pairs.groupBy(F.col("a.race_year").alias("race_year"), F.col("a.team").alias("team"),
                          F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b"))
            .agg(F.count(F.lit(1)).alias("races"),
                 F.count(flag_when(F.col("a.position") < F.col("b.position"))).alias("a_ahead"),
                 F.count(flag_when(F.col("b.position") < F.col("a.position"))).alias("b_ahead")))


def points_by_nationality(race_results: DataFrame) -> DataFrame:
    """Points and distinct drivers per season and normalised nationality."""
    nat = F.lower(F.regexp_replace(F.col("driver_nationality"), r"(?U)^\s+|\s+$", ""))
    return (race_results.withColumn("nationality", nat)
            .groupBy("race_year", "nationality")
            .agg(F.countDistinct("driver_id").alias("drivers"),
                 F.sum("points").cast("double").alias("total_points")))


def positions_gained(results: DataFrame) -> DataFrame:
    """Grid minus finish for classified results that started from the grid."""
    return (results.where((F.col("grid") > 0) & F.col("position").isNotNull())
            .select("result_id", "race_id", "driver_id", "grid", "position",
                    (F.col("grid") - F.col("position")).cast("int").alias("gained")))


def driver_standings_by_date(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Season standings as they stood after each race date of the season.

    Race dates are numbered within their season; each driver gets one row per
    date from their first dated row to the season's last date (an `explode` of
    that index range, so the work is the size of the answer, with no pairing of
    rows), and running sums over those rows carry the standing forward across
    dates on which the driver has no row.
    """
    dated = (race_results.select("race_id", "race_year", "driver_id", "points", "position")
             .join(races.select("race_id", "date"), "race_id"))
    # Distinct dates of a season are bounded by the calendar (at most 366).
    idx = (dated.select("race_year", "date").distinct()
           .withColumn("_i", F.dense_rank().over(Window.partitionBy("race_year").orderBy("date"))))
    idx = F.broadcast(idx)
    daily = (dated.groupBy("race_year", "driver_id", "date")
             .agg(F.sum("points").alias("_p"),
                  F.count(flag_when(F.col("position") == 1)).alias("_w"))
             .join(idx, ["race_year", "date"]))
    last = idx.groupBy("race_year").agg(F.max("_i").alias("_last"))
    first = daily.groupBy("race_year", "driver_id").agg(F.min("_i").alias("_first"))
    grid = (first.join(F.broadcast(last), "race_year")
            .select("race_year", "driver_id", F.explode(F.sequence("_first", "_last")).alias("_i")))
    full = grid.join(daily.drop("date"), ["race_year", "driver_id", "_i"], "left")
    w = (Window.partitionBy("race_year", "driver_id").orderBy("_i")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = full.select("race_year", "driver_id", "_i",
                          F.sum("_p").over(w).cast("double").alias("points_to_date"),
                          F.sum("_w").over(w).cast("bigint").alias("wins_to_date"))
    out = (running.join(idx, ["race_year", "_i"])
           .select("race_year", F.col("date").alias("as_of"), "driver_id", "points_to_date",
                   "wins_to_date"))
    return rank_within(out, ["race_year", "as_of"], ["points_to_date", "wins_to_date"])


# ---------------------------------------------------------------- laps

def fastest_laps(laps: DataFrame) -> DataFrame:
    """Each race's least lap time and every lap row attaining it."""
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return (laps.join(best.where(F.col("milliseconds").isNotNull()), ["race_id", "milliseconds"])
            .select("race_id", "driver_id", "lap", "milliseconds", "time"))


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps at position 1 per driver and race."""
    return (laps.where(F.col("position") == 1).groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_led")))


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Each lap row's elapsed-time gap to the least elapsed time at that lap.

    Elapsed time at lap n is NULL unless laps 1..n are all present with times:
    the running count of timed laps must equal n. Two windows, keyed by
    (race, driver) and by (race, lap), each hold one race's cars or laps.
    """
    w = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = F.col("lap") >= 1
    timed = F.when(F.col("milliseconds").isNotNull() & counted, F.lit(1)).otherwise(F.lit(0))
    ms = F.when(counted, F.col("milliseconds").cast("bigint"))
    e = laps.select("race_id", "driver_id", "lap", F.sum(ms).over(w).alias("_sum"),
                    F.sum(timed).over(w).alias("_n"))
    e = e.withColumn("_elapsed", F.when(F.col("_n") == F.col("lap"), F.col("_sum")))
    best = F.min("_elapsed").over(Window.partitionBy("race_id", "lap"))
    return e.select("race_id", "driver_id", "lap",
                    (F.col("_elapsed") - best).cast("bigint").alias("gap_ms"))


def circuit_lap_time_trend(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit and season: races, timed laps, fastest and lower-median lap time.

    The exact lower median is the least value with at least half of the laps at
    or below it; it is found from per-value counts (a partial aggregation) and a
    running count over the distinct values of each group. Distinct millisecond
    values of a group are bounded by the range of lap times, not by the number
    of laps, so each window partition stays bounded as the data grows.
    """
    j = (laps.where(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds")
         .join(races.select("race_id", "circuit_id", "race_year"), "race_id"))
    g = ["circuit_id", "race_year"]
    per_value = j.groupBy(*g, "milliseconds").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("milliseconds").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*g)
    ranked = per_value.select(*g, "milliseconds", F.sum("_c").over(w).alias("_cum"),
                              F.sum("_c").over(tot).alias("_n"))
    median = (ranked.where(F.col("_cum") * 2 >= F.col("_n"))
              .groupBy(*g).agg(F.min("milliseconds").alias("median_ms")))
    stats = j.groupBy(*g).agg(F.countDistinct("race_id").alias("races"),
                              F.count(F.lit(1)).alias("laps"),
                              F.min("milliseconds").alias("fastest_ms"))
    # A race without a circuit or season still forms its own group, so join null-safely.
    cond = [stats[c].eqNullSafe(median[c]) for c in g]
    return stats.join(median, cond).select(*[stats[c] for c in g], "races", "laps", "fastest_ms",
                                           F.col("median_ms").cast("int").alias("median_ms"))


def lap_time_quantiles_approx(laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per race (rank error under 1%)."""
    return (laps.where(F.col("milliseconds").isNotNull()).groupBy("race_id")
            .agg(F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("_q"))
            .select("race_id", F.col("_q")[0].cast("int").alias("p50_ms"),
                    F.col("_q")[1].cast("int").alias("p90_ms")))


# ---------------------------------------------------------------- pit stops and qualifying

def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Stops, total and longest stop time per race and driver."""
    return (stops.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
                 F.max("milliseconds").alias("longest_ms")))


def pit_duration_check(stops: DataFrame) -> DataFrame:
    """Stops whose duration text disagrees with milliseconds, or either is unreadable."""
    parsed = stops.withColumn("parsed_ms", parse_clock_ms("duration"))
    bad = (F.col("parsed_ms").isNull() | F.col("milliseconds").isNull()
           | (F.col("parsed_ms") != F.col("milliseconds")))
    return parsed.where(bad).select("race_id", "driver_id", "stop", "duration", "milliseconds",
                                    "parsed_ms")


def pit_duration_quantiles_approx(stops: DataFrame, races: DataFrame,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile stop time per season."""
    return (stops.where(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds")
            .join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year")
            .agg(F.percentile_approx("milliseconds", [0.5, 0.95], accuracy).alias("_q"))
            .select("race_year", F.col("_q")[0].cast("int").alias("p50_ms"),
                    F.col("_q")[1].cast("int").alias("p95_ms")))


def tyre_stints(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Stints between pit stops: cut laps 1..last after every stop lap before the last."""
    last = laps.groupBy("race_id", "driver_id").agg(F.max("lap").alias("last"))
    cuts = (stops.where(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap").distinct()
            .join(last, ["race_id", "driver_id"])
            .where((F.col("lap") >= 1) & (F.col("lap") <= F.col("last") - 1))
            .select("race_id", "driver_id", F.col("lap").alias("end_lap"), "last"))
    ends = cuts.unionByName(last.select("race_id", "driver_id", F.col("last").alias("end_lap"), "last"))
    ends = ends.where(F.col("end_lap") >= 1)
    w = Window.partitionBy("race_id", "driver_id").orderBy("end_lap")
    s = ends.select("race_id", "driver_id", "end_lap",
                    F.row_number().over(w).cast("int").alias("stint"),
                    F.lag("end_lap").over(w).alias("_prev"))
    return s.select("race_id", "driver_id", "stint",
                    (F.coalesce(F.col("_prev"), F.lit(0)) + 1).cast("int").alias("first_lap"),
                    F.col("end_lap").cast("int").alias("last_lap"),
                    (F.col("end_lap") - F.coalesce(F.col("_prev"), F.lit(0))).cast("int").alias("laps"))


def qualifying_best_times(quali: DataFrame) -> DataFrame:
    """Best readable session time of each qualifying entry, in milliseconds."""
    best = F.least(parse_clock_ms("q1"), parse_clock_ms("q2"), parse_clock_ms("q3"))
    return quali.select("qualify_id", "race_id", "driver_id", best.alias("best_ms"))


# ---------------------------------------------------------------- counts

def distinct_drivers_per_season_approx(results: DataFrame, races: DataFrame,
                                       lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct drivers with a result per season.

    A mergeable HLL sketch is built per task and merged per season, so no
    driver list is ever gathered. While a season's sketch is small it holds the
    hashed values themselves, so counts of a few hundred are exact; with
    2^14 buckets the relative standard error of large counts is about 0.8%.
    """
    return (results.where(F.col("driver_id").isNotNull()).select("race_id", "driver_id")
            .join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_config_k)).alias("drivers")))


def champions(standings: DataFrame, cols) -> DataFrame:
    """Rows ranked first in each season (several on a full tie)."""
    return standings.where(F.col("rank") == 1).select(*cols)


# ---------------------------------------------------------------- reliability and conversion

def constructor_reliability(race_results: DataFrame) -> DataFrame:
    """Per season and team: starts, classified finishes, unclassified starts and their share."""
    return (race_results.groupBy("race_year", "team")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count("position").alias("classified"))
            .withColumn("unclassified", F.col("starts") - F.col("classified"))
            .withColumn("unclassified_share",
                        (F.col("unclassified") / F.col("starts")).cast("double")))


def grid_to_finish_conversion(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: mean grid slot, mean finish, and top-ten starts kept to the flag.

    Grid slot 0 (a pit-lane start) is left out of the mean grid; unclassified
    results are left out of the mean finish.
    """
    r = results.select("race_id", "driver_id", "grid", "position").join(
        races.select("race_id", "race_year"), "race_id")
    front = F.col("grid").between(1, 10)
    return (r.groupBy("race_year", "driver_id")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.avg(F.when(F.col("grid") > 0, F.col("grid"))).alias("mean_grid"),
                 F.avg("position").alias("mean_finish"),
                 F.count(flag_when(front)).alias("top_ten_starts"),
                 F.count(flag_when(front & F.col("position").between(1, 10))).alias("top_ten_kept")))
