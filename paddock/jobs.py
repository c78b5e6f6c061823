"""Job entry points: each takes a session and the folder holding the raw feed tables.

The raw feeds are Parquet tables named after the feeds (`<folder>/<feed>.parquet`)
that hold every delivery received so far, each row stamped with its `file_date`.
Jobs that answer a question about the current state compute it in one pass;
jobs that maintain stored tables write them into a fresh folder under the
session's checkpoint root, bring them up to the delivery before the latest in
one catch-up pass, and then apply the latest delivery through the incremental
path, as a scheduled run would.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import feeds as FD
from paddock.operators import tables as K
from paddock.operators.versions import current_snapshot, latest_date
from paddock.plans import analysis as A
from paddock.plans import maintenance as M
from paddock.plans import presentation as G
from paddock.plans import processed as P
from paddock.plans import quality as Q
from paddock.plans import race_analysis as RA
from paddock.plans import reports as R
from paddock.plans import season_points as SP
from paddock.plans import strategy as ST
from paddock.plans.car_pace import car_pace_rating as rate_cars
from paddock.plans.layers import BUCKET, LAYER_TABLES, Warehouse, with_bucket
from paddock.plans.load_methods import lost_versions
from paddock.plans.race_entries import NEEDED, store_race_entries
from paddock.plans.rating import driver_skill_rating as rate_drivers
from paddock.plans.season_statistics import driver_season_statistics as season_statistics
from paddock.plans.title_odds import title_odds as simulate_titles
from paddock.session import at_once, new_work_dir, written

DATA_SOURCE = "racing_api"


def load_feeds(spark: SparkSession, folder: str, names=None) -> dict:
    """The raw feed tables in a folder, by feed name."""
    names = names or [f.name for f in FD.FEEDS]
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}


def _dates(df: DataFrame) -> list[str]:
    """Distinct delivery dates of a feed, ascending (bounded by the calendar)."""
    return sorted(r[0] for r in df.select("file_date").distinct().collect())


def _before(dates: list[str], d: str) -> str | None:
    earlier = [x for x in dates if x < d]
    return earlier[-1] if earlier else None


# ---------------------------------------------------------------- current state, one pass

def state(raws: dict, name: str, upto: str | None = None, columns=None) -> DataFrame:
    """A processed table as it stands after every delivery up to `upto` (default: all).

    `columns` names the processed columns a question needs, so only they are read.
    """
    feed = FD.BY_NAME[name]
    if upto is None and feed.kind == "snapshot":
        upto = latest_date(raws[name])
    return P.feed_state(feed, raws[name], upto, DATA_SOURCE, columns=columns)


LAP_COLS = ["race_id", "driver_id", "lap", "milliseconds"]
STOP_COLS = ["race_id", "driver_id", "stop", "lap", "duration", "milliseconds"]


def _results_date(raws: dict) -> str:
    return latest_date(raws["results"])


def _race_results(raws: dict) -> DataFrame:
    return G.race_results_state(raws, _results_date(raws))


def _crr(raws: dict) -> DataFrame:
    return G.calculated_race_results_state(raws, _results_date(raws))


def _races_current(raws: dict, upto: str) -> DataFrame:
    return P.order(FD.RACES, P.stamp(P.clean(FD.RACES, current_snapshot(raws["races"], upto)),
                                     DATA_SOURCE))


# ---------------------------------------------------------------- presentation questions

def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    return G.driver_standings(_race_results(load_feeds(spark, folder)))


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    return G.constructor_standings(_race_results(load_feeds(spark, folder)))


def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    st = G.driver_standings(_race_results(load_feeds(spark, folder)))
    return A.champions(st, ["race_year", "driver_id", "driver_name", "total_points", "wins"])


def constructor_champions(spark: SparkSession, folder: str) -> DataFrame:
    st = G.constructor_standings(_race_results(load_feeds(spark, folder)))
    return A.champions(st, ["race_year", "team", "total_points", "wins"])


def race_winners(spark: SparkSession, folder: str) -> DataFrame:
    return A.race_winners(_race_results(load_feeds(spark, folder)))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.driver_career_summary(_race_results(load_feeds(spark, folder)))


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return A.teammate_head_to_head(_race_results(load_feeds(spark, folder)))


def points_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    return A.points_by_nationality(_race_results(load_feeds(spark, folder)))


def driver_standings_by_date(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder)
    L = _results_date(raws)
    return A.driver_standings_by_date(G.race_results_state(raws, L), _races_current(raws, L))


# ---------------------------------------------------------------- dominance reports

def dominant_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return R.dominant_drivers(_crr(load_feeds(spark, folder)))


def dominant_drivers_2011_2020(spark: SparkSession, folder: str) -> DataFrame:
    return R.dominant_drivers(_crr(load_feeds(spark, folder)), R.DRIVER_ERAS["2011_2020"])


def dominant_drivers_2001_2010(spark: SparkSession, folder: str) -> DataFrame:
    return R.dominant_drivers(_crr(load_feeds(spark, folder)), R.DRIVER_ERAS["2001_2010"])


def dominant_teams(spark: SparkSession, folder: str) -> DataFrame:
    return R.dominant_teams(_crr(load_feeds(spark, folder)))


def dominant_teams_2011_2020(spark: SparkSession, folder: str) -> DataFrame:
    return R.dominant_teams(_crr(load_feeds(spark, folder)), R.TEAM_ERAS["2011_2020"])


def dominant_teams_2001_2011(spark: SparkSession, folder: str) -> DataFrame:
    return R.dominant_teams(_crr(load_feeds(spark, folder)), R.TEAM_ERAS["2001_2011"])


def dominant_drivers_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return R.dominant_drivers_by_id(_crr(load_feeds(spark, folder)))


def top_drivers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_drivers_by_year(_crr(load_feeds(spark, folder)))


def top_teams_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_teams_by_year(_crr(load_feeds(spark, folder)))


def _ranked_view(spark: SparkSession, folder: str, view: str) -> DataFrame:
    """Store scored finishes, save the ranked views over them and read one back."""
    raws = load_feeds(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "views"))
    table = wh.table("presentation", "calculated_race_results")
    K.replace_partitioned(with_bucket(_crr(raws), G.RACE_BUCKET_WIDTH), table, BUCKET)
    R.create_ranked_views(spark, table, wh.database("presentation"))
    return spark.table(wh.table("presentation", view))


def ranked_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked_view(spark, folder, "v_dominant_drivers")


def ranked_teams(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked_view(spark, folder, "v_dominant_teams")


# ---------------------------------------------------------------- lap, stop and grid analyses

def fastest_laps(spark: SparkSession, folder: str) -> DataFrame:
    return A.fastest_laps(state(load_feeds(spark, folder, ["lap_times"]), "lap_times",
                                columns=LAP_COLS + ["time"]))


def laps_led(spark: SparkSession, folder: str) -> DataFrame:
    return A.laps_led(state(load_feeds(spark, folder, ["lap_times"]), "lap_times",
                            columns=["race_id", "driver_id", "lap", "position"]))


def gap_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    return A.gap_to_leader(state(load_feeds(spark, folder, ["lap_times"]), "lap_times",
                                 columns=LAP_COLS))


def lap_time_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.lap_time_quantiles_approx(state(load_feeds(spark, folder, ["lap_times"]), "lap_times",
                                             columns=LAP_COLS))


def circuit_lap_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["lap_times", "races"])
    L = latest_date(raws["lap_times"])
    return A.circuit_lap_time_trend(state(raws, "lap_times", L, LAP_COLS), _races_current(raws, L))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.pit_stop_summary(state(load_feeds(spark, folder, ["pit_stops"]), "pit_stops",
                                    columns=STOP_COLS))


def pit_duration_check(spark: SparkSession, folder: str) -> DataFrame:
    return A.pit_duration_check(state(load_feeds(spark, folder, ["pit_stops"]), "pit_stops",
                                      columns=STOP_COLS))


def pit_duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["pit_stops", "races"])
    L = latest_date(raws["pit_stops"])
    return A.pit_duration_quantiles_approx(state(raws, "pit_stops", L, STOP_COLS),
                                           _races_current(raws, L))


def tyre_stints(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["lap_times", "pit_stops"])
    L = max(latest_date(raws["lap_times"]), latest_date(raws["pit_stops"]))
    return A.tyre_stints(state(raws, "lap_times", L, ["race_id", "driver_id", "lap"]),
                         state(raws, "pit_stops", L, STOP_COLS))


def qualifying_best_times(spark: SparkSession, folder: str) -> DataFrame:
    return A.qualifying_best_times(state(load_feeds(spark, folder, ["qualifying"]), "qualifying"))


def positions_gained(spark: SparkSession, folder: str) -> DataFrame:
    return A.positions_gained(state(load_feeds(spark, folder, ["results"]), "results"))


def circuit_winners(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["results", "races"])
    L = latest_date(raws["results"])
    return A.circuit_winners(state(raws, "results", L), _races_current(raws, L))


def distinct_drivers_per_season_approx(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["results", "races"])
    L = latest_date(raws["results"])
    return A.distinct_drivers_per_season_approx(state(raws, "results", L), _races_current(raws, L))


def fastest_lap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["results", "lap_times"])
    results = state(raws, "results", columns=["race_id", "driver_id", "fastest_lap", "rank", "fastest_lap_time", "file_date"])
    return RA.fastest_lap_ranking(results, state(raws, "lap_times", columns=LAP_COLS))


def pit_stop_time_loss(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["pit_stops", "lap_times"])
    return RA.pit_stop_time_loss(state(raws, "pit_stops", columns=STOP_COLS), state(raws, "lap_times", columns=LAP_COLS))


def race_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["races", "results", "qualifying", "lap_times", "pit_stops"])
    return RA.race_completeness(
        state(raws, "races"), state(raws, "results", columns=["race_id", "driver_id", "laps", "file_date"]),
        *[state(raws, name, columns=["race_id", "driver_id"]) for name in ("qualifying", "lap_times", "pit_stops")])


def tyre_wear_trend(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["lap_times", "pit_stops", "races"])
    L = max(latest_date(raws["lap_times"]), latest_date(raws["pit_stops"]))
    return RA.tyre_wear_trend(state(raws, "lap_times", columns=LAP_COLS), state(raws, "pit_stops", columns=STOP_COLS),
                              _races_current(raws, L))


# ---------------------------------------------------------------- quality

def delivery_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.delivery_quality_report(load_feeds(spark, folder))


def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["results", "races", "drivers", "constructors"])
    L = latest_date(raws["results"])
    return Q.orphan_results(state(raws, "results", L), state(raws, "races", L),
                            state(raws, "drivers", L), state(raws, "constructors", L))


def result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return Q.result_corrections(load_feeds(spark, folder, ["results"])["results"])


def constructor_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.constructor_snapshot_changes(load_feeds(spark, folder, ["constructors"])["constructors"])


def driver_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.driver_snapshot_changes(load_feeds(spark, folder, ["drivers"])["drivers"])


def raw_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return load_feeds(spark, folder, ["lap_times"])["lap_times"].agg(
        F.count(F.lit(1)).alias("row_count"))


def results_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load every results delivery and read back the quarantine table."""
    raws = load_feeds(spark, folder, ["results"])
    wh = Warehouse(spark, new_work_dir(spark, "rejects"))
    dates = _dates(raws["results"])
    P.catch_up(spark, wh, raws, _before(dates, dates[-1]) or dates[-1], DATA_SOURCE)
    P.ingest_feed(spark, wh, FD.RESULTS, raws["results"], dates[-1], DATA_SOURCE)
    return P.read_rejects(wh)


# ---------------------------------------------------------------- stored processed tables

def _ingest_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    raws = load_feeds(spark, folder, [name])
    wh = Warehouse(spark, new_work_dir(spark, f"ingest-{name}"))
    dates = _dates(raws[name])
    D = dates[-1]
    prev = _before(dates, D)
    if prev is not None:
        P.catch_up(spark, wh, raws, prev, DATA_SOURCE)
    P.ingest_feed(spark, wh, FD.BY_NAME[name], raws[name], D, DATA_SOURCE)
    return P.read_processed(wh, name)


def ingest_circuits(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "circuits")


def ingest_races(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "races")


def ingest_constructors(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "constructors")


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "drivers")


def ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "results")


def ingest_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "pit_stops")


def ingest_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "lap_times")


def ingest_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "qualifying")


# The feeds the presentation tables are built from.
PRESENTATION_INPUTS = ["circuits", "races", "constructors", "drivers", "results"]


def _prepared(spark: SparkSession, folder: str, label: str, presentation: bool = False,
              names=None):
    """Raw feeds, a fresh warehouse at the delivery before the latest, and the latest date."""
    raws = load_feeds(spark, folder, names)
    wh = Warehouse(spark, new_work_dir(spark, label))
    dates = P.all_dates(raws)
    D = dates[-1]
    prev = _before(dates, D)
    if prev is not None:
        steps = [lambda: P.catch_up(spark, wh, raws, prev, DATA_SOURCE)]
        if presentation:
            steps.append(lambda: G.write_presentation_state(spark, wh, raws, prev))
        at_once(*steps)
    return raws, wh, D


def ingest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    raws, wh, D = _prepared(spark, folder, "delivery")
    return P.ingest_delivery(spark, wh, raws, D, DATA_SOURCE)


def replay_all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the processed layer and rebuild it from the whole raw history."""
    raws = load_feeds(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "replay"))
    P.reset_processed(spark, wh)
    dates = P.all_dates(raws)
    prev = _before(dates, dates[-1])
    if prev is not None:
        P.catch_up(spark, wh, raws, prev, DATA_SOURCE)
    P.ingest_delivery(spark, wh, raws, dates[-1], DATA_SOURCE)
    return P.table_summary(spark, wh)


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the latest delivery's load during its results write, then run it again twice.

    The stopped run loads the snapshot feeds, then its results write fails in
    its tasks (as when executors are lost for good): Spark aborts the job and
    the table keeps its old files. Running the whole delivery again, twice,
    leaves every table as one clean load would; the stored results are returned.
    """
    raws, wh, D = _prepared(spark, folder, "resume")
    for feed in FD.SNAPSHOT_FEEDS:
        P.ingest_feed(spark, wh, feed, raws[feed.name], D, DATA_SOURCE)
    rows = raws["results"].where(F.col("file_date") == F.lit(D))
    staged = P.stored_state(FD.RESULTS, rows, DATA_SOURCE)
    failing = staged.withColumn("time", F.when(F.col("race_id").isNotNull(),
                                               F.raise_error(F.lit("load stopped"))).otherwise(F.col("time")))
    try:
        K.upsert(failing, wh.table("processed", "results"), FD.RESULTS.keys, BUCKET, check=False,
                 newer_only="file_date")
    except Exception as e:
        if "load stopped" not in str(e):
            raise
    P.ingest_delivery(spark, wh, raws, D, DATA_SOURCE)
    P.ingest_delivery(spark, wh, raws, D, DATA_SOURCE)
    return P.read_processed(wh, "results")


def processed_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed races table as a season-partitioned Parquet folder and read it back."""
    raws = load_feeds(spark, folder, ["races"])
    root = new_work_dir(spark, "export")
    races = state(raws, "races")
    K.write_parquet(races, f"{root}/races", "race_year")
    return spark.read.parquet(f"{root}/races").select(*P.COLUMNS["races"])


def register_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    from paddock.sources.catalog import raw_table_counts, register_raw_parquet
    db = register_raw_parquet(spark, folder)
    return raw_table_counts(spark, db)


# ---------------------------------------------------------------- alternative results loads

def _alternative_load(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["results"])
    wh = Warehouse(spark, new_work_dir(spark, f"results-{mode}"))
    dates = _dates(raws["results"])
    prev = _before(dates, dates[-1])
    P.alternative_results_load(spark, wh, raws["results"], dates[-1], prev, mode, DATA_SOURCE)
    return wh.read("processed", f"results_{mode}", P.COLUMNS["results"])


def results_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    return _alternative_load(spark, folder, "partition_overwrite")


def results_drop_and_append(spark: SparkSession, folder: str) -> DataFrame:
    return _alternative_load(spark, folder, "drop_and_append")


def results_append_load(spark: SparkSession, folder: str) -> DataFrame:
    return _alternative_load(spark, folder, "append")


# ---------------------------------------------------------------- stored presentation tables

def _refreshed(spark: SparkSession, folder: str, label: str):
    """Catch up the presentation inputs, load the latest delivery, refresh presentation."""
    raws, wh, D = _prepared(spark, folder, label, presentation=True, names=PRESENTATION_INPUTS)
    at_once(*[partial(P.ingest_feed, spark, wh, FD.BY_NAME[name], raws[name], D, DATA_SOURCE) for name in PRESENTATION_INPUTS])
    counts = G.refresh_presentation(spark, wh, D)
    return wh, counts


def race_results_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _refreshed(spark, folder, "race-results")
    return G.read_race_results(wh)


def driver_standings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _refreshed(spark, folder, "driver-standings")
    return wh.read("presentation", "driver_standings", G.DRIVER_STANDINGS_COLUMNS)


def constructor_standings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _refreshed(spark, folder, "constructor-standings")
    return wh.read("presentation", "constructor_standings", G.CONSTRUCTOR_STANDINGS_COLUMNS)


def calculated_race_results_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _refreshed(spark, folder, "scored")
    return G.read_calculated_race_results(wh)


def presentation_refresh(spark: SparkSession, folder: str) -> DataFrame:
    _, counts = _refreshed(spark, folder, "presentation")
    return counts


def full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reset both layers, rebuild them from the whole history, and count every table."""
    raws = load_feeds(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "reload"))
    P.reset_processed(spark, wh)
    dates = P.all_dates(raws)
    D = dates[-1]
    prev = _before(dates, D)
    if prev is not None:
        at_once(lambda: P.catch_up(spark, wh, raws, prev, DATA_SOURCE), lambda: G.write_presentation_state(spark, wh, raws, prev))
    P.ingest_delivery(spark, wh, raws, D, DATA_SOURCE)
    G.refresh_presentation(spark, wh, D)
    return layer_counts(spark, wh)


def layer_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    def count(layer: str, name: str) -> tuple:
        stored = wh.read_stored(layer, name)
        return layer, name, 0 if stored is None else stored.count()

    rows = at_once(*[partial(count, layer, name) for layer, tables in LAYER_TABLES.items() for name in tables])
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------------------- model

def top_ten_finish_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on past seasons and score recent results with the chance of a top-ten finish."""
    from paddock.plans.model import top_ten_finish_model as fit_and_score
    raws = load_feeds(spark, folder, ["results", "qualifying", "races"])
    L = latest_date(raws["results"])
    return fit_and_score(state(raws, "results", L), state(raws, "qualifying", L),
                         _races_current(raws, L))


# ---------------------------------------------------------------- further analyses

def constructor_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return A.constructor_reliability(_race_results(load_feeds(spark, folder)))


def grid_to_finish_conversion(spark: SparkSession, folder: str) -> DataFrame:
    raws = load_feeds(spark, folder, ["results", "races"])
    L = latest_date(raws["results"])
    return A.grid_to_finish_conversion(
        state(raws, "results", L, ["result_id", "race_id", "driver_id", "grid", "position"]),
        _races_current(raws, L))


def driver_skill_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's strength apart from the car, from all duels between teammates."""
    return rate_drivers(teammate_head_to_head(spark, folder))


# ---------------------------------------------------------------- repairs of loaded tables

def _loaded(spark: SparkSession, raws: dict, label: str) -> Warehouse:
    """A fresh warehouse in which every delivery is loaded and refreshed."""
    wh = Warehouse(spark, new_work_dir(spark, label))
    last = P.all_dates(raws)[-1]
    at_once(lambda: P.catch_up(spark, wh, raws, last, DATA_SOURCE), lambda: G.write_presentation_state(spark, wh, raws, last))
    return wh


def reset_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Load both layers, empty them again, and report what was dropped."""
    return M.reset_layers(spark, _loaded(spark, load_feeds(spark, folder), "reset"))


def backfill_delivery(spark: SparkSession, folder: str, late: str | None = None, data_source: str = DATA_SOURCE) -> DataFrame:
    """Race results after a delivery (by default the latest with races) arrived later than all others."""
    raws = load_feeds(spark, folder)
    late = late or latest_date(raws["races"])
    wh = _loaded(spark, {name: raw.where(F.col("file_date") != late) for name, raw in raws.items()}, "backfill")
    M.load_late_delivery(spark, wh, raws, late, data_source)
    return G.read_race_results(wh)


def withdraw_delivery(spark: SparkSession, folder: str, faulty: str | None = None) -> DataFrame:
    """Driver standings that change when a delivery (by default the latest with qualifying) is undone."""
    raws = load_feeds(spark, folder)
    wh = _loaded(spark, raws, "withdraw")
    return M.withdraw_delivery(spark, wh, raws, faulty or latest_date(raws["qualifying"]), DATA_SOURCE)


def restate_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored race results up to the newest names and details; list every changed value."""
    raws = load_feeds(spark, folder, PRESENTATION_INPUTS)
    last = latest_date(raws["results"])
    wh = _loaded(spark, {name: raw.where(F.col("file_date") <= last) for name, raw in raws.items()}, "restate")
    return M.restate_race_results(spark, wh, raws)


def driver_season_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load both layers and answer each driver's season from their SQL tables."""
    wh = _loaded(spark, load_feeds(spark, folder), "published")
    return season_statistics(spark, wh.database("processed"), wh.database("presentation"))


# ---------------------------------------------------------------- strategy, totals and comparisons

def undercut_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stops made before the car right ahead stopped, and whether they gained the place."""
    raws = load_feeds(spark, folder, ["lap_times", "pit_stops"])
    return ST.undercut_report(state(raws, "lap_times", columns=["race_id", "driver_id", "lap", "position"]),
                              state(raws, "pit_stops", columns=["race_id", "driver_id", "stop", "lap"]))


def points_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Points and wins by season, team and driver with all subtotals and shares."""
    return SP.points_breakdown(_race_results(load_feeds(spark, folder)))


def compare_load_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Load results in three ways and list the delivered versions that two of them lose."""
    return lost_versions(results_append_load(spark, folder), ingest_results(spark, folder), results_partition_overwrite(spark, folder))


def race_entry_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every car in every race in one documented table of the presentation layer."""
    raws = load_feeds(spark, folder)
    return store_race_entries(Warehouse(spark, new_work_dir(spark, "entries")), {name: state(raws, name, columns=NEEDED.get(name)) for name in raws})


# ---------------------------------------------------------------- ratings and odds

def car_pace_rating(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each team's car was in each season, apart from its drivers."""
    raws = load_feeds(spark, folder, ["lap_times", "results", "races"])
    last = max(latest_date(raws["lap_times"]), latest_date(raws["results"]))
    return rate_cars(state(raws, "lap_times", last, LAP_COLS), state(raws, "results", last, ["race_id", "driver_id", "constructor_id", "file_date"]),
                     _races_current(raws, last))


def title_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's chance of the title at half-season, next to the final rank."""
    raws = load_feeds(spark, folder)
    results = written(_race_results(raws), "race-results")
    return simulate_titles(results, _races_current(raws, _results_date(raws)), G.driver_standings(results))
