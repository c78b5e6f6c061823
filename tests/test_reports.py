"""Dominance reports and ranks on small scored-finish tables built by the tests."""

from pyspark.sql import functions as F

from paddock.operators.ranking import rank_overall
from paddock.plans import reports as R
from paddock.plans.presentation import constructor_standings, driver_standings

CRR = "race_year int, team string, driver_id bigint, driver_name string, race_id bigint, calculated_points int"


def _crr(spark, groups):
    """groups: (name, team, year, n_rows, points_each) -> that many scored finishes."""
    rows, race = [], 0
    for i, (name, team, year, n, pts) in enumerate(groups):
        for _ in range(n):
            race += 1
            rows.append((year, team, i, name, race, pts))
    return spark.createDataFrame(rows, CRR)


def test_minimum_count_applies_after_era_filter(spark):
    crr = _crr(spark, [("A", "T1", 2010, 49, 10), ("A", "T1", 2011, 1, 10), ("B", "T2", 2010, 50, 5)])
    all_time = {r.driver_name: r for r in R.dominant_drivers(crr).collect()}
    assert set(all_time) == {"A", "B"}
    era = {r.driver_name for r in R.dominant_drivers(crr, (2001, 2010)).collect()}
    assert era == {"B"}


def test_mean_rounds_half_up_and_ranks_skip_after_ties(spark):
    # 201 points over 200 finishes is 1.005, which rounds to 1.01
    crr = _crr(spark, [("A", "T", 2000, 199, 1), ("A", "T", 2000, 1, 2),
                       ("B", "T", 2000, 60, 7), ("C", "T", 2000, 60, 7), ("D", "T", 2000, 60, 3)])
    ranked = {r.driver_name: r for r in R.ranked_drivers(crr).collect()}
    assert ranked["A"].avg_points == 1.01
    assert [ranked[n].driver_rank for n in "BCDA"] == [1, 1, 3, 4]


def test_top_k_keeps_ties_at_k(spark):
    groups = [(f"D{i}", "T", 2000, 50, 10 - i) for i in range(9)]
    groups += [("X", "T", 2000, 50, 1), ("Y", "T", 2000, 50, 1), ("Z", "T", 2000, 50, 0)]
    crr = _crr(spark, groups)
    leaders = {r.driver_name for r in R.top_drivers_by_year(crr).collect()}
    assert leaders == {f"D{i}" for i in range(9)} | {"X", "Y"}


def test_null_name_never_joins_the_leaders(spark):
    crr = _crr(spark, [(None, "T", 2000, 60, 10), ("A", "T", 2000, 60, 5)])
    years = R.top_drivers_by_year(crr).collect()
    assert {r.driver_name for r in years} == {"A"}
    assert {r.driver_name for r in R.dominant_drivers(crr).collect()} == {None, "A"}


def test_rank_overall_matches_window_rank(spark):
    df = spark.createDataFrame([(i, float((i * 7) % 5)) for i in range(40)], "k int, v double")
    from pyspark.sql import Window
    want = {r.k: r.r for r in df.select("k", F.rank().over(Window.orderBy(F.col("v").desc())).alias("r")).collect()}
    got = {r.k: r.rank for r in rank_overall(df, "v", "rank").collect()}
    assert got == want


def test_standings_tie_breaks(spark):
    rr = spark.createDataFrame(
        [(2000, 1, "A", "x", "T1", 10.0, 1, 1), (2000, 2, "B", "y", "T2", 10.0, 2, 2),
         (2000, 1, "A", "x", "T1", 0.0, 5, 3), (2000, 3, "C", "z", "T2", 10.0, 1, 4),
         (2000, 4, "D", "w", "T3", None, None, 4)],
        "race_year int, driver_id bigint, driver_name string, driver_nationality string, team string, "
        "points float, position int, race_id bigint")
    st = {r.driver_id: (r.total_points, r.wins, r.rank) for r in driver_standings(rr).collect()}
    assert st == {1: (10.0, 1, 1), 3: (10.0, 1, 1), 2: (10.0, 0, 3), 4: (None, 0, 4)}
    cs = {r.team: (r.total_points, r.wins, r.rank) for r in constructor_standings(rr).collect()}
    assert cs == {"T2": (20.0, 1, 1), "T1": (10.0, 1, 2), "T3": (None, 0, 3)}
