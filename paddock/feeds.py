"""One declarative spec per raw feed.

A spec states how the feed is delivered (file layout and reader), its typed raw
schema with the feed's own camelCase names, the snake_case names of the
processed table, the key columns, and whether it is a snapshot (resent whole and
replaced) or an incremental feed (upserted by key).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Escaped null marker the feeds write into text cells: backslash, capital N.
ESCAPED_NULL = "\\N"


@dataclass(frozen=True)
class Feed:
    name: str
    fmt: str            # csv, csv_folder, json_lines, json_array, json_folder
    path: str           # file or folder name inside a delivery folder
    schema: T.StructType
    renames: dict       # raw column -> processed column, in processed order
    kind: str           # "snapshot" or "incremental"
    raw_keys: tuple     # raw columns that must be non-null for a usable row
    keys: tuple = ()    # processed merge key
    partition: str | None = None   # processed partition column
    # race_id div width gives the storage bucket. Widths aim at partitions of
    # tens to hundreds of MB at production density (about 1,500 laps and 14
    # results per race), so a delivery rewrites a few whole buckets and the
    # table never degenerates into one small directory per race.
    bucket_width: int = 0
    drop: tuple = field(default=())


def _s(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, D, S, F = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.FloatType()

# Races per stored partition of the keyed tables. An upsert rewrites the partitions it
# touches, so fewer races mean less rewriting, more races mean fewer and larger files.
RACES_PER_PARTITION = 500

CIRCUITS = Feed(
    "circuits", "csv", "circuits.csv",
    _s(("circuitId", L), ("circuitRef", S), ("name", S), ("location", S), ("country", S),
       ("lat", D), ("lng", D), ("alt", I), ("url", S)),
    {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "name": "name",
     "location": "location", "country": "country", "lat": "latitude",
     "lng": "longitude", "alt": "altitude"},
    "snapshot", ("circuitId",), ("circuit_id",), drop=("url",))

RACES = Feed(
    "races", "csv", "races.csv",
    _s(("raceId", L), ("year", I), ("round", I), ("circuitId", L), ("name", S),
       ("date", T.DateType()), ("time", S), ("url", S)),
    {"raceId": "race_id", "year": "race_year", "round": "round", "circuitId": "circuit_id",
     "name": "name", "date": "date", "time": "time"},
    "snapshot", ("raceId",), ("race_id",), partition="race_year", drop=("url",))

CONSTRUCTORS = Feed(
    "constructors", "json_lines", "constructors.json",
    _s(("constructorId", L), ("constructorRef", S), ("name", S), ("nationality", S), ("url", S)),
    {"constructorId": "constructor_id", "constructorRef": "constructor_ref", "name": "name",
     "nationality": "nationality"},
    "snapshot", ("constructorId",), ("constructor_id",), drop=("url",))

DRIVER_NAME = T.StructType([T.StructField("forename", S, True),
                            T.StructField("surname", S, True)])

DRIVERS = Feed(
    "drivers", "json_lines", "drivers.json",
    _s(("driverId", L), ("driverRef", S), ("number", I), ("code", S), ("name", DRIVER_NAME),
       ("dob", T.DateType()), ("nationality", S), ("url", S)),
    {"driverId": "driver_id", "driverRef": "driver_ref", "number": "number", "code": "code",
     "name": "name", "dob": "dob", "nationality": "nationality"},
    "snapshot", ("driverId",), ("driver_id",), drop=("url",))

RESULTS = Feed(
    "results", "json_lines", "results.json",
    _s(("resultId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
       ("grid", I), ("position", I), ("positionText", S), ("positionOrder", I), ("points", F),
       ("laps", I), ("time", S), ("milliseconds", I), ("fastestLap", I), ("rank", I),
       ("fastestLapTime", S), ("fastestLapSpeed", S), ("statusId", L)),
    {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
     "constructorId": "constructor_id", "number": "number", "grid": "grid",
     "position": "position", "positionText": "position_text",
     "positionOrder": "position_order", "points": "points", "laps": "laps", "time": "time",
     "milliseconds": "milliseconds", "fastestLap": "fastest_lap", "rank": "rank",
     "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    "incremental", ("resultId", "raceId", "driverId"), ("result_id", "race_id"),
    partition="race_bucket", bucket_width=RACES_PER_PARTITION, drop=("statusId",))

PIT_STOPS = Feed(
    "pit_stops", "json_array", "pit_stops.json",
    _s(("raceId", L), ("driverId", L), ("stop", I), ("lap", I), ("time", S), ("duration", S),
       ("milliseconds", I)),
    {"raceId": "race_id", "driverId": "driver_id", "stop": "stop", "lap": "lap", "time": "time",
     "duration": "duration", "milliseconds": "milliseconds"},
    "incremental", ("raceId", "driverId", "stop"), ("race_id", "driver_id", "stop"),
    partition="race_bucket", bucket_width=RACES_PER_PARTITION)

LAP_TIMES = Feed(
    "lap_times", "csv_folder", "lap_times",
    _s(("raceId", L), ("driverId", L), ("lap", I), ("position", I), ("time", S),
       ("milliseconds", I)),
    {"raceId": "race_id", "driverId": "driver_id", "lap": "lap", "position": "position",
     "time": "time", "milliseconds": "milliseconds"},
    "incremental", ("raceId", "driverId", "lap"), ("race_id", "driver_id", "lap"),
    partition="race_bucket", bucket_width=RACES_PER_PARTITION)

QUALIFYING = Feed(
    "qualifying", "json_folder", "qualifying",
    _s(("qualifyId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
       ("position", I), ("q1", S), ("q2", S), ("q3", S)),
    {"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
     "constructorId": "constructor_id", "number": "number", "position": "position",
     "q1": "q1", "q2": "q2", "q3": "q3"},
    "incremental", ("qualifyId", "raceId"), ("qualify_id", "race_id"),
    partition="race_bucket", bucket_width=RACES_PER_PARTITION)

def with_columns(schema: T.StructType, *cols) -> T.StructType:
    """A copy of `schema` with text columns appended (the spec's own schema is never changed)."""
    return T.StructType(list(schema.fields) + [T.StructField(c, T.StringType(), True) for c in cols])


def raw_schema(feed: Feed) -> T.StructType:
    """A feed's schema as stored in the raw tables: its columns plus `file_date`."""
    return with_columns(feed.schema, "file_date")


# Load order of a delivery: dimensions first, then facts.
FEEDS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
BY_NAME = {f.name: f for f in FEEDS}
SNAPSHOT_FEEDS = tuple(f for f in FEEDS if f.kind == "snapshot")
INCREMENTAL_FEEDS = tuple(f for f in FEEDS if f.kind == "incremental")

# Columns every processed table carries after its feed columns.
LINEAGE = ("data_source", "file_date", "ingestion_date")
