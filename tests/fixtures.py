"""Small raw feeds built by the tests: invented racing rows with the awkward cases.

All names, ids and values are made up for the tests. Three snapshot deliveries
change dimension attributes; four fact deliveries carry repeats, a car resent
under a new result id, a late row, a correction out of the top ten, half
points, NULL keys, escaped nulls and results whose driver or team is missing.
"""

import datetime

from paddock import feeds as FD

N = "\\N"
D1, D2, D3, D4 = "2024-01-07", "2024-03-03", "2024-03-10", "2024-03-17"


def _rows(spark, feed, rows):
    return spark.createDataFrame(rows, FD.raw_schema(FD.BY_NAME[feed]))


def circuits(spark):
    base = [(1, "north", 'North "Ring", Old', "Nordby", "Aldor", 51.5, -0.1, 12, "u1"),
            (2, "south", "Sül Park", "Sülby", "Feloni", -33.9, 18.4, None, "u2")]
    rows = [r + (D1,) for r in base]
    rows += [(1, "north", "North Ring", "Nordby", "Aldor", 51.5, -0.1, 12, "u1", D3),
             (2, "south", "Sül Park", "Sülby", "Feloni", -33.9, 18.4, None, "u2", D3)]
    return _rows(spark, "circuits", rows)


def races(spark):
    d = datetime.date
    rows = [
        (10, 2023, 1, 1, "Opening Prix", d(2023, 3, 5), "15:00:00", "r10", D1),
        (11, 2023, 2, 2, "Second Prix", d(2023, 3, 12), N, "r11", D1),
        (10, 2023, 1, 1, "Opening Prix", d(2023, 3, 5), "15:00:00", "r10", D3),
        (11, 2023, 2, 2, "Second Prix", d(2023, 3, 12), "TBC", "r11", D3),
        (12, 2024, 1, 1, "New Prix", d(2024, 3, 3), "14:05", "r12", D3),
        (13, 2024, 2, 2, "Later Prix", d(2024, 3, 10), "", "r13", D3),
    ]
    return _rows(spark, "races", rows)


def constructors(spark):
    rows = [(100, "red", "Red Team", "Aldorian", "c1", D1),
            (101, "blue", "Blue Team", None, "c2", D1),
            (100, "red", "Red Racing", "aldorian ", "c1", D3),
            (101, "blue", "Blue Team", None, "c2", D3),
            (102, "green", "Green", N, "c3", D3)]
    return _rows(spark, "constructors", rows)


def drivers(spark):
    d = datetime.date
    rows = [(1, "ana", 7, "ANA", ("Ana", "Lind"), d(1990, 1, 2), "Aldorian", "d1", D1),
            (2, "bo", None, N, ("Bo", None), None, " Feloni", "d2", D1),
            (3, "cy", 9, "CYX", ("Cy", "Ørn"), d(1995, 5, 6), "Aldorian", "d3", D1),
            (1, "ana", 8, "ANA", ("Ana", "Lind"), d(1990, 1, 2), "Aldorian", "d1", D3),
            (2, "bo", None, N, ("Bo", "Berg"), None, "feloni", "d2", D3),
            (3, "cy", 9, "CYX", ("Cy", "Ørn"), d(1995, 5, 6), "Aldorian", "d3", D3),
            (4, "di", 4, "DIX", ("Di", "Ek"), d(2001, 7, 8), "Zelosi", "d4", D3)]
    return _rows(spark, "drivers", rows)


def _res(rid, race, drv, con, pos, pts, fd, status=1, grid=1, speed="201.5"):
    text = str(pos) if pos is not None else "R"
    return (rid, race, drv, con, 1, grid, pos, text, pos or 20, pts, 50, N, None, 3, 1, N, speed,
            status, fd)


def results(spark):
    rows = [
        # the history load: two races of 2023
        _res(1, 10, 1, 100, 1, 25.0, D1), _res(2, 10, 2, 101, 2, 18.0, D1),
        _res(3, 10, 3, 100, 3, 15.0, D1), _res(3, 10, 3, 100, 3, 15.0, D1),
        _res(4, 11, 1, 100, 2, 9.0, D1), _res(5, 11, 2, 101, 1, 12.5, D1, speed=N),
        _res(6, 11, 3, 100, None, 0.0, D1, status=4),
        _res(7, 11, 9, 100, 4, 6.0, D1),
        _res(None, 11, 3, 100, 5, 1.0, D1), _res(8, None, 3, 100, 5, 1.0, D1),
        # first 2024 race; the same car twice under two result ids
        _res(20, 12, 1, 100, 1, 25.0, D2), _res(21, 12, 2, 101, 2, 18.0, D2),
        _res(22, 12, 3, 102, 3, 15.0, D2), _res(23, 12, 3, 102, 3, 15.0, D2),
        # second 2024 race, a late row for race 12, a correction of race 10
        _res(30, 13, 1, 100, 2, 18.0, D3), _res(31, 13, 4, 102, 1, 25.0, D3),
        _res(24, 12, 4, 102, 4, 12.0, D3), _res(2, 10, 2, 101, None, 0.0, D3, status=2),
        _res(32, 13, 2, None, 3, 15.0, D3, speed="fast"),
        # a later delivery resends race 13's winner under a new id and fixes points
        _res(33, 13, 4, 102, 1, 26.0, D4), _res(30, 13, 1, 100, 11, 0.0, D4),
        _res(None, None, None, None, 1, 1.0, D4),
    ]
    return _rows(spark, "results", rows)


def lap_times(spark):
    rows = []
    for fd, race, drivers_ in ((D1, 10, (1, 2)), (D2, 12, (1, 3)), (D3, 13, (1, 4))):
        for drv in drivers_:
            for lap in range(1, 5):
                ms = 90000 + 100 * drv + lap
                rows.append((race, drv, lap, drv, f"1:30.{ms % 1000:03d}", ms, fd))
    rows.append((10, 1, 2, 1, "1:29.999", 89999, D3))
    rows.append((12, 3, 3, None, N, None, D2))
    rows.append(rows[0])
    return _rows(spark, "lap_times", rows)


def pit_stops(spark):
    rows = [(10, 1, 1, 2, "15:20:01", "21.500", 21500, D1),
            (10, 2, 1, 3, "15:22:10", "1:02.250", 62250, D1),
            (12, 1, 1, 2, "14:30:00", N, None, D2),
            (12, 1, 1, 2, "14:30:00", N, None, D2),
            (13, 4, 1, 1, "15:01:00", "22.1", 22100, D3)]
    return _rows(spark, "pit_stops", rows)


def qualifying(spark):
    rows = [(500, 10, 1, 100, 1, 1, "1:20.100", "1:19.900", "1:19.500", D1),
            (501, 10, 2, 101, 2, 2, N, N, N, D1),
            (502, 12, 1, 100, 1, 1, "1:21.000", N, N, D2),
            (503, None, 3, 102, 3, 2, "1:22.000", N, N, D2),
            (502, 12, 1, 100, 1, 1, "1:20.500", N, N, D3)]
    return _rows(spark, "qualifying", rows)


def raw_feeds(spark) -> dict:
    return {"circuits": circuits(spark), "races": races(spark), "constructors": constructors(spark),
            "drivers": drivers(spark), "results": results(spark), "pit_stops": pit_stops(spark),
            "lap_times": lap_times(spark), "qualifying": qualifying(spark)}
