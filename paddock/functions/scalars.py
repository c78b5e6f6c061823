"""Scalar column expressions.

Everything here composes built-in functions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.feeds import ESCAPED_NULL

# A wall-clock start time: two-digit hours 00-23, minutes and seconds 00-59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A session or stop time: optional minutes, seconds below 60, exactly three decimals.
LAP_TIME_PATTERN = r"^(?:([0-9]+):)?([0-9]+)\.([0-9]{3})$"
# A plain decimal number such as 201.275, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def null_escaped(c: Column | str) -> Column:
    """The feeds' escaped null marker becomes NULL; all other text is kept exactly."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(ESCAPED_NULL), F.lit(None).cast("string")).otherwise(c)


def null_escaped_struct(c: str, struct_type: T.StructType) -> Column:
    """`null_escaped` applied to each text field of a struct column."""
    fields = []
    for f in struct_type.fields:
        v = F.col(c).getField(f.name)
        if isinstance(f.dataType, T.StringType):
            v = null_escaped(v)
        fields.append(v.alias(f.name))
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.struct(*fields))


def lenient_double(c: Column | str) -> Column:
    """Text read as a double only when it is a number; anything else is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def flatten_name(c: Column | str) -> Column:
    """forename, one space, surname; NULL when either part is NULL (no trimming)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(c.getField("forename"), F.lit(" "), c.getField("surname"))


def combine_timestamp(date: Column | str, time: Column | str, zone: str = "UTC") -> Column:
    """The race date and its `HH:mm:ss` start read as a wall-clock moment in `zone`.

    NULL when the time is missing or is not a valid clock; never raises.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    ok = t.rlike(CLOCK_PATTERN) & d.isNotNull()
    parts = F.split(t, ":")
    ts = F.try_make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d),
        parts.getItem(0).cast("int"), parts.getItem(1).cast("int"),
        parts.getItem(2).cast("decimal(16,6)"), F.lit(zone))
    return F.when(ok, ts).cast("timestamp")


def audit_timestamp(now=None) -> Column:
    """Load time for the audit columns, or a fixed instant when one is injected."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")


def flag_when(cond: Column) -> Column:
    """True when the condition holds, otherwise NULL (so `count` counts it)."""
    return F.when(cond, F.lit(True))


def position_points(position: Column | str, cutoff: int = 10) -> Column:
    """Score 11 - position for the top ten: 10 for a win down to 1 for tenth."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(cutoff + 1) - p).cast("int")


def truncate_points(c: Column | str) -> Column:
    """Awarded points narrowed to an integer, truncated toward zero (4.5 gives 4)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("int"))


def rounded_mean(total: str, count: str, scale: int = 2) -> Column:
    """total / count rounded half up to `scale` decimals, computed exactly.

    For a non-negative integer total and a positive count, the rounded value
    times 10^scale is floor((2 * 10^scale * total + count) / (2 * count)), an
    integer division with no binary-float or decimal-scale rounding on the way.
    """
    f = 10 ** scale
    return F.expr(
        f"CAST((CAST({total} AS BIGINT) * {2 * f} + CAST({count} AS BIGINT)) "
        f"div (2 * CAST({count} AS BIGINT)) AS DOUBLE) / {f}")


def parse_clock_ms(c: Column | str) -> Column:
    """`m:ss.SSS` or `ss.SSS` text in milliseconds; NULL when it does not read.

    Seconds must be below 60 and carry exactly three decimals.
    """
    c = F.col(c) if isinstance(c, str) else c
    m = F.regexp_extract(c, LAP_TIME_PATTERN, 1)
    s = F.regexp_extract(c, LAP_TIME_PATTERN, 2)
    ms = F.regexp_extract(c, LAP_TIME_PATTERN, 3)
    ok = c.rlike(LAP_TIME_PATTERN)
    minutes = F.when(m == "", F.lit(0)).otherwise(m.try_cast("long"))
    secs = s.try_cast("long")
    value = minutes * 60000 + secs * 1000 + ms.cast("long")
    return F.when(ok & (secs < 60) & (value <= 2147483647), value.cast("int"))
