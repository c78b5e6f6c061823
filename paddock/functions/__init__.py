"""Column expressions used across the plans; all are built-in Spark functions."""

from paddock.functions.scalars import (
    audit_timestamp,
    combine_timestamp,
    flag_when,
    flatten_name,
    lenient_double,
    null_escaped,
    null_escaped_struct,
    parse_clock_ms,
    position_points,
    rounded_mean,
    truncate_points,
)

__all__ = [
    "audit_timestamp", "combine_timestamp", "flag_when", "flatten_name", "lenient_double",
    "null_escaped", "null_escaped_struct", "parse_clock_ms", "position_points",
    "rounded_mean", "truncate_points",
]
