from paddock.functions.expressions import (
    full_name,
    joined,
    lap_time_ms,
    plain_decimal,
    race_start,
    round_half_up,
    token,
    utc_now,
)

__all__ = [
    "full_name",
    "joined",
    "lap_time_ms",
    "plain_decimal",
    "race_start",
    "round_half_up",
    "token",
    "utc_now",
]
