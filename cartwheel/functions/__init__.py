"""Column expressions shared by the operators (all Spark built-ins)."""

from cartwheel.functions.columns import (
    as_timestamp, as_timestamp_ntz, calendar_parts, day_diff, exact_avg, exact_sum,
    full_name, half_up, latest_known, money, to_double, trimmed, utc_wall_clock,
)

__all__ = ["as_timestamp", "as_timestamp_ntz", "calendar_parts", "day_diff", "exact_avg",
           "exact_sum", "full_name", "half_up", "latest_known", "money", "to_double", "trimmed",
           "utc_wall_clock"]
