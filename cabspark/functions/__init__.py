"""Column expressions shared by the operators.

Every function takes and returns ``pyspark.sql.Column`` objects built from
Spark's native functions, so they stay inside whole-stage code generation.
"""

from cabspark.functions.calendar import (
    elapsed_hours,
    elapsed_micros,
    hour_start,
    legacy_speed_index,
    shift_near,
    shift_weeks,
    weekday_name,
)
from cabspark.functions.geo import cell_key, format_point, haversine_miles, snap, split_point
from cabspark.functions.parsing import (
    TIMESTAMP_12H,
    TIMESTAMP_ISO,
    blank_to_null,
    currency_amount,
    is_number,
    parse_timestamp,
    safe_ratio,
    text_to_decimal,
    text_to_double,
    trim_white,
)

__all__ = [
    "TIMESTAMP_12H",
    "TIMESTAMP_ISO",
    "blank_to_null",
    "cell_key",
    "currency_amount",
    "elapsed_hours",
    "elapsed_micros",
    "format_point",
    "haversine_miles",
    "hour_start",
    "is_number",
    "legacy_speed_index",
    "parse_timestamp",
    "safe_ratio",
    "shift_near",
    "shift_weeks",
    "snap",
    "split_point",
    "text_to_decimal",
    "text_to_double",
    "trim_white",
    "weekday_name",
]
