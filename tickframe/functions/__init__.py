"""Scalar Column functions shared by the operators."""

from tickframe.functions.money import from_satoshi, order_size, round_long, to_satoshi, trunc_long
from tickframe.functions.timefuncs import (
    ceil_bucket,
    ceil_multiple,
    floor_bucket,
    iso_to_micros,
    local_day_label,
    local_month_label,
    micros_to_ts,
    time_slot,
    ts_micros,
    utc_date,
)

__all__ = [
    "ceil_bucket", "ceil_multiple", "floor_bucket", "from_satoshi", "iso_to_micros", "local_day_label",
    "local_month_label", "micros_to_ts", "order_size", "round_long", "time_slot", "to_satoshi",
    "trunc_long", "ts_micros", "utc_date",
]
