"""Column expressions shared by the operators (all built-in Spark functions)."""
from vidpulse.functions.messages import (
    decode_message,
    decoded_columns,
    encode_message,
    message_text,
    validation_reason,
)
from vidpulse.functions.ordering import By, pick_key, window_order
from vidpulse.functions.times import (
    day_bucket,
    hour_bucket,
    hours_between,
    observed_stamp,
    parse_observed,
    parse_published,
    seconds_between,
    week_start,
)

__all__ = [
    "By",
    "day_bucket",
    "decode_message",
    "decoded_columns",
    "encode_message",
    "hour_bucket",
    "hours_between",
    "message_text",
    "observed_stamp",
    "parse_observed",
    "parse_published",
    "pick_key",
    "seconds_between",
    "validation_reason",
    "week_start",
    "window_order",
]
