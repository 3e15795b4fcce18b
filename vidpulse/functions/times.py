"""Time parsing and bucketing.

All results are absolute instants: text is parsed with an explicit UTC offset
so the session time zone never shifts a value. Bucketing (hour, day, week) is
done on the session clock, which the jobs set to UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions._cols import as_col

# Publication times: ISO 8601 with seconds, an optional fraction of up to six
# digits, and a ``Z`` or ``+HH:MM`` offset.
PUBLISHED_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
PUBLISHED_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Observation times as the producer writes them: local clock to the second, no zone.
OBSERVED_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
OBSERVED_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_published(text) -> Column:
    """Publication text to a timestamp; any other shape or an invalid date gives null."""
    c = as_col(text)
    return F.when(
        c.rlike(PUBLISHED_SHAPE), F.try_to_timestamp(c, F.lit(PUBLISHED_PATTERN))
    )


def parse_observed(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; any other text or an invalid date gives null."""
    c = as_col(text)
    return F.when(
        c.rlike(OBSERVED_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(OBSERVED_PATTERN + "X")),
    )


def observed_stamp(ts=None) -> Column:
    """Format an instant the way the producer stamps ``ingested_at`` (UTC session)."""
    c = F.current_timestamp() if ts is None else as_col(ts)
    return F.date_format(c, OBSERVED_PATTERN)


def hour_bucket(ts) -> Column:
    """Truncate to the hour (in UTC when the session runs in UTC)."""
    return F.date_trunc("hour", as_col(ts))


def day_bucket(ts) -> Column:
    """Calendar date of an instant."""
    return F.to_date(as_col(ts))


def week_start(ts) -> Column:
    """Monday of the instant's week."""
    return F.to_date(F.date_trunc("week", as_col(ts)))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def hours_between(later, earlier) -> Column:
    """Whole hours between two hour buckets."""
    return F.floor(
        (F.unix_seconds(as_col(later)) - F.unix_seconds(as_col(earlier))) / F.lit(3600)
    ).cast("long")
