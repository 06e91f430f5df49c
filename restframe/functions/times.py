"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, when

from restframe.functions.arrays import ColumnOrName, to_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(value: datetime | None) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive UTC datetime."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    return expr(f"INTERVAL '{int(seconds)}' SECOND")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return call_function("div", to_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def epoch_millis(timestamp: ColumnOrName) -> Column:
    return floor_div(epoch_micros(timestamp), 1000)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed milliseconds from `start` to `end`, rounded down."""
    return floor_div(epoch_micros(end) - epoch_micros(start), 1000)


def floor_to_period(timestamp: ColumnOrName, period_s: int) -> Column:
    """Truncate `timestamp` to the start of its period. Periods are aligned to the epoch."""
    offset_micros = pmod(epoch_micros(timestamp), lit(period_s * 1_000_000))
    return to_column(timestamp) - expr(_MICROSECOND) * offset_micros


def freshness(stored_at: ColumnOrName, as_of: datetime, max_age_s: int) -> Column:
    """Return 'fresh' before an entry's TTL expires, 'stale' at or after expiry, or 'absent' if there is no entry."""
    return (
        when(to_column(stored_at).isNull(), "absent")
        .when(
            to_column(stored_at)
            > timestamp_literal(as_of) - interval_seconds(max_age_s),
            "fresh",
        )
        .otherwise("stale")
    )
