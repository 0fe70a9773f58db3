"""Evaluation ticks: multiples of 30 s since the epoch. Tick t covers the window (t - length, t]."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
TICK_S = 30
MINUTE_S = 60
LOOKBACK_S = 300


def add_seconds(time: Column, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def floor_time(time: Column, interval_s: int) -> Column:
    """Round ``time`` down to a multiple of ``interval_s`` seconds since the epoch."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval_s * MICROS_PER_SECOND))
    )


def first_tick(time: Column) -> Column:
    """Return the first tick at or after ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(TICK_S * MICROS_PER_SECOND))
    )


def ceil_to_tick(seconds: int) -> int:
    """Round ``seconds`` up to a multiple of the tick interval."""
    return seconds + -seconds % TICK_S


def trailing_window(time: Column | str, duration_s: int) -> Column:
    """Return sliding windows that end on ticks. The microsecond offset makes them right-closed."""
    return F.window(time, f"{duration_s} seconds", f"{TICK_S} seconds", "1 microsecond")


def window_tick(window: Column) -> Column:
    """Return the tick at which a `trailing_window` ends."""
    return F.timestamp_micros(F.unix_micros(window["end"]) - 1)
