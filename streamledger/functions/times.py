"""Event time, minute and batch time expressions, all independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    pmod,
    sequence,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

BATCH_SECONDS = 10
MINUTE_SECONDS = 60

_EVENT_TIME = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{3})?\z"
_MINUTE_LENGTH = len("yyyy-MM-dd HH:mm")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def epoch_period(timestamp: Column, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and ``timestamp``."""
    return floor_div(unix_seconds(timestamp), seconds)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of the given period."""
    return timestamp_seconds(period_index * seconds)


def epoch_minute(timestamp: Column) -> Column:
    """Return the number of whole minutes between the epoch and ``timestamp``."""
    return epoch_period(timestamp, MINUTE_SECONDS)


def batch_time(arrived_at: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Return a record's batch time: the first batch boundary strictly after its arrival."""
    return period_start(epoch_period(arrived_at, seconds) + 1, seconds)


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def parse_event_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss[.SSS]`` as UTC, returning null for other input."""
    return when(
        text.rlike(_EVENT_TIME), concat(text, lit("Z")).try_cast("timestamp_ltz")
    )


def parse_minute(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm`` as UTC, returning null for other input."""
    return parse_event_time(concat(text, lit(":00")))


def truncate_to_minute(timestamp_str: Column) -> Column:
    """Truncate an already validated event time string to ``yyyy-MM-dd HH:mm``."""
    return substring(timestamp_str, 1, _MINUTE_LENGTH)


def format_minute(minute_index: Column) -> Column:
    """Format minutes since the epoch as ``yyyy-MM-dd HH:mm`` in UTC."""
    timestamp_ntz = (
        expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL '1' MINUTE") * minute_index
    )
    return truncate_to_minute(timestamp_ntz.cast("string"))


@dataclass(frozen=True)
class SlidingWindow:
    """A sliding window of ``length_seconds`` that ends at every multiple of ``slide_seconds``.

    A *pane* is the interval between two consecutive window ends. Panes and windows are both
    identified by their end time in epoch milliseconds.
    """

    length_seconds: int = MINUTE_SECONDS
    slide_seconds: int = BATCH_SECONDS

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.length_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.length_seconds % self.slide_seconds:
            raise ValueError("the window's length must be a multiple of its slide")

    @property
    def length_ms(self) -> int:
        return self.length_seconds * 1000

    @property
    def slide_ms(self) -> int:
        return self.slide_seconds * 1000

    @property
    def reach_ms(self) -> int:
        """Milliseconds from the end of a pane to the end of the last window containing it."""
        return self.length_ms - self.slide_ms

    def pane_of(self, arrived_at: Column) -> Column:
        return unix_millis(batch_time(arrived_at, self.slide_seconds))

    def pane_at(self, epoch_micros: int) -> int:
        return (epoch_micros // 1000 // self.slide_ms + 1) * self.slide_ms

    def windows_of(self, pane_ms: Column) -> Column:
        """Return an array of the end times of all windows containing the pane."""
        return sequence(
            pane_ms, pane_ms + self.reach_ms, lit(self.slide_ms).cast("long")
        )


LAST_MINUTE = SlidingWindow()
