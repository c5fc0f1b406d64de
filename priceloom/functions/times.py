"""Times are UTC without a zone, so nothing here depends on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
# The promotion feed's own form, as in 05Mar2025:14:30:00.25
_FEED_TIMESTAMP_PATTERN = (
    rf"[0-9]{{2}}[A-Za-z]{{3}}{_YEAR_PATTERN}:{_TIME_PATTERN}\.[0-9]{{1,6}}"
)
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def as_of_timestamp(as_of: datetime | None = None) -> Column:
    """A fixed point in time. Without `as_of` the clock is read here, once, for every use of the column."""
    as_of = as_of or datetime.now(UTC)
    if as_of.tzinfo:
        as_of = as_of.astimezone(UTC).replace(tzinfo=None)
    return F.lit(as_of.isoformat()).cast("timestamp_ntz")


def microsecond_interval() -> Column:
    """The smallest step between two times."""
    return F.expr("INTERVAL 1 MICROSECOND")


def truncate_to_month(time: Column | str) -> Column:
    """The first day of a time's month."""
    return F.trunc(F.to_date(time), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from start to end, as a decimal with microseconds."""
    return (end - start).cast("decimal(20,6)")


def epoch_second(time: Column) -> Column:
    """Whole seconds since 1970."""
    return F.floor(seconds_between(as_of_timestamp(datetime(1970, 1, 1)), time)).cast(
        "long"
    )


def fraction_of_period(
    start: Column, end: Column, period_start: Column, period_end: Column
) -> Column:
    """The time from start to end as a share of a period; null if the period has no length."""
    return F.try_divide(
        seconds_between(start, end).cast("double"),
        seconds_between(period_start, period_end).cast("double"),
    )


def parse_feed_time(text: Column) -> Column:
    """Read ``05Mar2025:14:30:00.25`` or ``2025-03-05`` (midnight); anything else is null."""
    text = F.trim(text)
    day = text.substr(1, 2)
    month = text.substr(3, 3)
    year = text.substr(6, 4)
    clock = text.substr(11, 15)
    month_number = F.find_in_set(F.lower(month), F.lit(_MONTHS))
    rearranged = F.concat_ws(" ", F.concat_ws("-", year, month_number, day), clock)
    iso = F.when(text.rlike(rf"\A{_FEED_TIMESTAMP_PATTERN}\z"), rearranged).when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text
    )
    return iso.try_cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Read ``2025-03-05 14:30:00`` or ``2025-03-05`` (midnight); anything else is null."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )
