"""Date parsing, business dates and sort keys. All expressions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    pmod,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

BUSINESS_TIMEZONE = "America/Santiago"

# Date formats used in legacy files. Formats ending in the year are always day-first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy", "dd/MM/yyyy")

# JSON options that serialize timestamps with microsecond precision and a Z suffix.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_PATTERN = rf"^(?:{_YEAR}([-/]){_MONTH}\1{_DAY}|{_DAY}([-/]){_MONTH}\2{_YEAR})\z"

_SECONDS_PER_DAY = 86_400


def is_day_first(text: Column) -> Column:
    return text.substr(3, 1).isin("-", "/")


def _extract_date_part(
    text: Column, day_first_pos: int, year_first_pos: int, length: int
) -> Column:
    start = when(is_day_first(text), day_first_pos).otherwise(year_first_pos)
    return text.substr(start, lit(length)).cast("int")


def extract_raw_day(text: Column) -> Column:
    """Extract the unclamped day of the month from a string in one of ``DATE_FORMATS``."""
    return _extract_date_part(text, 1, 9, 2)


def parse_date(text: Column, clamp_iso: bool = False) -> Column:
    """Parse a date in one of ``DATE_FORMATS``, returning null for invalid input.

    A day past the end of its month is clamped to the month's last day, except in ``yyyy-MM-dd``, where it is invalid
    unless ``clamp_iso`` is set.
    """
    # Every day from 1 to 31 exists in January, and adding months clamps it to the target month.
    january_date = make_date(
        _extract_date_part(text, 7, 1, 4), lit(1), extract_raw_day(text)
    )
    date = add_months(january_date, _extract_date_part(text, 4, 6, 2) - 1)
    if not clamp_iso:
        date = when(text.substr(5, 1) == "-", text.try_cast("date")).otherwise(date)
    return when(text.rlike(_DATE_PATTERN), date)


def detect_date_format(text: Column) -> Column:
    """Detect the date format without validating the value; ``vacia`` for null and ``otro`` if no format matches."""
    detected = when(text.isNull(), "vacia")
    for date_format in DATE_FORMATS:
        pattern = "".join("[0-9]" if char.isalpha() else char for char in date_format)
        detected = detected.when(text.rlike(rf"^{pattern}\z"), date_format)
    return detected.otherwise("otro")


def business_date(instant: Column | str) -> Column:
    """Convert a timestamp to a date in the bank's time zone, accounting for daylight saving time."""
    local_seconds = unix_seconds(from_utc_timestamp(instant, BUSINESS_TIMEZONE))
    return date_from_unix_date(floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def date_desc_sort_key(date: Column | str) -> Column:
    """Build an ascending sort key that puts later dates first and nulls last."""
    return coalesce(-unix_date(date).cast("bigint"), lit(2**32))


def date_asc_sort_key(date: Column | str) -> Column:
    """Build an ascending sort key that puts earlier dates first and nulls last."""
    return coalesce(unix_date(date).cast("bigint"), lit(2**32))


def overlapping_period_starts(start: Column, end: Column, length: int) -> Column:
    """Return the start times of the tumbling windows of size ``length`` that overlap an interval.

    All values are in microseconds. The interval must be no longer than one window.
    """
    return array_distinct(
        array(*(bound - pmod(bound, lit(max(length, 1))) for bound in (start, end)))
    )
