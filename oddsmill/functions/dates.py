"""Date and time expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    find_in_set,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    try_make_timestamp,
    try_make_timestamp_ntz,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

# Time zone of the feeds' clock times, and their placeholder for an unknown date or time.
FEED_ZONE = "America/Denver"
TBD = "TBD"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Month abbreviations used in date labels.
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_DATE_LABEL = rf"(?U)\A\s*+\S++\s++({'|'.join(MONTHS)})\s++(\S++)"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_INSTANT = rf"\A{_ISO_DATE}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_CLOCK = r"\A(0?[1-9]|1[0-2]):([0-5]\d)([AP]M)\z"


def truncate_to_seconds(instant: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(instant))


def period_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def utc_day(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def local_day(instant: Column | str, time_zone: str = FEED_ZONE) -> Column:
    """Return the timestamp's date in `time_zone`."""
    return utc_day(from_utc_timestamp(instant, time_zone))


def week_start(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_day(instant), "week")


def _to_utc_timestamp_ntz(instant: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def format_utc_minute(instant: Column | str) -> Column:
    """The instant like '2025-09-05 00:20', in UTC."""
    return substring_index(_to_utc_timestamp_ntz(instant).cast("string"), ":", 2)


def iso_text(instant: Column | str) -> Column:
    """The instant like '2025-09-05T00:20:00+00:00', with a fraction only if it has one."""
    utc_text = replace(
        _to_utc_timestamp_ntz(instant).cast("string"), lit(" "), lit("T")
    )
    return concat(utc_text, lit("+00:00"))


def format_clock_time(instant: Column | str, time_zone: str) -> Column:
    """Format a timestamp as a 12-hour time in `time_zone`, e.g. '6:05PM'."""
    local_ts = _to_utc_timestamp_ntz(from_utc_timestamp(instant, time_zone))
    hour = F.hour(local_ts)
    return concat(
        ((hour + 11) % 12 + 1).cast("string"),
        lit(":"),
        lpad(F.minute(local_ts).cast("string"), 2, "0"),
        when(hour < 12, "AM").otherwise("PM"),
    )


def normalize_clock_time(text: Column | str) -> Column:
    """Uppercase a clock time and remove its spaces, e.g. '6:20 pm' becomes '6:20PM'."""
    return upper(replace(text, lit(" "), lit("")))


def date_label(day: Column | str) -> Column:
    """Format a date as a label, e.g. 'SUN AUG 03'."""
    return upper(date_format(day, "EEE MMM dd"))


def dated_game_key(game_id: Column | str, day: Column) -> Column:
    """Build a composite key from the game ID and date, using TBD for a null date."""
    return concat(game_id, lit(" "), coalesce(day.cast("string"), lit(TBD)))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with Z or an offset (seconds optional), or return null."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def parse_game_day(text: Column, year: Column | int) -> Column:
    """Parse an ISO date or a label like 'THU SEP 4TH' in `year`, returning null if invalid.

    The label's weekday is ignored, and no year rollover is applied.
    """
    month_name = regexp_extract(text, _DATE_LABEL, 1)
    month = find_in_set(month_name, lit(",".join(MONTHS)))
    day = regexp_replace(regexp_extract(text, _DATE_LABEL, 2), "[^0-9]", "").try_cast(
        "int"
    )
    zero = lit(0)
    label_date = try_make_timestamp_ntz(lit(year), month, day, zero, zero, zero).cast(
        "date"
    )
    return when(month_name != "", label_date).otherwise(parse_iso_date(text))


def parse_start_time(text: Column, day: Column, time_zone: str = FEED_ZONE) -> Column:
    """Parse an ISO timestamp, or a clock time like '6:20 pm' on `day` in `time_zone`.

    Invalid input returns null. Times in a DST gap or overlap use the offset before the transition.
    """
    time_text = upper(regexp_replace(text, r"(?U)\s", ""))
    hour, minute = (
        regexp_extract(time_text, _CLOCK, group).try_cast("int") for group in (1, 2)
    )
    hour_of_day = hour % 12 + when(time_text.endswith("PM"), 12).otherwise(0)
    start_ts = try_make_timestamp(
        F.year(day),
        F.month(day),
        F.day(day),
        hour_of_day,
        minute,
        lit(0),
        lit(time_zone),
    )
    return when(time_text.rlike(_CLOCK), start_ts).otherwise(parse_iso_instant(text))
