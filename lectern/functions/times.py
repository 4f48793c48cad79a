"""Time-stamp text in the publisher's format, and event times read from payloads.

Both directions work on epoch microseconds, so neither depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000

# ISO date-time with an optional fraction of one to six digits and an
# optional UTC suffix, as producers write the payload's timestamp field.
EVENT_TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:Z|\+00:00)?\z"

# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999 UTC.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def whole_days(micros: Column) -> Column:
    """Days since the epoch, rounded down, without the rounding of floating-point numbers."""
    start = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return (start.cast("decimal(20,0)") / F.lit(MICROS_PER_DAY)).cast("long")


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, without a zone suffix.

    Six fraction digits, or none when the time falls on a whole second.
    """
    micros = F.unix_micros(ts)
    day = whole_days(micros)
    of_day = micros - day * F.lit(MICROS_PER_DAY)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    hour = F.floor(of_day / F.lit(MICROS_PER_HOUR))
    minute = F.floor((of_day % F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE))
    second = F.floor((of_day % F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND))
    fraction = of_day % F.lit(MICROS_PER_SECOND)
    whole = F.concat(date_text, F.lit("T"), _two(hour), F.lit(":"), _two(minute), F.lit(":"), _two(second))
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(fraction == 0, whole).otherwise(
            F.concat(whole, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
        )
    )


def parse_event_time_text(text: Column) -> Column:
    """Read ISO text (see ``EVENT_TIME_TEXT``) as a UTC instant, or null."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, EVENT_TIME_TEXT, i)

    matched = text.rlike(EVENT_TIME_TEXT)
    date = F.try_to_date(F.concat(part(1), F.lit("-"), part(2), F.lit("-"), part(3)), "yyyy-MM-dd")
    hour, minute, second = part(4).cast("long"), part(5).cast("long"), part(6).cast("long")
    fraction = F.rpad(part(7), 6, "0")
    micros = (
        F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)
        + hour * F.lit(MICROS_PER_HOUR)
        + minute * F.lit(MICROS_PER_MINUTE)
        + second * F.lit(MICROS_PER_SECOND)
        + F.when(part(7) == "", F.lit(0)).otherwise(fraction.cast("long"))
    )
    valid = matched & date.isNotNull() & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, F.timestamp_micros(micros))


def event_time(value) -> Column:
    """Event time from a VARIANT ``timestamp`` field.

    A string in ISO form is read as UTC; a JSON integer is epoch
    milliseconds. Anything else gives null.
    """
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    as_long = F.try_variant_get(value, "$", "bigint")
    integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    in_range = (as_long >= F.lit(MIN_EPOCH_MILLIS)) & (as_long <= F.lit(MAX_EPOCH_MILLIS))
    return (
        F.when(kind == "STRING", parse_event_time_text(as_text))
        .when(integral & in_range, F.timestamp_millis(as_long))
    )


def hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(whole_days(F.unix_micros(ts)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
