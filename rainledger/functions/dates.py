"""Date and time attributes of timezone-naive timestamps.

No expression converts to a timezone-aware timestamp, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    datediff,
    get,
    lit,
    make_dt_interval,
    minute,
    second,
    split,
    substring_index,
    unix_date,
    weekday,
    weekofyear,
)

from rainledger.functions.labels import label_by_members, label_by_range

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
MONTH_NAMES = "January February March April May June July August September October November December"

# Southern-hemisphere seasons by month. Other months and nulls default to spring.
SEASON_MONTHS = {"Verão": (12, 1, 2), "Outono": (3, 4, 5), "Inverno": (6, 7, 8)}
SPRING = "Primavera"

# Periods of the day as [start hour, end hour). Other hours and nulls default to early morning.
DAY_PERIOD_HOURS = {"Manhã": (6, 12), "Tarde": (12, 18), "Noite": (18, 23)}
EARLY_MORNING = "Madrugada"

SATURDAY = 5
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def year(moment: Column) -> Column:
    return F.year(moment).cast("long")


def quarter(moment: Column) -> Column:
    return F.quarter(moment).cast("long")


def month(moment: Column) -> Column:
    return F.month(moment).cast("long")


def iso_week(moment: Column) -> Column:
    return weekofyear(moment).cast("long")


def hour(moment: Column) -> Column:
    return F.hour(moment).cast("long")


def day_name(moment: Column) -> Column:
    """Return the full English weekday name."""
    return get(split(lit(DAY_NAMES), " "), weekday(moment))


def month_name(moment: Column) -> Column:
    """Return the full English month name."""
    return get(split(lit(MONTH_NAMES), " "), F.month(moment) - 1)


def is_weekend(moment: Column) -> Column:
    """Return whether the date is a Saturday or Sunday; false for null."""
    return (weekday(moment) >= SATURDAY).eqNullSafe(True)


def iso_date(moment: Column) -> Column:
    """Format the date as YYYY-MM-DD."""
    return moment.cast("date").cast("string")


def year_month(moment: Column) -> Column:
    """Format the date as YYYY-MM."""
    return substring_index(iso_date(moment), "-", 2)


def season(month_number: Column) -> Column:
    return label_by_members(month_number, SEASON_MONTHS, SPRING)


def period_of_day(hour_number: Column) -> Column:
    return label_by_range(hour_number, DAY_PERIOD_HOURS, EARLY_MORNING)


def whole_days_between(end: Column, start: Column) -> Column:
    """Return elapsed wall-clock days, rounded down: six hours before ``start`` gives -1."""
    calendar_days = datediff(end, start)
    is_last_day_partial = end < start + make_dt_interval(calendar_days)
    return calendar_days - is_last_day_partial.cast("long")


def wall_clock_seconds(moment: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00, without time zone conversion."""
    epoch_days = unix_date(moment.cast("date")).cast("long")
    second_of_day = (
        F.hour(moment) * SECONDS_PER_HOUR + minute(moment) * 60 + second(moment)
    )
    return epoch_days * SECONDS_PER_DAY + second_of_day


def epoch_seconds(moment: Column, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to Unix time.

    Nonexistent or ambiguous times, such as at a DST transition, use the pre-transition offset.
    """
    return wall_clock_seconds(convert_timezone(lit(time_zone), lit("UTC"), moment))
