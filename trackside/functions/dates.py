"""Date parsing and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_day(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd``, or ``yyyy-MM`` as the first of the month; null if invalid."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d\d(-\d\d)?\z", 0).try_cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for window frames and gap detection."""
    return F.year(day) * 12 + F.month(day)


def local_day(local_seconds: Column) -> Column:
    """Convert epoch seconds that already include the UTC offset to a date."""
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def local_time(local_seconds: Column) -> Column:
    """Convert epoch seconds that already include the UTC offset to a ``TIMESTAMP_NTZ``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + local_seconds * F.expr(
        "INTERVAL 1 SECOND"
    )
