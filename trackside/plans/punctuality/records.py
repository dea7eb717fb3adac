"""Date parsing, deduplication and validity filters for punctuality records.

A record may be resent unchanged with the same ``record_id``, or corrected under a new one.
A *route-month* is a service between two station labels in one month, and its *current* record
is the most recently published version.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import BadDataError
from trackside.functions.dates import month_start, to_day
from trackside.functions.missing import all_not_null
from trackside.functions.numbers import sum_or_zero
from trackside.operators.dedup import last_per_key
from trackside.schemas import ROUTE_MONTH_KEYS, TRAIN_COUNT_COLUMNS
from trackside.sources.tables import load

VERSION_ORDER = ["published_at", "record_id"]


class DateSpan(NamedTuple):
    """An inclusive date range. Both bounds are None if the range is empty."""

    first_day: date | None
    last_day: date | None

    def bounds(self) -> tuple[Column, Column]:
        """Return both bounds as date literals."""
        start, end = (F.lit(day and day.isoformat()).cast("date") for day in self)
        return start, end

    def contains(self, date_column: str) -> Column:
        """Return a range predicate that can be pushed down to the Parquet scan."""
        return F.col(date_column).between(*self.bounds())


def with_month(records: DataFrame) -> DataFrame:
    """Add ``month_start``, which is null if ``periode`` cannot be parsed."""
    return records.withColumn("month_start", month_start(to_day("periode")))


def record_versions(records: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Select the key, version and metric columns of records with a complete route-month key."""
    versions = with_month(records).select(
        *ROUTE_MONTH_KEYS, "record_id", "published_at", *metrics
    )
    return versions.filter(all_not_null(*ROUTE_MONTH_KEYS))


def current_records(
    records: DataFrame, metrics: Sequence[str] = TRAIN_COUNT_COLUMNS
) -> DataFrame:
    """Return the latest record for each route-month."""
    return last_per_key(
        record_versions(records, metrics), ROUTE_MONTH_KEYS, VERSION_ORDER
    )


def operated_records(records: DataFrame) -> DataFrame:
    """Return the current records that yield a valid late rate, with ``trains_ran`` added."""
    trains_ran = F.try_subtract("trains_planned", "trains_cancelled")
    current = current_records(records).withColumn("trains_ran", trains_ran)
    return current.filter("trains_ran > 0 AND late_arrivals BETWEEN 0 AND trains_ran")


def aggregate_train_counts(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_records``, total train counts and the overall ``late_rate`` for each key."""
    sums = [F.sum(name).alias(name) for name in [*TRAIN_COUNT_COLUMNS, "trains_ran"]]
    totals = records.groupBy(*keys).agg(F.count("*").alias("n_records"), *sums)
    return totals.withColumn("late_rate", F.try_divide("late_arrivals", "trains_ran"))


def date_range(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row with the earliest valid date, the end of the latest month and parse counts.

    Only distinct values are parsed. If ``strict`` is set, a non-null date that cannot be parsed
    raises ``BadDataError``.
    """
    periods = records.groupBy("periode").count().withColumn("day", to_day("periode"))
    is_malformed = F.isnotnull("periode") & F.isnull("day")
    if strict and (malformed_row := periods.filter(is_malformed).first()):
        raise BadDataError(f"Unreadable date in periode: {malformed_row['periode']!r}")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return periods.agg(
        F.min("day").cast("string").alias("start_date"),
        F.last_day(F.max("day")).cast("string").alias("end_date"),
        count_rows_where(F.isnotnull("day")).alias("n_readable"),
        count_rows_where(is_malformed).alias("n_unreadable"),
        count_rows_where(F.isnull("periode")).alias("n_null"),
    )


def reported_span(records: DataFrame, strict: bool = False) -> DateSpan:
    """Collect the records' date range to the driver for filtering downstream scans."""
    bounds = date_range(records, strict).select("start_date", "end_date").first()
    return DateSpan(*(bound and date.fromisoformat(bound) for bound in bounds))


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load the punctuality table from ``folder``."""
    return load(spark, folder, "regularite_liaisons")


def load_span(spark: SparkSession, folder: str) -> DateSpan:
    """Load the punctuality table from ``folder`` and return its ``reported_span``."""
    return reported_span(load_records(spark, folder))


def punctuality_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range for which weather data is needed."""
    return date_range(load_records(spark, folder))
