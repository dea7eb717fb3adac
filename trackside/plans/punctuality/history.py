"""Track corrections with a current-record store and a revision history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.missing import all_not_null
from trackside.operators.dedup import last_per_key
from trackside.operators.ordering import with_neighbours
from trackside.operators.skew import MIN_HOT_ROWS, find_hot_keys
from trackside.plans.punctuality.records import (
    VERSION_ORDER,
    load_records,
    record_versions,
    with_month,
)
from trackside.schemas import (
    ROUTE_MONTH_KEYS,
    SCHEMAS,
    TRAIN_COUNT_COLUMNS,
    build_schema,
)
from trackside.session import run_concurrently
from trackside.sinks.batches import BatchTable
from trackside.sinks.monthly import MonthlyTable, collect_distinct_months


class CurrentRecordStore:
    """A persistent table of the latest record per route-month, updated with each delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.current = MonthlyTable(
            spark,
            f"{folder}/current",
            build_schema(
                *ROUTE_MONTH_KEYS, "record_id", "published_at", *TRAIN_COUNT_COLUMNS
            ),
        )
        self.rejected = BatchTable(
            spark,
            f"{folder}/rejected",
            build_schema(*SCHEMAS["regularite_liaisons"].names, reason="string"),
        )

    def merge(self, delivery_id: int, records: DataFrame) -> list[date]:
        """Upsert a delivery's records by route-month and return the months that changed.

        Only the delivery's months are read, and only those that change are rewritten. The merge
        is idempotent, so replaying a delivery after an interruption or by mistake is safe.
        """
        changed_months, _ = run_concurrently(
            self.spark,
            [
                lambda: self._merge_versions(
                    record_versions(records, TRAIN_COUNT_COLUMNS)
                ),
                lambda: self.rejected.append(delivery_id, unkeyed_records(records)),
            ],
        )
        return changed_months

    def _merge_versions(self, incoming: DataFrame) -> list[date]:
        self.current.recover()
        existing = self.current.read(collect_distinct_months(incoming)).withColumn(
            "is_held", F.lit(True)
        )
        combined = existing.unionByName(incoming.withColumn("is_held", F.lit(False)))
        latest = last_per_key(combined, ROUTE_MONTH_KEYS, [*VERSION_ORDER, "is_held"])
        return self.current.revise_months(latest, is_change=~F.col("is_held"))


def unkeyed_records(records: DataFrame) -> DataFrame:
    """Return records with an incomplete route-month key, along with the rejection ``reason``."""
    reason = (
        F.when(F.isnull("service"), "no_service")
        .when(F.isnull("gare_depart") | F.isnull("gare_arrivee"), "no_label")
        .when(F.isnull("month_start"), "bad_month")
    )
    checked = with_month(records).withColumn("reason", reason)
    return checked.filter(all_not_null("reason")).drop("month_start")


def revision_history(records: DataFrame, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Return one row per route-month version with its validity interval (SCD Type 2)."""
    versions = record_versions(records, ["late_arrivals"])
    is_hot = find_hot_keys(versions, ROUTE_MONTH_KEYS, min_hot_rows)
    sequenced = with_neighbours(
        versions.distinct(),
        ROUTE_MONTH_KEYS,
        VERSION_ORDER,
        ["published_at", "late_arrivals"],
        is_hot,
    )
    return sequenced.select(
        "record_id",
        *ROUTE_MONTH_KEYS,
        F.col("place").cast("int").alias("version_no"),
        F.col("published_at").alias("valid_from"),
        F.col("next.published_at").alias("valid_to"),
        F.try_subtract("late_arrivals", "previous.late_arrivals").alias("late_change"),
    )


def publication_lags(records: DataFrame) -> DataFrame:
    """Compute days from month end to first publication and last revision, per service and month."""
    lag_days = F.datediff(F.col("published_at").cast("date"), F.last_day("month_start"))
    route_months = (
        record_versions(records, [])
        .groupBy(ROUTE_MONTH_KEYS)
        .agg(
            F.min(lag_days).alias("first_after"),
            F.max(lag_days).alias("final_after"),
            (F.min("record_id") != F.max("record_id")).alias("is_corrected"),
        )
    )
    return route_months.groupBy("service", "month_start").agg(
        F.count("*").alias("n_routes"),
        F.count_if("is_corrected").alias("n_corrected"),
        F.avg("first_after").alias("mean_days_to_publish"),
        F.max("first_after").alias("days_to_complete"),
        F.max("final_after").alias("days_to_final"),
    )


def publication_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return how long each month's data takes to become complete and final for reporting."""
    return publication_lags(load_records(spark, folder))


def punctuality_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every published version of each route-month with its change in late arrivals."""
    return revision_history(load_records(spark, folder))
