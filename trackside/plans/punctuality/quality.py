"""Data quality checks for the completeness and validity of the raw tables."""

from functools import reduce
from itertools import pairwise
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.dates import to_day
from trackside.functions.missing import count_missing_in_row, nan_to_null, all_not_null
from trackside.operators.profile import profile_tables
from trackside.plans.punctuality.records import load_records
from trackside.schemas import CAUSE_PERCENTAGE_COLUMNS, ROUTE_KEYS
from trackside.sinks.csv_tables import write_csv
from trackside.sources.csv_tables import read_csv_table
from trackside.sources.scratch import create_scratch_folder
from trackside.sources.tables import read_tables, repartition_if_small

REQUIRED_COLUMNS = ["periode", *ROUTE_KEYS, "trains_planned"]
OPTIONAL_COLUMNS = ["remarks", "mean_delay_15_air"]

_PROFILED_TABLES = [
    "regularite_liaisons",
    "gares",
    "communes",
    "departements",
    "weather_daily",
]
_LATE_BANDS = ["late_arrivals", "late_over_15", "late_over_30", "late_over_60"]
_COUNTS = ["trains_planned", "trains_cancelled", "late_departures", *_LATE_BANDS]
_MEAN_DELAYS = ["mean_departure_delay", "mean_arrival_delay", "mean_delay_15_air"]


def validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Comparisons never flag null or NaN."""
    trains_ran = F.col("trains_planned").cast("decimal(20)") - F.col("trains_cancelled")
    band_violations = (
        F.col(narrow) > F.col(wide) for wide, narrow in pairwise(_LATE_BANDS)
    )
    total_cause_pct = nan_to_null(reduce(add, map(F.col, CAUSE_PERCENTAGE_COLUMNS)))
    return {
        "bad_month": F.isnull(to_day("periode")),
        "no_label": F.isnull("gare_depart") | F.isnull("gare_arrivee"),
        "negative_count": F.least(*_COUNTS) < 0,
        "cancelled_over_planned": F.col("trains_cancelled") > F.col("trains_planned"),
        "late_over_ran": F.col("late_arrivals") > trains_ran,
        "bands_out_of_order": reduce(or_, band_violations),
        "negative_delay": F.least(*_MEAN_DELAYS) < 0,
        "causes_not_100": F.abs(total_cause_pct - 100) > 0.5,
    }


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of violated rule names that is empty for valid records."""
    violations = [
        F.when(condition, name) for name, condition in validation_rules().items()
    ]
    return records.withColumn("broken_rules", F.array_compact(F.array(violations)))


def quarantine(records: DataFrame, output: str) -> DataFrame:
    """Deduplicate and validate records, write them to ``output`` and return the invalid ones.

    A single write populates the ``status=clean`` and ``status=quarantine`` partitions, so each
    record lands in exactly one of them.
    """
    validated = with_rule_violations(records.dropDuplicates(["record_id"]))
    status = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantine")
    validated = validated.withColumn("status", status)
    validated.write.parquet(output, mode="overwrite", partitionBy="status")
    stored = records.sparkSession.read.schema(validated.schema).parquet(output)
    return stored.filter("status = 'quarantine'").drop("status")


def usable_records(records: DataFrame) -> DataFrame:
    """Deduplicate records with non-null required columns, counting copies and missing values."""
    expected_fields = [
        field for field in records.schema if field.name not in OPTIONAL_COLUMNS
    ]
    return (
        records.filter(all_not_null(*REQUIRED_COLUMNS))
        .groupBy("record_id", *REQUIRED_COLUMNS)
        .agg(
            F.count("*").alias("n_copies"),
            F.max(count_missing_in_row(expected_fields)).alias("n_missing"),
        )
        .withColumn("is_complete", F.col("n_missing") == 0)
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw table's shape and missing values per column, most missing first."""
    return profile_tables(read_tables(spark, dict.fromkeys(_PROFILED_TABLES, folder)))


def complete_punctuality_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usable punctuality records, deduplicated and with completeness metrics."""
    return usable_records(load_records(spark, folder))


def punctuality_rule_violations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid records and return one row per record and violated rule."""
    path = f"{output or create_scratch_folder(spark, 'quarantine')}/checked_records"
    invalid_records = quarantine(load_records(spark, folder), path)
    return invalid_records.select(
        "record_id", F.explode("broken_rules").alias("rule_name")
    )


def punctuality_csv_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the punctuality table to CSV and read it back as a downstream stage would.

    Writing twice simulates a rerun and exposes any stale data left after an overwrite.
    """
    records = repartition_if_small(load_records(spark, folder), "record_id")
    path = (
        f"{output or create_scratch_folder(spark, 'handover')}/regularite_liaisons.csv"
    )
    for _ in range(2):
        write_csv(records, path)
    return read_csv_table(spark, path, records.schema)
