"""Incremental stores of monthly weather that recompute only missing or changed months."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.columns import union_by_name
from trackside.operators.rollup import roll_up
from trackside.plans.punctuality.records import DateSpan
from trackside.plans.weather.feed import clean_readings
from trackside.plans.weather.monthly import aggregate_position_months
from trackside.plans.weather.responses import (
    flag_overlapping_responses,
    explode_response_months,
    explode_flagged_responses,
)
from trackside.schemas import (
    MEASURE_AGGREGATIONS,
    MEASURES,
    POSITION_KEYS,
    POSITION_MONTH_KEYS,
    build_schema,
)
from trackside.sinks.batches import BatchTable, UpsertTable
from trackside.sinks.slots import LookupKeys
from trackside.sources import filesystem
from trackside.sources.scratch import (
    create_scratch_folder,
    store,
    materialize_with_metrics,
)

WORK_UNIT_KEYS = ["gare_depart", *POSITION_MONTH_KEYS]
# Split even a small run into this many commits, so an interruption does not lose all progress.
MIN_BATCHES = 3


class ArchiveMonthStore:
    """Checkpoint store of completed archive station-months, used to resume interrupted runs.

    A *work unit* is a label, a position and a month. Only months with a time step on every day are
    stored. Incomplete months may still receive data, so they are recomputed on every run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, units_per_batch: int = 50_000_000
    ):
        schema = build_schema(
            *WORK_UNIT_KEYS, *MEASURES, n_days="bigint", stored_by="int"
        )
        self.units = BatchTable(spark, folder, schema)
        self._units_per_batch = units_per_batch

    def begin_run(self) -> int:
        """Allocate the next run number, starting at 1. Interrupted and empty runs also consume one."""
        spark, folder = self.units.spark, self.units.path
        run_no = (
            max(filesystem.extract_path_numbers(spark, folder, "_run-*"), default=0) + 1
        )
        filesystem.write_marker(spark, f"{folder}/_run-{run_no:06d}")
        return run_no

    def run(
        self, run_no: int, stations: DataFrame, responses: DataFrame, span: DateSpan
    ) -> DataFrame:
        """Compute and store missing work units in batches, and return all requested units.

        Stored units for ``stations`` are returned even if they are no longer in the archive.
        ``stored_by`` is the ``run_no`` that stored a unit, or null for an incomplete month.
        """
        first_day, last_day = span.bounds()
        in_span = (F.last_day("month_start") >= first_day) & (
            F.col("month_start") <= last_day
        )
        available = stations.join(
            explode_response_months(responses).filter(in_span).distinct(), POSITION_KEYS
        )
        pending = available.select(WORK_UNIT_KEYS).join(
            self._stored(span), WORK_UNIT_KEYS, "anti"
        )
        pending, metrics = materialize_with_metrics(pending, size=F.count("*"))
        incomplete = []
        if metrics["size"]:
            n_batches = max(
                MIN_BATCHES, math.ceil(metrics["size"] / self._units_per_batch)
            )
            for units, flagged_responses in _iter_batches(
                pending, responses, n_batches
            ):
                incomplete.append(self._finish(run_no, units, flagged_responses, span))
        completed = self._stored(span).join(
            stations, ["gare_depart", *POSITION_KEYS], "semi"
        )
        return union_by_name([completed, *incomplete]).select(
            *WORK_UNIT_KEYS, "n_days", *MEASURES, "stored_by"
        )

    def _stored(self, span: DateSpan) -> DataFrame:
        return self.units.read().filter(span.contains("month_start"))

    def _finish(
        self,
        run_no: int,
        units: DataFrame,
        flagged_responses: DataFrame,
        span: DateSpan,
    ) -> DataFrame:
        """Append the complete months in ``units`` as one batch, and return the incomplete ones."""
        is_complete = F.expr("n_days = day(last_day(month_start))")
        monthly = aggregate_position_months(
            explode_flagged_responses(flagged_responses), span
        ).join(units, POSITION_MONTH_KEYS)
        monthly, metrics = materialize_with_metrics(
            monthly, whole=F.count_if(is_complete)
        )
        if metrics["whole"]:
            completed = monthly.filter(is_complete).withColumn(
                "stored_by", F.lit(run_no)
            )
            self.units.append(self.units.next_batch_id(), completed)
        return monthly.filter(~is_complete)


def _iter_batches(
    units: DataFrame, responses: DataFrame, n_batches: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each batch's work units and flagged responses, hash-partitioning the responses in one pass."""
    spark = units.sparkSession
    flagged = flag_overlapping_responses(responses, wanted=units)
    folder = create_scratch_folder(spark, "dealt")
    batch_expr = F.pmod(F.xxhash64(*POSITION_KEYS), F.lit(n_batches))
    flagged.withColumn("batch", batch_expr).write.partitionBy("batch").parquet(
        folder, mode="append"
    )
    for batch_no in filesystem.extract_path_numbers(spark, folder, "batch=*"):
        batch_responses = spark.read.schema(flagged.schema).parquet(
            f"{folder}/batch={batch_no}"
        )
        yield units.filter(batch_expr == batch_no), batch_responses


class FeedMonthStore:
    """Monthly aggregates of the daily feed, updated incrementally for new, late and revised readings."""

    def __init__(self, spark: SparkSession, folder: str):
        readings_schema = build_schema(
            "reading_id", *POSITION_MONTH_KEYS, "obs_day", *MEASURES, load_id="int"
        )
        months_schema = build_schema(
            *POSITION_MONTH_KEYS,
            *MEASURES,
            n_days="bigint",
            first_load="int",
            last_load="int",
        )
        self.readings = BatchTable(
            spark, f"{folder}/readings", readings_schema, POSITION_MONTH_KEYS
        )
        self.months = UpsertTable(
            spark, f"{folder}/months", months_schema, POSITION_MONTH_KEYS
        )

    def apply(self, load_id: int, readings: DataFrame) -> None:
        """Ingest a load and upsert the position-months for which it has new readings.

        ``load_id`` is only a label. The store assigns its own batch IDs, so loads may arrive out of
        order or reuse an ID. An interrupted load is completed by the next load.
        """
        incoming = clean_readings(readings).withColumn("load_id", F.lit(load_id))
        unprocessed = self.readings.read(
            self.readings.batch_ids(self.months.last_batch_id())
        )
        affected_keys = LookupKeys(
            union_by_name([incoming, unprocessed]), POSITION_MONTH_KEYS
        )
        existing = store(self.readings.read(only=affected_keys))
        batch_id = self.readings.next_batch_id()
        new_readings = incoming.dropDuplicates(["reading_id"]).join(
            existing, "reading_id", "anti"
        )
        appended = self.readings.append(batch_id, new_readings)

        changes = appended.union(unprocessed).withColumn("is_new", F.lit(True))
        daily = (
            union_by_name([existing, changes])
            .groupBy(*POSITION_MONTH_KEYS, "obs_day")
            .agg(
                F.max("is_new").alias("is_new"),
                F.min("load_id").alias("first_load"),
                F.max("load_id").alias("last_load"),
                *(F.max_by(name, "reading_id").alias(name) for name in MEASURES),
            )
        )
        metadata_aggs = [
            F.count("*").alias("n_days"),
            F.max("is_new").alias("is_new"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
        monthly = roll_up(
            daily, POSITION_MONTH_KEYS, MEASURE_AGGREGATIONS, *metadata_aggs
        )
        self.months.upsert(batch_id, monthly.filter("is_new").drop("is_new"))

    def read(self, since_load: int) -> DataFrame:
        """Return all months, with ``load_state`` showing how each changed from ``since_load`` onward."""
        load_state = (
            F.when(F.col("last_load") < since_load, "kept")
            .when(F.col("first_load") >= since_load, "added")
            .otherwise("recomputed")
        )
        monthly = self.months.read()
        return monthly.select(
            *POSITION_MONTH_KEYS, "n_days", *MEASURES, load_state.alias("load_state")
        )
