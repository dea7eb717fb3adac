"""Build streaming jobs that watch source tables for new Parquet files."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trackside.plans.punctuality.records import load_records
from trackside.plans.stations.geography import load_label_areas
from trackside.plans.stations.matching import (
    load_entries,
    load_label_rules,
    stations_clean,
)
from trackside.schemas import SCHEMAS
from trackside.sources.deliveries import PUNCTUALITY_TABLE
from trackside.streaming.landing import FileLoader
from trackside.streaming.punctuality import (
    MonthlyTotalsAggregator,
    GaleJoiner,
    GeographyEnricher,
    UnmatchedLabelMonitor,
)
from trackside.streaming.runner import StreamingJob, read_parquet_stream
from trackside.streaming.weather import (
    ArchiveMonthAggregator,
    MonthFinalizer,
    StormTracker,
)


class JobSpec(NamedTuple):
    """A job's factory, streaming source tables, and static lookup loaders."""

    job: Callable[..., StreamingJob]
    streamed: list[str]
    fixed: tuple[Callable[[SparkSession, str], DataFrame], ...] = ()


JOBS = {
    "landed_files": JobSpec(FileLoader, ["landed_files"]),
    "geography_enrichment": JobSpec(
        GeographyEnricher, [PUNCTUALITY_TABLE], (load_label_areas,)
    ),
    "corrected_totals": JobSpec(MonthlyTotalsAggregator, [PUNCTUALITY_TABLE]),
    "unmatched_labels": JobSpec(
        UnmatchedLabelMonitor, [PUNCTUALITY_TABLE], (load_label_rules, load_entries)
    ),
    "records_with_gales": JobSpec(
        GaleJoiner, [PUNCTUALITY_TABLE, "weather_daily"], (stations_clean, load_records)
    ),
    "weather_responses": JobSpec(ArchiveMonthAggregator, ["weather_packed"]),
    "weather_month_close": JobSpec(MonthFinalizer, ["weather_daily"]),
    "storm_episodes": JobSpec(StormTracker, ["weather_daily"]),
}


def build_streaming_job(
    spark: SparkSession,
    job_name: str,
    source_folder: str,
    job_folder: str,
    files_per_batch: int = 1_000,
) -> StreamingJob:
    """Build the named job, with its output and checkpoints in ``job_folder``.

    Static lookups are built once and are not refreshed until the job restarts.
    """
    job_factory, source_tables, lookup_loaders = JOBS[job_name]
    streams = [
        read_parquet_stream(
            spark, f"{source_folder}/{table}.parquet", SCHEMAS[table], files_per_batch
        )
        for table in source_tables
    ]
    return job_factory(
        job_folder,
        *streams,
        *(loader(spark, source_folder) for loader in lookup_loaders),
    )
