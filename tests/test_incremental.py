"""Tests for incremental stores, including replays and crash recovery."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.building import (
    DEFAULT_POSITION,
    read_rows,
    make_reading,
    make_record,
    make_response,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.comparing import assert_same_table, run_sql_definition
from tests.plans import physical_plan
from tests.stopping import SimulatedCrash, crash_on_call
from trackside.operators.columns import create_small_df
from trackside.plans.punctuality.history import CurrentRecordStore, revision_history
from trackside.plans.punctuality.records import DateSpan, load_records
from trackside.plans.weather.incremental import ArchiveMonthStore, FeedMonthStore
from trackside.sinks.batches import BatchTable, UpsertTable
from trackside.sinks.monthly import MonthlyTable

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
SPAN = DateSpan(JANUARY, date(2024, 12, 31))


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.glob("**/*.parquet")}


def test_merge_rewrites_only_changed_month_partitions(spark, tmp_path):
    def make_batch(*records):
        return table(spark, "regularite_liaisons", list(records))

    store = CurrentRecordStore(spark, str(tmp_path))
    first_batch = make_batch(
        make_record(1),
        make_record(2, "2024-02"),
        make_record(3, "soon"),
        make_record(4, service=None),
    )
    assert store.merge(1, first_batch) == [JANUARY, FEBRUARY]
    january_mtimes = get_parquet_mtimes(tmp_path / "current" / "month_start=2024-01-01")

    stale_record = make_record(9, published_at=datetime(2020, 1, 1))
    second_batch = make_batch(
        make_record(5, "2024-02-10", late_arrivals=None),
        make_record(6, "2024-03"),
        stale_record,
    )
    assert store.merge(2, second_batch) == [FEBRUARY, MARCH]
    assert store.merge(1, first_batch) == []
    current_rows = collect_sorted_rows(
        store.current.read(), "record_id", "late_arrivals"
    )
    assert current_rows == [(1, 10), (5, None), (6, 10)]
    assert (
        january_mtimes
        and get_parquet_mtimes(tmp_path / "current" / "month_start=2024-01-01")
        == january_mtimes
    )
    rejected_rows = collect_sorted_rows(store.rejected.read(), "record_id", "reason")
    assert rejected_rows == [(3, "bad_month"), (4, "no_service")]


def test_merge_recovers_from_interrupted_overwrite_without_data_loss(spark, tmp_path):
    store = CurrentRecordStore(spark, str(tmp_path))
    store.merge(1, table(spark, "regularite_liaisons", [make_record(1)]))
    second_batch = table(spark, "regularite_liaisons", [make_record(2, depart="C")])
    with crash_on_call(MonthlyTable, "replace_months", 1), pytest.raises(
        SimulatedCrash
    ):
        store.merge(2, second_batch)
    shutil.rmtree(tmp_path / "current" / "month_start=2024-01-01")
    CurrentRecordStore(spark, str(tmp_path)).merge(2, second_batch)
    assert collect_sorted_rows(store.current.read(), "record_id") == [(1,), (2,)]


def test_revision_history_is_unchanged_when_skewed_key_is_split(
    spark, awkward, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_records = [
        make_record(1_000 + i, late_arrivals=i % 7 or None) for i in range(600)
    ]
    records = [
        *read_rows(awkward, "regularite_liaisons"),
        *skewed_records,
        *skewed_records[:50],
    ]
    data_dir = write_tables(tmp_path, regularite_liaisons=records)
    history_df = revision_history(load_records(spark, data_dir), min_hot_rows=100)
    assert "_range" in physical_plan(history_df)
    assert_same_table(
        history_df.toArrow(),
        run_sql_definition("punctuality_revision_history", data_dir),
    )


@pytest.fixture
def archive(spark):
    """Return four stations and their weather responses, covering January 1 to February 10."""
    positions = {label: (45.0 + i, 1.0) for i, label in enumerate("ABCD")}
    stations = [(label, *coords) for label, coords in positions.items()]
    responses = [
        make_response(i, JANUARY, [1.0] * 41, coords)
        for i, coords in enumerate(positions.values())
    ]
    return (
        create_small_df(
            spark, stations, "gare_depart string, latitude double, longitude double"
        ),
        table(spark, "weather_packed", responses),
    )


def test_interrupted_run_resumes_after_last_committed_batch(spark, tmp_path, archive):
    with crash_on_call(BatchTable, "append", 2), pytest.raises(SimulatedCrash):
        ArchiveMonthStore(spark, str(tmp_path)).run(1, *archive, SPAN)
    initial_mtimes = get_parquet_mtimes(tmp_path)

    result = ArchiveMonthStore(spark, str(tmp_path)).run(2, *archive, SPAN)
    assert set(
        collect_sorted_rows(result, "month_start", "n_days", "rain_sum", "stored_by")
    ) == {
        (JANUARY, 31, 31.0, 1),
        (JANUARY, 31, 31.0, 2),
        (FEBRUARY, 10, 10.0, None),
    }
    assert result.count() == 8
    assert initial_mtimes.items() < get_parquet_mtimes(tmp_path).items()


def test_stored_months_are_reused_only_when_span_covers_full_month(
    spark, tmp_path, archive
):
    stations_df, responses_df = archive
    store = ArchiveMonthStore(spark, str(tmp_path))
    store.run(1, stations_df, responses_df, SPAN)
    initial_mtimes = get_parquet_mtimes(tmp_path)
    station_a_df = stations_df.filter("gare_depart = 'A'")

    revised_df = table(spark, "weather_packed", [make_response(9, JANUARY, [2.0] * 41)])
    assert collect_sorted_rows(
        store.run(2, station_a_df, revised_df, SPAN), "rain_sum"
    ) == [(20.0,), (31.0,)]
    partial_month_df = store.run(
        3, station_a_df, responses_df, DateSpan(date(2024, 1, 30), date(2024, 1, 31))
    )
    assert collect_sorted_rows(partial_month_df, "n_days", "stored_by") == [(2, None)]
    assert get_parquet_mtimes(tmp_path) == initial_mtimes


def test_stored_months_are_retained_after_source_responses_are_removed(
    spark, tmp_path, archive
):
    stations_df, responses_df = archive
    store = ArchiveMonthStore(spark, str(tmp_path))
    store.run(1, stations_df, responses_df.filter("response_id = 0"), SPAN)
    partial_archive_result = store.run(
        2, stations_df, responses_df.filter("response_id = 1"), SPAN
    )
    assert collect_sorted_rows(partial_archive_result, "gare_depart", "stored_by") == [
        ("A", 1),
        ("B", 2),
        ("B", None),
    ]
    empty_archive_result = store.run(3, stations_df, responses_df.limit(0), SPAN)
    assert collect_sorted_rows(empty_archive_result, "gare_depart", "rain_sum") == [
        ("A", 31.0),
        ("B", 31.0),
    ]


def test_corrupt_batch_raises_even_with_ignore_corrupt_files(
    spark, tmp_path, archive, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    batch_dir = tmp_path / "batch-000000"
    batch_dir.mkdir()
    (batch_dir / "_SUCCESS").touch()
    (batch_dir / "part-0.parquet").write_text("damage made up for this test")
    with pytest.raises(Exception, match="part-0.parquet"):
        ArchiveMonthStore(spark, str(tmp_path)).run(1, *archive, SPAN)


def test_load_rewrites_only_affected_months(spark, tmp_path):
    other_position = (46.0, 2.0)
    first_load = [
        make_reading(5, JANUARY, 5.0),
        make_reading(6, FEBRUARY, 6.0),
        make_reading(7, JANUARY, 7.0, other_position),
    ]
    second_load = [
        make_reading(1, JANUARY, 1.0),
        make_reading(8, date(2024, 1, 2), 8.0),
        make_reading(9, MARCH, 9.0),
    ]
    store = FeedMonthStore(spark, str(tmp_path))
    for load_id, readings in [(1, first_load), (2, second_load), (3, second_load)]:
        store.apply(load_id, table(spark, "weather_daily", readings))

    columns = ["latitude", "longitude", "month_start", "rain_sum", "load_state"]
    assert collect_sorted_rows(store.read(since_load=2), *columns) == [
        (*DEFAULT_POSITION, JANUARY, 13.0, "recomputed"),
        (*DEFAULT_POSITION, FEBRUARY, 6.0, "kept"),
        (*DEFAULT_POSITION, MARCH, 9.0, "added"),
        (*other_position, JANUARY, 7.0, "kept"),
    ]
    batch_dirs = sorted((tmp_path / "months" / "changes").iterdir())
    assert [spark.read.parquet(str(batch_dir)).count() for batch_dir in batch_dirs] == [
        3,
        2,
        0,
    ]


def test_loads_are_applied_despite_out_of_order_ids_reused_ids_and_crashes(
    spark, tmp_path
):
    def make_load(day: int, month: int = 1):
        return table(
            spark,
            "weather_daily",
            [make_reading(day, date(2024, month, day), float(day))],
        )

    store = FeedMonthStore(spark, str(tmp_path))
    store.apply(2, make_load(1))
    store.apply(1, make_load(2))
    with crash_on_call(UpsertTable, "upsert", 1), pytest.raises(SimulatedCrash):
        store.apply(7, make_load(8, month=2))
    store.apply(1, make_load(4))
    assert collect_sorted_rows(store.read(1), "month_start", "rain_sum") == [
        (JANUARY, 7.0),
        (FEBRUARY, 8.0),
    ]
