"""Tests that streaming jobs match batch results despite restarts and micro-batch replays."""

from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import (
    make_arrow_table,
    make_reading,
    make_record,
    make_response,
    collect_sorted_rows,
)
from tests.comparing import DEFINITIONS, assert_same_table, run_sql_definition
from tests.plans import count_rows_read
from tests.stopping import crash_on_call
from trackside import queries
from trackside.operators.joins import Lookup
from trackside.operators.skew import salted_join
from trackside.plans.stations.matching import load_entries, load_label_rules
from trackside.schemas import SCHEMAS
from trackside.sinks.batches import UpsertTable
from trackside.sinks.slots import ROWS_PER_PAGE
from trackside.streaming.landing import FileLoader
from trackside.streaming.punctuality import (
    MonthlyTotalsAggregator,
    UnmatchedLabelMonitor,
)
from trackside.streaming.runner import (
    run_until_caught_up,
    build_foreach_batch_writer,
    replay_table,
    read_parquet_stream,
)
from trackside.streaming.watching import JOBS
from trackside.streaming.weather import (
    ArchiveMonthAggregator,
    MonthFinalizer,
    StormTracker,
)

RECORDS = "regularite_liaisons"
READINGS = "weather_daily"
DAY = date(2024, 1, 1)
LATE = {"received_at": datetime(2024, 6, 1)}


class StreamSourceFolder:
    """A streaming source folder in which each delivered file becomes one micro-batch."""

    def __init__(self, spark, root: Path, table_name: str):
        self._folder = root / f"arriving_{table_name}"
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._folder), SCHEMAS[table_name], files_per_batch=1
        )

    def deliver(self, arrow_table: pa.Table) -> None:
        pq.write_table(arrow_table, self._folder / f"{next(self._numbers)}.parquet")


def split_with_overlap(folder: str, table_name: str) -> list[pa.Table]:
    """Split a table into two parts that overlap by a few rows."""
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return [
        arrow_table.slice(0, arrow_table.num_rows // 2 + 3),
        arrow_table.slice(arrow_table.num_rows // 2),
    ]


def delete_last_commit(job_folder: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    for commits_folder in job_folder.glob("checkpoint/**/commits"):
        last_batch_id = max(int(file.name) for file in commits_folder.glob("[0-9]*"))
        for name in [f"{last_batch_id}", f".{last_batch_id}.crc"]:
            (commits_folder / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if f"stream_{name}" in DEFINITIONS]
)
def test_batch_replay_after_restart_is_idempotent(spark, awkward, tmp_path, name):
    job_class, streamed_tables, loaders = JOBS[name]
    sources = {
        table_name: StreamSourceFolder(spark, tmp_path, table_name)
        for table_name in streamed_tables
    }
    for part_index in range(2):
        for table_name, source in sources.items():
            source.deliver(split_with_overlap(awkward, table_name)[part_index])
        streams = [source.stream for source in sources.values()]
        job = job_class(
            str(tmp_path / "job"), *streams, *(load(spark, awkward) for load in loaders)
        )
        run_until_caught_up(job)
        delete_last_commit(tmp_path / "job")
    assert_same_table(
        job.read().toArrow(), run_sql_definition(f"stream_{name}", awkward)
    )


def test_job_recovers_from_crash_between_writes_in_one_batch(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, RECORDS)
    source.deliver(
        make_arrow_table(
            RECORDS, [make_record(2, late_arrivals=7), make_record(3, arrivee="C")]
        )
    )
    source.deliver(
        make_arrow_table(
            RECORDS, [make_record(1), make_record(4, arrivee="C", late_arrivals=None)]
        )
    )
    job = MonthlyTotalsAggregator(str(tmp_path / "job"), source.stream)
    with crash_on_call(UpsertTable, "upsert", 4), pytest.raises(
        StreamingQueryException
    ):
        run_until_caught_up(job)
    run_until_caught_up(job)
    assert collect_sorted_rows(job.read()) == [("A", date(2024, 1, 1), 2, 2, 200, 7)]


@pytest.mark.parametrize(
    "name", ["unmatched_labels", "geography_enrichment", "records_with_gales"]
)
def test_lookups_too_large_to_broadcast_are_not_replicated(
    spark, awkward, configure, name
):
    configure({"spark.trackside.broadcastBytes": "0"})
    with patch("trackside.operators.joins.salted_join") as mock_salted_join:
        result = getattr(queries, f"stream_{name}")(spark, awkward)
    assert not mock_salted_join.called
    assert_same_table(result.toArrow(), run_sql_definition(f"stream_{name}", awkward))


def test_stream_static_join_replicates_lookup_rows_only_for_hot_keys(
    spark, tmp_path, configure
):
    configure({"spark.trackside.broadcastBytes": "0"})
    history_df = spark.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    history_df.write.parquet(str(tmp_path / "rows"))
    stream = read_parquet_stream(spark, str(tmp_path / "rows"), history_df.schema, 100)
    with patch(
        "trackside.operators.joins.salted_join", wraps=salted_join
    ) as mock_salted_join:
        Lookup(spark.range(1000).toDF("key")).join_to(
            stream, ["key"], history=history_df
        )
    _, lookup_df, *_, is_hot = mock_salted_join.call_args.args
    assert collect_sorted_rows(lookup_df.filter(is_hot)) == [(0,)]


def make_position(index: int) -> tuple[float, float]:
    return 45.0, index / 1000


@pytest.mark.parametrize(
    ("name", "n_rows", "row"),
    [
        ("corrected_totals", 20_000, lambda n: make_record(n, depart=f"S{n}")),
        (
            "weather_responses",
            500,
            lambda n: make_response(n, DAY, [1.0] * 3, make_position(n)),
        ),
        (
            "weather_month_close",
            10_000,
            lambda n: make_reading(n, DAY, 1.0, make_position(n), **LATE),
        ),
        (
            "storm_episodes",
            20_000,
            lambda n: make_reading(n, DAY, 90.0, make_position(n)),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rows_read_by_small_batch_do_not_grow_with_store_size(
    spark, tmp_path, name, n_rows, row
):
    def measure_rows_read(n_stored: int) -> int:
        (root := tmp_path / str(n_stored)).mkdir()
        (table_name,) = JOBS[name].streamed
        source = StreamSourceFolder(spark, root, table_name)
        job = JOBS[name].job(str(root / "job"), source.stream)
        source.deliver(
            make_arrow_table(table_name, [row(index) for index in range(n_stored)])
        )
        run_until_caught_up(job)
        source.deliver(make_arrow_table(table_name, [row(7)]))
        return count_rows_read(spark, lambda: run_until_caught_up(job), root / "log")

    # Allow one extra page for each of up to two tables: the key may fall in a file's partial last page or a full one.
    rows_per_page = 16 if name == "weather_responses" else ROWS_PER_PAGE
    assert (
        0
        < measure_rows_read(5 * n_rows)
        <= measure_rows_read(n_rows) + 2 * rows_per_page
    )


def test_gale_join_matches_all_hot_key_records_with_many_salts(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("trackside.streaming.punctuality._MIN_SALTS", 1)
    monkeypatch.setattr("trackside.streaming.punctuality._RECORDS_PER_SALT", 1)
    result = queries.stream_records_with_gales(spark, awkward)
    assert_same_table(
        result.toArrow(), run_sql_definition("stream_records_with_gales", awkward)
    )


def test_malformed_responses_are_quarantined_with_reason(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, "weather_packed")
    field_overrides = [{}, {"rain_sum": [1.0]}, {"interval_s": 0}]
    responses = [
        make_response(n, DAY, [1.0 + n, 2.0], **overrides)
        for n, overrides in enumerate(field_overrides)
    ]
    source.deliver(make_arrow_table("weather_packed", responses))
    job = ArchiveMonthAggregator(str(tmp_path / "job"), source.stream)
    assert collect_sorted_rows(run_until_caught_up(job), "n_steps", "rain_sum") == [
        (2, 3.0)
    ]
    assert collect_sorted_rows(job.malformed.read(), "response_id", "reason") == [
        (1, "ragged"),
        (2, "bad_step"),
    ]


def test_replay_table_streams_all_rows_in_multiple_batches(spark, awkward, tmp_path):
    batch_sizes = []
    stream = replay_table(spark, awkward, READINGS)
    writer = build_foreach_batch_writer(
        stream, str(tmp_path), lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == pq.read_table(f"{awkward}/{READINGS}.parquet").num_rows
    )


def test_streaming_file_ingestion_matches_batch_load(spark, tables):
    files_df = spark.read.parquet(f"{tables}/landed_files.parquet")
    records_df = queries.ingest_punctuality_files(spark, tables).join(
        files_df, "file_id"
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT file_id)",
        "nvl(sum(trains_planned), 0)",
        "max(landed_at)",
    )
    labelled_df = records_df.dropna(subset="gare_depart")
    expected = labelled_df.groupBy("gare_depart").agg(*map(F.expr, agg_exprs))
    assert collect_sorted_rows(
        queries.stream_landed_files(spark, tables)
    ) == collect_sorted_rows(expected)


def test_redelivered_file_is_loaded_once(spark, awkward, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, "landed_files")
    for _ in range(2):
        source.deliver(pq.read_table(f"{awkward}/landed_files.parquet"))
        job = FileLoader(str(tmp_path / "job"), source.stream)
        run_until_caught_up(job)
        delete_last_commit(tmp_path / "job")
    expected = collect_sorted_rows(queries.ingest_punctuality_files(spark, awkward))
    assert collect_sorted_rows(job.records.read().drop("landed_at")) == expected
    reasons = collect_sorted_rows(job.rejected.read(), "reason")
    assert reasons == [("empty",), ("missing_columns",), ("overlong_record",)]


def test_unmatched_label_is_reported_only_in_its_first_batch(spark, awkward, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, RECORDS)
    static_inputs = load_label_rules(spark, awkward), load_entries(spark, awkward)
    job = UnmatchedLabelMonitor(str(tmp_path / "job"), source.stream, *static_inputs)
    for first_id, labels in [(0, ["X", "JUMELLE", "12"]), (10, ["X", "Y", "Y"])]:
        records = [
            make_record(first_id + i, depart=label) for i, label in enumerate(labels)
        ]
        source.deliver(make_arrow_table(RECORDS, records))
        run_until_caught_up(job)
    assert [
        collect_sorted_rows(job.raised.read([i]), "gare_depart") for i in (0, 1)
    ] == [[("X",)], [("Y",)]]


def test_month_is_finalized_at_start_of_day_11_of_next_month(spark, tmp_path):
    day = date(2024, 1, 31)
    source = StreamSourceFolder(spark, tmp_path, READINGS)
    on_time_reading = make_reading(
        1, day, 1.0, received_at=datetime(2024, 2, 10, 23, 59, 59)
    )
    late_reading = make_reading(2, day, 2.0, received_at=datetime(2024, 2, 11))
    source.deliver(
        make_arrow_table(READINGS, [late_reading, on_time_reading, late_reading])
    )
    job = MonthFinalizer(str(tmp_path / "job"), source.stream)
    run_until_caught_up(job)
    assert collect_sorted_rows(job.read(), "n_days", "n_late", "rain_sum") == [
        (1, 1, 1.0)
    ]
    assert collect_sorted_rows(job.late_readings(), "reading_id") == [(2,)]


def test_late_arriving_gale_merges_two_episodes(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, READINGS)
    job = StormTracker(str(tmp_path / "job"), source.stream)
    for days, expected_episodes in [
        ([1, 5], [(1, 71.0), (1, 75.0)]),
        ([3], [(3, 75.0)]),
    ]:
        gale_readings = [
            make_reading(day, date(2024, 1, day), 70.0 + day) for day in days
        ]
        source.deliver(make_arrow_table(READINGS, gale_readings))
        run_until_caught_up(job)
        assert (
            collect_sorted_rows(job.read(), "n_gale_days", "peak_gust")
            == expected_episodes
        )
