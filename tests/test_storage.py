"""Tests for table reads and writes, and for sinks that must recover from a crash."""

import math
import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import (
    in_order,
    read_rows,
    make_reading,
    make_record,
    collect_sorted_rows,
    write_tables,
)
from trackside import queries
from trackside.errors import BadDataError, MissingInputError
from trackside.functions.missing import MISSING_TOKENS
from trackside.operators.columns import create_small_df
from trackside.plans.weather.monthly import WEATHER_MONTHLY_SCHEMA, combine_batch_files
from trackside.queries import punctuality_csv_round_trip
from trackside.sinks.batches import BatchTable, UpsertTable
from trackside.sinks.csv_tables import write_csv
from trackside.sinks.monthly import MonthlyTable
from trackside.sources.csv_tables import (
    MULTI_LINE_SETTING,
    read_csv_table,
    read_csv_text,
)
from trackside.sources.scratch import (
    RollingScratchStore,
    create_scratch_folder,
    scratch_scope,
)
from trackside.sources.tables import read_table

KEY_VALUE_SCHEMA = "key string, value bigint"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def pairs(spark) -> StructType:
    return StructType.fromDDL(KEY_VALUE_SCHEMA)


def test_csv_round_trip_only_changes_missing_values(spark, tables):
    def normalize_missing(value):
        is_nan = isinstance(value, float) and math.isnan(value)
        return None if is_nan or value in MISSING_TOKENS else value

    expected = [
        map(normalize_missing, row.values())
        for row in read_rows(tables, "regularite_liaisons")
    ]
    result = punctuality_csv_round_trip(spark, tables).toArrow().to_pylist()
    assert in_order(row.values() for row in result) == in_order(expected)


@pytest.mark.parametrize("names", ["a", "abc"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, names):
    rng = random.Random(1)
    characters = 'a,"\r\n \\#\t\0é'
    rows = [
        tuple(
            "".join(rng.choices(characters, k=rng.randint(0, 4))) or None for _ in names
        )
        for _ in range(2_000)
    ]
    schema = ", ".join(f"{name} string" for name in names)
    write_csv(create_small_df(spark, rows, schema), str(tmp_path / "table"))
    assert collect_sorted_rows(
        read_csv_text(spark, str(tmp_path / "table"))
    ) == in_order(rows)


def test_csv_columns_are_resolved_by_name(spark, tmp_path, pairs):
    path = tmp_path / "export.csv"
    path.write_bytes(
        'value;é;key\r\n7;x;007\r\nNA;y;"a;\n""b"""\r\n'.encode("utf-8-sig")
    )
    assert collect_sorted_rows(read_csv_table(spark, str(path), pairs, ";")) == [
        ("007", 7),
        ('a;\n"b"', None),
    ]


def test_read_csv_table_raises_on_missing_file_or_schema_mismatch(
    spark, tmp_path, pairs
):
    path = tmp_path / "table.csv"
    with pytest.raises(MissingInputError, match="table.csv"):
        read_csv_table(spark, str(path), pairs)
    path.write_text("other\n1\n")
    with pytest.raises(MissingInputError, match="lacks key, value"):
        read_csv_table(spark, str(path), pairs)
    path.write_text("key,value\na,many\n")
    with pytest.raises(PySparkException, match="Unreadable CSV .* many"):
        read_csv_table(spark, str(path), pairs).collect()


def make_batch_csv(rows: list[tuple], step: int = 1) -> str:
    lines = [
        WEATHER_MONTHLY_SCHEMA.names,
        *([label, month, *[value] * 9] for label, month, value in rows),
    ]
    return "".join(",".join(line[::step]) + "\n" for line in lines)


def test_batch_files_are_combined_in_order(spark, tmp_path):
    rows = [
        ("a", "2024-01-01", ""),
        ("NA", "2024-02-01", "1.5"),
        ("NA", "2024-02-01", "2.5"),
    ]
    (tmp_path / "batch_1.csv").write_text(make_batch_csv(rows[:2]))
    (tmp_path / "batch_2.csv").write_text(make_batch_csv(rows, step=-1))
    (tmp_path / "notes.csv").write_text(make_batch_csv([("STRAY", "2024-01-01", "0")]))
    combined_df = combine_batch_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(combined_df, "sort_rank", "gare_depart", "rain_sum") == [
        (1, "NA", 1.5),
        (1, "NA", 2.5),
        (2, "a", None),
    ]
    files = sorted((tmp_path / "out").glob("*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert [line.split(",")[0] for line in lines] == ["NA", "NA", "a"]


def test_combine_batch_files_returns_empty_table_when_no_files_exist(spark, tmp_path):
    combined_df = combine_batch_files(
        spark, str(tmp_path / "absent"), str(tmp_path / "out")
    )
    assert (combined_df.columns, combined_df.count()) == (
        [*WEATHER_MONTHLY_SCHEMA.names, "sort_rank"],
        0,
    )


# Synthetic files, deliberately malformed for this test.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "gare_depart\n",
        make_batch_csv([]) + "A,2024-01-01\n",
        make_batch_csv([("A", "soon", "1")]),
    ],
    ids=["no header", "absent columns", "short record", "bad date"],
)
def test_combine_batch_files_raises_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "batch_1.csv").write_text(make_batch_csv([("A", "2024-01-01", "1")]))
    (tmp_path / "batch_2.csv").write_text(text)
    with pytest.raises(Exception, match="Unreadable CSV in .*batch_2.csv"):
        combine_batch_files(spark, str(tmp_path), str(tmp_path / "out"))


def test_batch_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path, pairs):
    batch_table = BatchTable(spark, str(tmp_path), pairs)
    assert batch_table.read().count() == 0
    for batch_id, key in [(0, "kept"), (0, "replayed"), (1, "torn")]:
        batch_table.append(batch_id, create_small_df(spark, [(key, batch_id)], pairs))
    (tmp_path / "batch-000001" / "_SUCCESS").unlink()
    assert collect_sorted_rows(batch_table.read()) == [("kept", 0)]
    batch_table.append(
        batch_table.next_batch_id(), create_small_df(spark, [("redone", 1)], pairs)
    )
    assert collect_sorted_rows(batch_table.read()) == [("kept", 0), ("redone", 1)]


def test_upsert_table_skips_batches_older_than_latest_snapshot(spark, tmp_path, pairs):
    upsert_table = UpsertTable(spark, str(tmp_path), pairs, ["key"], snapshot_every=3)
    for batch_id, keys in [(0, "ab"), (1, "bc"), (2, "cd"), (2, "cd"), (3, "de")]:
        rows = [(key, batch_id) for key in keys]
        assert (
            collect_sorted_rows(
                upsert_table.upsert(batch_id, create_small_df(spark, rows, pairs))
            )
            == rows
        )
    assert collect_sorted_rows(upsert_table.read()) == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
        ("d", 3),
        ("e", 3),
    ]
    folders = {Path(file).parent.name for file in upsert_table.read().inputFiles()}
    assert folders == {"batch-000002", "batch-000003"}


def test_upsert_table_compacts_with_id_gaps_and_rejects_out_of_order_batches(
    spark, tmp_path, pairs
):
    upsert_table = UpsertTable(spark, str(tmp_path), pairs, ["key"], snapshot_every=3)
    for batch_id in (10, 21, 30):
        upsert_table.upsert(batch_id, create_small_df(spark, [("a", batch_id)], pairs))
    assert {Path(file).parent.name for file in upsert_table.read().inputFiles()} == {
        "batch-000030"
    }
    with pytest.raises(BadDataError, match="25 cannot follow batch 30"):
        upsert_table.upsert(25, create_small_df(spark, [("a", 25)], pairs))


@pytest.mark.parametrize("name", ["station_month_mart", "weather_archive_merge"])
def test_rerun_overwrites_previous_output(spark, tmp_path, name):
    for month in (JANUARY, FEBRUARY):
        rows_by_table = {"weather_daily": [make_reading(1, month, 1.0)]}
        rows_by_table["regularite_liaisons"] = [make_record(1, str(month))]
        result = getattr(queries, name)(
            spark, write_tables(tmp_path, **rows_by_table), str(tmp_path / "out")
        )
        assert [month in tuple(row) for row in result.collect()] == [True]


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(
    spark, tmp_path, configure
):
    configure(
        {MULTI_LINE_SETTING: "false", "spark.sql.files.maxPartitionBytes": "2000"}
    )
    codes = [f"{number:05d}" for number in range(1000)]
    (tmp_path / "communes.csv").write_text("\n".join(["COM", *codes]))
    communes_df = read_table(spark, str(tmp_path), "communes")
    assert communes_df.select(F.spark_partition_id()).distinct().count() > 2
    assert [row.com for row in communes_df.orderBy("src_pos").collect()] == codes


def test_rolling_scratch_store_keeps_only_latest_step(spark):
    scratch_store, folders = RollingScratchStore(), []
    for _ in range(3):
        with scratch_store.step():
            assert all(folder.is_dir() for folder in folders[-1:])
            folders.append(Path(urlparse(create_scratch_folder(spark, "step")).path))
    assert [folder.exists() for folder in folders] == [False, False, True]


def test_replace_months_preserves_other_months(spark, tmp_path):
    df = create_small_df(
        spark, [(JANUARY, 1), (FEBRUARY, 2)], "month_start date, value int"
    )
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"), df.schema)
    monthly_table.replace_months(df)
    monthly_table.replace_months(df.filter("value = 2").withColumn("value", F.lit(3)))
    assert collect_sorted_rows(monthly_table.read()) == [(JANUARY, 1), (FEBRUARY, 3)]
    assert collect_sorted_rows(monthly_table.read([FEBRUARY])) == [(FEBRUARY, 3)]


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_folders(spark):
    outer_folder = Path(urlparse(create_scratch_folder(spark, "outer")).path)
    with scratch_scope():
        inner_folder = Path(urlparse(create_scratch_folder(spark, "inner")).path)
        assert inner_folder.is_dir()
    assert outer_folder.is_dir() and not inner_folder.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_folder.parent == Path(urlparse(checkpoint_dir).path)
