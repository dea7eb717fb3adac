"""Tests for incremental sync, which applies only the diff to previously exported tables."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.building import query_sqlite, collect_sorted_rows
from tests.stopping import crash_on_call
from trackside.cli import main
from trackside.errors import ExportError, SettingsError
from trackside.jobs.export import EXPORTED_TABLES, export
from trackside.jobs.sync import sync
from trackside.operators.columns import create_small_df
from trackside.operators.difference import TableDiff
from trackside.schemas import build_schema
from trackside.sinks.destinations import JdbcDatabase, ParquetFolder, SqliteDatabase


def compute_diff(spark, existing, target, schema, **options) -> TableDiff:
    indexed_rows = [(*row, row_id) for row_id, row in enumerate(existing)]
    existing = create_small_df(spark, indexed_rows, f"{schema}, place bigint")
    return TableDiff(
        existing, create_small_df(spark, target, schema), "place", F.lit(""), **options
    )


def write_processed_tables(folder, *info_geo_lines: str) -> str:
    folder.mkdir()
    for name in EXPORTED_TABLES.values():
        lines = info_geo_lines if name == "info_geo" else []
        (folder / f"{name}.csv").write_text(
            "\n".join(["gare_depart,code_commune", *lines])
        )
    return str(folder)


def test_diff_is_exact_when_duplicates_span_multiple_tasks(spark):
    timestamp = datetime(2024, 1, 1, 0, 0, 0, 1)
    later_timestamp = datetime(2024, 1, 1, 0, 0, 0, 2)
    existing = (
        [("a", timestamp)] * 40 + [(None, None)] * 3 + [("", None), ("b", timestamp)]
    )
    target = (
        [("a", timestamp)] * 7
        + [(None, None)] * 15
        + [("null", None), ("b", later_timestamp)]
    )
    diff = compute_diff(
        spark, existing, target, "row string, at timestamp_ntz", copies_per_task=5
    )
    assert diff.totals == {"n_kept": 10, "n_deleted": 35, "n_inserted": 14}
    deleted_ids = {row_id for (row_id,) in collect_sorted_rows(diff.surplus())}
    retained_rows = [
        row for row_id, row in enumerate(existing) if row_id not in deleted_ids
    ]
    assert len(retained_rows) == 10 and Counter(
        retained_rows + collect_sorted_rows(diff.shortfall())
    ) == Counter(target)


def test_diff_tolerates_rounding_error_only_in_rounded_columns(spark):
    infinity = float("inf")
    existing = [
        (1.0, 0.1 + 0.2),
        (2.0, None),
        (3.0, None),
        (4.0, 5.0),
        (0.1 + 0.2, 1.0),
    ]
    target = [(1.0, 0.3), (2.0, None), (3.0, 0.0), (4.0, 5.000001), (0.3, 1.0)]
    existing = [*existing, (-0.0, infinity)]
    target = [*target, (0.0, infinity)]
    diff = compute_diff(
        spark, existing, target, "latitude double, rain double", rounded=["rain"]
    )
    assert collect_sorted_rows(diff.surplus()) == [(2,), (3,), (4,)]
    assert collect_sorted_rows(diff.shortfall()) == sorted(target[2:5])


@pytest.mark.parametrize("kind", [ParquetFolder, SqliteDatabase])
def test_sync_converges_after_duplicate_export_and_crash(spark, tmp_path, kind):
    initial_folder = write_processed_tables(
        tmp_path / "earlier", "A,01033", "B,02000", ",03000"
    )
    updated_folder = write_processed_tables(
        tmp_path / "later", "A,01033", "C,04000", "C,04000", ",03000"
    )
    destination = kind(str(tmp_path / "out"))
    schema = build_schema("gare_depart", "code_commune")
    for _ in range(2):
        export(spark, initial_folder, destination, only=["info_geo"])
    with crash_on_call(kind, "append", 1), pytest.raises(ExportError, match="info_geo"):
        sync(spark, updated_folder, destination)
    report = collect_sorted_rows(
        sync(spark, updated_folder, destination).drop("table_name")
    )
    assert report == [("A", 1, 0, 0, 1), ("C", 0, 0, 2, 2), (None, 1, 0, 0, 1)]
    with crash_on_call(kind, "append", 1), crash_on_call(kind, "delete", 1):
        sync(spark, updated_folder, destination)
    synced_rows = collect_sorted_rows(destination.read(spark, "info_geo", schema))
    assert synced_rows == [
        ("A", "01033"),
        ("C", "04000"),
        ("C", "04000"),
        (None, "03000"),
    ]


def test_sync_removes_corrected_value_from_unreadable_figures_table(spark, tmp_path):
    processed_folder = write_processed_tables(tmp_path / "processed")
    db_path = tmp_path / "db"
    records_path = tmp_path / "processed" / "regularite_liaisons_clean.csv"
    cli_args = [
        processed_folder,
        "--to",
        "sqlite",
        "--at",
        str(db_path),
        "--published-headers",
    ]
    for command, raw_value in [("export", "n.c."), ("sync", "12")]:
        records_path.write_text(f"gare_depart,trains_planned\nA,{raw_value}\n")
        assert main([command, *cli_args], spark) == 0
    assert query_sqlite(db_path, "SELECT [Trains prévus] FROM regularite_liaisons") == [
        (12,)
    ]
    assert query_sqlite(db_path, "SELECT * FROM unreadable_figures") == []


def test_sync_rejects_destination_without_delete_support(spark):
    with pytest.raises(SettingsError):
        sync(spark, "unused", JdbcDatabase("jdbc:derby:memory:unused"))
