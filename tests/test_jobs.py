"""Tests for the four pipeline stages, individually and end to end."""

import csv
import json
import math
import os
from collections import Counter
from pathlib import Path

import pytest

from tests.brute_force import read_landed_records, deliveries
from tests.building import (
    query_sqlite,
    in_order,
    make_landed_file,
    read_rows,
    make_record,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import run_sql_definition
from tests.stopping import crash_on_call
from trackside import queries
from trackside.cli import main
from trackside.errors import BadDataError, ExportError, MissingInputError
from trackside.jobs.export import (
    EXPORTED_TABLES,
    SHORT_NAMES,
    UNPARSEABLE_METRICS,
    export,
)
from trackside.jobs.extract import extract
from trackside.jobs.run import PipelineRun
from trackside.jobs.transform import LOOKUP_TABLES, transform
from trackside.jobs.weather import weather
from trackside.sinks.destinations import JdbcDatabase, ParquetFolder, SqliteDatabase
from trackside.sources.deliveries import DATASETS, LOOKUPS, PUNCTUALITY_TABLE


def read_csv(folder: Path) -> list[dict]:
    rows = []
    for file in sorted(folder.glob("*.csv")):
        with file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def nan_to_none(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def census(
    tables: dict[str, list[dict]], column_aliases: dict[str, str]
) -> list[tuple]:
    return in_order(
        (
            table,
            column_aliases.get(column, column),
            len(rows),
            sum(nan_to_none(row[column]) is None for row in rows),
        )
        for table, rows in tables.items()
        for column in rows[0]
    )


def test_extract_reports_column_stats_and_is_idempotent(spark, tables, tmp_path):
    expected = []
    for dataset in DATASETS:
        files = [file for file in deliveries(tables, dataset) if file.verdict == "ok"]
        records = [record for file in files for _, record in file.accepted()]
        for header in {header for file in files for header in file.header}:
            values = [record[header] for record in records if header in record]
            row_count = len(records)
            expected.append(
                (
                    dataset,
                    header,
                    row_count,
                    row_count - len(values),
                    sum(map(len, values)),
                )
            )
    for _ in range(2):
        report = queries.extract_raw_tables(spark, tables, str(tmp_path))
        assert collect_sorted_rows(report) == in_order(expected)
    codes_in_file_order = [
        row["com"] or "" for row in read_landed_records(tables, "communes")
    ]
    assert [
        row["COM"] for row in read_csv(tmp_path / "communes.csv")
    ] == codes_in_file_order
    assert {"empty", "overlong_record"} < {
        row["reason"] for row in read_rows(tmp_path, "rejected")
    }


def test_extract_error_lists_all_missing_datasets(spark, tmp_path):
    folder = write_tables(
        tmp_path, landed_files=[make_landed_file(1, "communes", "COM,DEP,REG\n")]
    )
    with pytest.raises(
        MissingInputError, match="regularite_liaisons, gares, departements"
    ):
        extract(spark, folder, str(tmp_path / "raw"))


def test_strict_extract_writes_nothing_on_invalid_files(
    spark, awkward, tmp_path, caplog
):
    assert main(["extract", awkward, str(tmp_path / "raw"), "--strict"], spark) == 1
    assert "6 faulty files" in caplog.text and not (tmp_path / "raw").exists()


def test_transform_writes_and_reports_four_tables(spark, tables, tmp_path):
    derived_tables = ["station_reference", "stations_clean", "info_geo"]
    expected = {
        name: run_sql_definition(name, tables).to_pylist() for name in derived_tables
    }
    expected["regularite_liaisons_clean"] = read_rows(tables, PUNCTUALITY_TABLE)
    report = queries.transform_processed_tables(spark, tables, str(tmp_path))
    assert collect_sorted_rows(report) == census(expected, {})
    for name, rows in expected.items():
        assert len(read_csv(tmp_path / f"{name}.csv")) == len(rows)
    code_counts = Counter(
        row["code_commune"] for row in read_csv(tmp_path / "info_geo.csv")
    )
    assert code_counts == Counter(row["code_commune"] for row in expected["info_geo"])


def test_transform_validates_inputs_before_writing(spark, tmp_path):
    raw_dir = write_tables(tmp_path, station_aliases=[("TWICE", "a"), ("TWICE", "b")])
    with pytest.raises(BadDataError, match="TWICE"):
        transform(spark, raw_dir, str(tmp_path / "processed"))
    for name in ["gares", "foreign_labels"]:
        (tmp_path / f"{name}.parquet").unlink()
    with pytest.raises(MissingInputError, match="gares .* foreign_labels"):
        transform(spark, raw_dir, str(tmp_path / "processed"))
    assert not (tmp_path / "processed").exists()


def test_weather_sorts_output_and_quarantines_malformed_responses(
    spark, awkward, tmp_path
):
    result = queries.weather_monthly(spark, awkward, str(tmp_path))
    rows = read_csv(tmp_path / "weather_monthly.csv")
    written_keys = [(row["gare_depart"], row["month_start"]) for row in rows]
    assert written_keys == sorted(written_keys) and len(written_keys) == result.count()
    quarantined = [
        (r["response_id"], r["reason"])
        for r in read_rows(tmp_path, "malformed_responses")
    ]
    assert sorted(quarantined) == [(4, "ragged"), (15, "bad_step"), (16, "ragged")]


def test_weather_reports_missing_columns_and_skips_empty_output(spark, tmp_path):
    folder = write_tables(tmp_path)
    records_path = tmp_path / "regularite_liaisons_clean.csv"
    stations_path = tmp_path / "stations_clean.csv"
    records_path.write_text("service\nNuit\n")
    stations_path.write_text("gare_depart\nA\n")
    with pytest.raises(
        MissingInputError, match="lacks periode; .* lacks latitude, longitude"
    ):
        weather(spark, folder, folder)
    records_path.write_text("periode\n2024-01\n")
    stations_path.write_text("gare_depart,latitude,longitude\nA,45,1\n")
    assert weather(spark, folder, folder).count() == 0
    assert not (tmp_path / "weather_monthly.csv").exists()


def test_export_database(spark, tables, tmp_path):
    records = read_rows(tables, PUNCTUALITY_TABLE)
    expected = {
        name: run_sql_definition(name, tables).to_pylist()
        for name in list(EXPORTED_TABLES)[1:]
    }
    report = queries.export_database(spark, tables, str(tmp_path))
    assert collect_sorted_rows(report) == census(
        expected | {PUNCTUALITY_TABLE: records}, SHORT_NAMES
    )
    remarks = query_sqlite(
        tmp_path / "trackside.sqlite", "SELECT remarks FROM regularite_liaisons"
    )
    assert Counter(remarks) == Counter((row["remarks"],) for row in records)


def test_export_database_over_jdbc(spark, awkward):
    expected = {
        name: run_sql_definition(name, awkward).to_pylist()
        for name in list(EXPORTED_TABLES)[1:]
    }
    expected[PUNCTUALITY_TABLE] = read_rows(awkward, PUNCTUALITY_TABLE)
    embedded_db = JdbcDatabase("jdbc:derby:memory:final_tables;create=true")
    report = queries.export_database(spark, awkward, database=embedded_db)
    assert collect_sorted_rows(report) == census(expected, SHORT_NAMES)


def test_blank_and_null_like_strings_are_preserved_between_stages(spark, tmp_path):
    remarks = ["", " ", "NA", "null", None]
    records = [
        make_record(record_id, remarks=text) for record_id, text in enumerate(remarks)
    ]
    raw_dir = write_tables(tmp_path, regularite_liaisons=records)
    processed_dir = tmp_path / "processed"
    transform(spark, raw_dir, str(processed_dir))
    (processed_dir / "weather_monthly.csv").write_text("gare_depart\n")
    export(spark, str(processed_dir), SqliteDatabase(str(tmp_path / "db")))
    exported_rows = query_sqlite(
        tmp_path / "db", "SELECT remarks FROM regularite_liaisons ORDER BY record_id"
    )
    assert exported_rows == list(zip(remarks))


def test_export_json_batches(spark, tables, tmp_path):
    result = queries.export_json_batches(spark, tables, str(tmp_path))
    records = read_rows(tables, PUNCTUALITY_TABLE)
    columns = [
        "record_id",
        "periode",
        "gare_depart",
        "trains_planned",
        "remarks",
        *SHORT_NAMES,
    ]
    expected = [
        (*(nan_to_none(row[name]) for name in columns), len(row)) for row in records
    ]
    assert collect_sorted_rows(result.drop("batch_id", "batch_rows")) == in_order(
        expected
    )
    files = (tmp_path / PUNCTUALITY_TABLE).glob("*.json")
    batch_sizes = {file.stem: len(json.loads(file.read_bytes())) for file in files}
    assert dict(collect_sorted_rows(result, "batch_id", "batch_rows")) == batch_sizes
    assert min(batch_sizes.values()) >= 1 and max(batch_sizes.values()) == 500


@pytest.fixture
def ready_to_export(tmp_path) -> Path:
    """Create a run directory with the first three stages complete and one row per output table."""
    for folder in ["processed", "progress"]:
        (tmp_path / folder).mkdir()
    for name in EXPORTED_TABLES.values():
        (tmp_path / "processed" / f"{name}.csv").write_text("code_commune\n01033\n")
    for stage in ["extract", "transform", "weather"]:
        (tmp_path / "progress" / stage).write_text("finished")
    return tmp_path


def test_export_appends_in_order_and_stops_on_failure(spark, ready_to_export):
    processed_dir = str(ready_to_export / "processed")
    db_path = ready_to_export / "out.sqlite"
    database = SqliteDatabase(str(db_path))
    assert export(spark, processed_dir, database) == dict.fromkeys(EXPORTED_TABLES, 1)
    with crash_on_call(SqliteDatabase, "append", 3), pytest.raises(
        ExportError, match="info_geo"
    ):
        export(spark, processed_dir, database)
    assert [
        len(query_sqlite(db_path, f"SELECT * FROM {name}")) for name in EXPORTED_TABLES
    ] == [2, 2, 1, 1]
    assert query_sqlite(db_path, "SELECT * FROM info_geo") == [("01033",)]


@pytest.fixture
def with_odd_figures(ready_to_export) -> Path:
    csv_text = (
        'periode,trains_planned,pct_station\n2024-01,1 204,"12,5"\n2024-02,3.0,NA\n'
    )
    (ready_to_export / "processed" / "regularite_liaisons_clean.csv").write_text(
        csv_text
    )
    return ready_to_export


def test_unparseable_metrics_are_quarantined_and_counted(spark, with_odd_figures):
    db_path = with_odd_figures / "db"
    row_counts = export(
        spark, str(with_odd_figures / "processed"), SqliteDatabase(str(db_path))
    )
    assert row_counts[UNPARSEABLE_METRICS] == 2
    assert query_sqlite(db_path, "SELECT trains_planned FROM regularite_liaisons") == [
        (None,),
        (3,),
    ]
    quarantined = query_sqlite(
        db_path, f"SELECT column_name, delivered, record FROM {UNPARSEABLE_METRICS}"
    )
    assert [row[:2] for row in quarantined] == [
        ("trains_planned", "1 204"),
        ("pct_station", "12,5"),
    ]
    assert json.loads(quarantined[0][2])["periode"] == "2024-01"


def test_export_can_preserve_raw_values_and_source_headers(spark, with_odd_figures):
    db_path = with_odd_figures / "db"
    flags = ["--as-delivered", "--published-headers"]
    command = [
        "export",
        str(with_odd_figures / "processed"),
        "--to",
        "sqlite",
        "--at",
        str(db_path),
    ]
    assert main([*command, *flags], spark) == 0
    columns = "Date, [Trains prévus], prct_retard_cause_gare_materiel"
    exported_rows = query_sqlite(db_path, f"SELECT {columns} FROM regularite_liaisons")
    assert exported_rows == [("2024-01", "1 204", "12,5"), ("2024-02", "3.0", None)]
    assert query_sqlite(db_path, "SELECT [Code commune] FROM info_geo") == [("01033",)]


def test_export_writes_nothing_if_a_table_is_missing(spark, ready_to_export):
    (ready_to_export / "processed" / "stations_clean.csv").unlink()
    db_path = ready_to_export / "out.sqlite"
    with pytest.raises(MissingInputError, match="stations_clean"):
        export(spark, str(ready_to_export / "processed"), SqliteDatabase(str(db_path)))
    assert not db_path.exists()


def test_resumed_run_exports_each_table_exactly_once(spark, ready_to_export):
    destination = ParquetFolder(str(ready_to_export / "exported"))
    run = PipelineRun(spark, "unused", str(ready_to_export), destination)
    with crash_on_call(ParquetFolder, "append", 2, after=True), pytest.raises(
        ExportError
    ):
        run.proceed()
    assert (run.proceed(), run.proceed()) == (["export"], [])
    for name in EXPORTED_TABLES:
        assert spark.read.parquet(f"{destination.path}/{name}").count() == 1


def test_resumed_run_does_not_retry_interrupted_database_export(spark, ready_to_export):
    run = PipelineRun(
        spark,
        "unused",
        str(ready_to_export),
        SqliteDatabase(str(ready_to_export / "db")),
    )
    with crash_on_call(SqliteDatabase, "append", 2, after=True), pytest.raises(
        ExportError
    ):
        run.proceed()
    with pytest.raises(ExportError, match="weather_monthly was cut short"):
        run.proceed()


def test_full_run_matches_sql_definitions_on_landed_records(spark, tables, tmp_path):
    records = [
        make_record(record_id, row["periode"], row["gare_depart"])
        for record_id, row in enumerate(read_landed_records(tables, PUNCTUALITY_TABLE))
    ]
    lookups = {
        name: [
            row | {"src_pos": src_pos}
            for src_pos, row in enumerate(read_landed_records(tables, name))
        ]
        for name in LOOKUPS
    }
    static_tables = {
        name: read_rows(tables, name) for name in [*LOOKUP_TABLES, "weather_packed"]
    }
    folder = write_tables(
        tmp_path / "expected", regularite_liaisons=records, **lookups, **static_tables
    )
    table_names = ["stations_clean", "info_geo", "weather_monthly"]
    derived_tables = [
        run_sql_definition(name, folder).to_pylist() for name in table_names
    ]
    label_counts = [
        Counter(row["gare_depart"] for row in rows)
        for rows in [records, *derived_tables]
    ]
    precipitation = Counter()
    for row in derived_tables[-1]:
        precipitation[row["gare_depart"]] += row["precipitation_sum"]
    expected = [
        (
            label,
            *(counts[label] for counts in label_counts),
            pytest.approx(precipitation.get(label)),
        )
        for label in sorted(set(label_counts[0]) - {None})
    ]
    assert (
        precipitation
        and collect_sorted_rows(queries.full_run(spark, tables, str(tmp_path / "run")))
        == expected
    )
    assert {"raw", "processed", "weather_batches"} < set(os.listdir(tmp_path / "run"))
