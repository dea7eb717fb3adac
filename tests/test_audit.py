"""Tests that metric values and headers from the publishers' source files are preserved."""

import shutil
from datetime import date

from tests.brute_force import deliveries
from tests.building import (
    query_sqlite,
    in_order,
    make_landed_file,
    read_rows,
    make_record,
    make_response,
    collect_sorted_rows,
    write_tables,
)
from trackside import queries
from trackside.cli import main
from trackside.jobs.export import SHORT_NAMES
from trackside.sinks.destinations import JdbcDatabase
from trackside.sources.deliveries import DATASETS, PUNCTUALITY_TABLE


def test_every_source_metric_is_exported_as_number_or_raw_text(spark, tables):
    typed_rows = queries.ingest_punctuality_files(spark, tables).collect()
    typed_rows = {(row.file_id, row.record_no): row for row in typed_rows}
    metric_columns = list(DATASETS[PUNCTUALITY_TABLE].columns.items())[4:-1]
    expected = []
    for file in deliveries(tables, PUNCTUALITY_TABLE):
        file_id = file.row["file_id"]
        for record_no, values in file.accepted():
            for header, name in (
                column for column in metric_columns if column[0] in values
            ):
                number = typed_rows[file_id, record_no][name]
                raw_text = values[header] if number is None else None
                expected.append(
                    (file_id, record_no, SHORT_NAMES.get(name, name), number, raw_text)
                )
    assert collect_sorted_rows(
        queries.export_delivered_figures(spark, tables)
    ) == in_order(expected)


def test_unparseable_metrics_are_exported_to_database_unchanged(
    spark, tmp_path, caplog
):
    lines = [
        "Date;Gare de départ;Trains prévus;file_id",
        "d;A; 12,5 ;x",
        "d;A;1;2;3",
        "d;A;NA",
    ]
    files = [
        make_landed_file(
            7, PUNCTUALITY_TABLE, "\n".join([*lines, "d;A;  ", "d;A; 3.0"])
        )
    ]
    data_dir = write_tables(tmp_path, landed_files=files)
    database = JdbcDatabase("jdbc:derby:memory:figures;create=true")
    assert collect_sorted_rows(
        queries.export_delivered_figures(spark, data_dir, data_dir, database)
    ) == [
        (7, 1, "trains_planned", None, " 12,5 "),
        (7, 4, "trains_planned", None, "  "),
        (7, 5, "trains_planned", 3.0, None),
    ]
    assert database.census(spark, PUNCTUALITY_TABLE)[0] == ("file_id", 4, 0)
    assert "trains_planned: 2 unreadable" in caplog.text
    assert [row["reason"] for row in read_rows(tmp_path / "raw", "rejected")] == [
        "overlong_record"
    ]


def test_export_is_empty_without_source_files(spark, tmp_path):
    assert queries.export_delivered_figures(spark, write_tables(tmp_path)).count() == 0


def test_each_stage_accepts_csv_files_with_published_headers(spark, tmp_path):
    raw_dir = write_tables(
        tmp_path,
        regularite_liaisons=[make_record(1, pct_station=2.5)],
        gares=[(1, "A", "AAA", "45.0, 1.0", "01033")],
        weather_packed=[make_response(1, date(2024, 1, 1), [1.0] * 31)],
    )
    transform_dir, weather_dir, export_dir = (
        str(tmp_path / name) for name in ["first", "second", "third"]
    )
    assert (
        main(["transform", raw_dir, transform_dir, "--published-headers"], spark) == 0
    )
    shutil.copytree(
        transform_dir, weather_dir, ignore=shutil.ignore_patterns("*.parquet")
    )
    assert main(["weather", weather_dir, raw_dir, "--published-headers"], spark) == 0
    shutil.copytree(weather_dir, export_dir, ignore=shutil.ignore_patterns("*.parquet"))
    csv_text = next(
        (tmp_path / "third" / "weather_monthly.csv").glob("*.csv")
    ).read_text("utf-8")
    assert csv_text.startswith("Gare de départ,Date,temperature_2m_mean,")
    assert (
        main(
            ["export", export_dir, "--to", "sqlite", "--at", str(tmp_path / "db")],
            spark,
        )
        == 0
    )
    weather_query = "SELECT gare_depart, month_start, rain_sum FROM weather_monthly"
    assert query_sqlite(tmp_path / "db", weather_query) == [("A", "2024-01-01", 31.0)]
    punctuality_query = (
        "SELECT periode, prct_retard_cause_gare_materiel FROM regularite_liaisons"
    )
    assert query_sqlite(tmp_path / "db", punctuality_query) == [("2024-01", 2.5)]
