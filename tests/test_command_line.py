"""End-to-end CLI tests, from raw input files to persisted results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_arrow_table,
    query_sqlite,
    read_rows,
    make_reading,
    make_record,
    make_response,
    collect_sorted_rows,
    write_tables,
)
from trackside.cli import main
from trackside.plans.weather.incremental import FeedMonthStore
from trackside.sources.deliveries import PUNCTUALITY_TABLE
from trackside.streaming.watching import build_streaming_job


def test_cli_loads_raw_files_into_database(spark, tmp_path):
    responses = [make_response(1, date(2024, 1, 31), [2.0, 3.0])]
    input_dir = Path(write_tables(tmp_path / "in", weather_packed=responses))
    for file in input_dir.glob("*.parquet"):
        if file.stem != "weather_packed":
            file.unlink()
    # The coordinates and codes are synthetic.
    csv_by_dataset = {
        PUNCTUALITY_TABLE: "Date;Gare de départ;Trains prévus;Exploitant\n2024-01;ST MALO;3.0;x\n",
        "gares": "Nom_Gare;Position géographique;Code commune\nSaint-Malo;45, 1;1033\n",
        "communes": "COM,DEP,REG\n01033,,\n01033,1,84\n01033,2,84\n",
        "departements": "code_departement,chef_lieu\n1,Premier\n01,Second\n2,Autre\n",
    }
    for dataset, text in csv_by_dataset.items():
        (input_dir / dataset).mkdir()
        (input_dir / dataset / "export.csv").write_text(text, encoding="utf-8")
    db_path = tmp_path / "out.sqlite"
    run_args = [
        "run",
        str(input_dir),
        str(tmp_path / "run"),
        "--to",
        "sqlite",
        "--at",
        str(db_path),
    ]

    assert main(run_args, spark) == 1
    assert main(["starter-lists", str(input_dir)], spark) == 0
    assert main(run_args, spark) == 0
    assert query_sqlite(db_path, "SELECT * FROM regularite_liaisons") == [
        ("2024-01", "ST MALO", 3, "x")
    ]
    assert query_sqlite(db_path, "SELECT * FROM info_geo") == [
        ("ST MALO", 45, 1, "01033", "01", "Premier")
    ]
    assert query_sqlite(
        db_path, "SELECT month_start, rain_sum FROM weather_monthly"
    ) == [("2024-01-01", 2)]


@pytest.mark.parametrize("address", [[], ["--at", "jdbc:derby:memory:unused"]])
def test_cli_export_fails_when_settings_are_missing(
    spark, monkeypatch, caplog, address
):
    monkeypatch.delenv("TRACKSIDE_DESTINATION", raising=False)
    monkeypatch.delenv("TRACKSIDE_CREDENTIALS", raising=False)
    assert main(["export", "unused", "--to", "jdbc", *address], spark) == 1
    assert "TRACKSIDE_" in caplog.text


def test_cli_saves_query_result(spark, awkward, tmp_path):
    output_path = str(tmp_path / "keys.parquet")
    assert (
        main(["query", "normalize_names", awkward, "--save", output_path], spark) == 0
    )
    assert len(read_rows(tmp_path, "keys")) == len(read_rows(awkward, "gares"))


def test_cli_updates_incremental_stores(spark, tmp_path):
    readings = [make_reading(1, date(2024, 1, 5), 2.5)]
    input_dir = write_tables(
        tmp_path, regularite_liaisons=[make_record(1)], weather_daily=readings
    )
    for command in ["merge", "refresh"]:
        assert main([command, input_dir, str(tmp_path / command), "1"], spark) == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "merge" / "current")), "record_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        FeedMonthStore(spark, str(tmp_path / "refresh")).read(1), "rain_sum"
    ) == [(2.5,)]


def test_cli_resumes_streaming_job(spark, tmp_path):
    source_dir = tmp_path / f"{PUNCTUALITY_TABLE}.parquet"
    job_dirs = [str(tmp_path), str(tmp_path / "job")]
    source_dir.mkdir()
    for record_id in (1, 2):
        revision = make_arrow_table(
            PUNCTUALITY_TABLE, [make_record(record_id, late_arrivals=record_id)]
        )
        pq.write_table(revision, source_dir / f"{record_id}.parquet")
        assert main(["stream", *job_dirs, "--job", "corrected_totals"], spark) == 0
    totals_df = build_streaming_job(spark, "corrected_totals", *job_dirs).read()
    assert collect_sorted_rows(totals_df, "n_corrected", "late_arrivals") == [(1, 2)]
