"""Tests for database and JSON export destinations. No network connections are opened."""

import io
import json
import urllib.error
import urllib.request

import pytest

from tests.building import NAN, collect_sorted_rows
from trackside.errors import ExportError, SettingsError
from trackside.jobs.export import export_tables
from trackside.sinks.destinations import JdbcDatabase, SqliteDatabase
from trackside.sinks.json_batches import (
    FolderReceiver,
    HttpReceiver,
    JsonBatchDestination,
    BatchRequest,
    Response,
)


@pytest.fixture
def rows(spark):
    values = [("01033", NAN), ("", 1.5), (" é" * 20_000, None)]
    return spark.createDataFrame(values, "text string, pct_station double")


@pytest.mark.parametrize("destination", [JdbcDatabase, SqliteDatabase, HttpReceiver])
def test_destination_requires_address(destination):
    with pytest.raises(SettingsError):
        destination(None)


def test_jdbc_appends_with_short_column_names_and_nan_as_null(spark, rows):
    url = "jdbc:derby:memory:exports;create=true"
    for export_id in ["first", "second"]:
        assert export_tables({"things": rows}, JdbcDatabase(url), export_id) == {
            "things": 3
        }
    stored_rows = collect_sorted_rows(
        spark.read.jdbc(url, "things"), "text", "prct_retard_cause_gare_materiel"
    )
    assert (
        stored_rows
        == [("", 1.5)] * 2 + [(" é" * 20_000, None)] * 2 + [("01033", None)] * 2
    )


def test_sqlite_append_is_idempotent(spark, rows, tmp_path):
    database = SqliteDatabase(str(tmp_path / "db"))
    for _ in range(2):
        database.append("things", rows.select("text"), "the same export")
    assert database.census(spark, "things") == [("text", 3, 0)]


@pytest.mark.parametrize(("n_rows", "sizes"), [(1001, [500, 500, 1]), (0, [])])
def test_json_batches_contain_at_most_500_rows(spark, tmp_path, n_rows, sizes):
    df = spark.range(0, n_rows, 1, 1).selectExpr("id", "double('NaN') AS gap")
    assert (
        JsonBatchDestination(FolderReceiver(str(tmp_path))).append("things", df, "x")
        == n_rows
    )
    payloads = [
        json.loads(file.read_text()) for file in sorted(tmp_path.glob("things/*"))
    ]
    assert [len(payload) for payload in payloads] == sizes
    assert sum(payloads, []) == [{"id": i, "gap": None} for i in range(n_rows)]


def test_export_error_includes_table_batch_status_and_body(spark):
    def reject_second_batch(request):
        is_second_batch = request.batch_id.endswith("-2")
        return Response(
            409 if is_second_batch else 201, f"no, within {request.timeout_seconds} s"
        )

    with pytest.raises(
        ExportError, match="things, batch x-0-2: status 409: no, within 120 s"
    ):
        export_tables(
            {"things": spark.range(0, 600, 1, 1)},
            JsonBatchDestination(reject_second_batch),
            "x",
        )


def test_http_receiver_posts_to_table_endpoint(monkeypatch):
    captured_requests = []

    def fake_open(_, request, timeout):
        captured_requests.append(
            (request.method, request.full_url, request.data, request.headers, timeout)
        )
        raise urllib.error.HTTPError(
            request.full_url, 400, "Bad", {}, io.BytesIO(b"no such column")
        )

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", fake_open)
    # The URL and API key are placeholders.
    receiver = HttpReceiver("https://example.invalid/v1/", {"Apikey": "made-up"})
    assert receiver(BatchRequest("things", "1", b"[{}]", 120)) == (
        400,
        "no such column",
    )
    headers = {"Content-type": "application/json", "Apikey": "made-up"}
    assert captured_requests == [
        ("POST", "https://example.invalid/v1/things", b"[{}]", headers, 120)
    ]
