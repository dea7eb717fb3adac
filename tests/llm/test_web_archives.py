import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.errors import BadDataError
from trackside.llm import warc, zip_directory
from trackside.llm.tables import load
from trackside.llm.web_archives import (
    archived_pages,
    describe_captures,
    fetch_records,
    locate_records,
    write_packages,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def figures(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), hashlib.sha256(payload).hexdigest()


def make_external_warc_record(url: str, body: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def read_zip_members(zip_bytes: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(zip_bytes)
    members = zip_directory.read_directory(file)
    return {
        member.name: b"".join(zip_directory.read_member_chunks(file, member))
        for member in members
    }


@pytest.mark.parametrize(
    "zip64_limit", [zipfile.ZIP64_LIMIT, 500, 5], ids=["plain", "some", "zip64"]
)
def test_central_directory_locates_every_member(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "a": b"",
        "dossier/é.warc": b"PK\x05\x06" * 300,
        "b": b"small",
        "c": b"x" * 3_000_000,
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"a comment with PK\x05\x06" + bytes(30)
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(
                name, content, [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED][i % 2]
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_limit <= 500)
    assert read_zip_members(buffer.getvalue()) == contents


def test_empty_and_truncated_packages():
    zipfile.ZipFile(buffer := io.BytesIO(), "w").close()
    assert read_zip_members(buffer.getvalue()) == {}
    for truncated in (b"", b"PK", buffer.getvalue()[:-1]):
        with pytest.raises(BadDataError, match="no ZIP directory"):
            read_zip_members(truncated)


def test_corrupt_records_raise_bad_data_error():
    record = make_external_warc_record("u", b"body")
    for corrupt in (record[:-6], gzip.compress(record)[:-3], b"x" + record):
        with pytest.raises(BadDataError):
            list(warc.read_records([corrupt]))


def test_sample_pages_round_trip(spark, sample):
    pages = load(spark, sample, "pages").collect()
    expected = [
        (page.page_id, *figures(page.html), "response", None, page.url)
        for page in pages
    ]
    assert collect_sorted_tuples(archived_pages(spark, sample)) == sort_rows(expected)


def test_duplicate_payloads_become_revisit_records_across_packages(spark, tmp_path):
    # The last row's URL and HTML deliberately mimic WARC headers and records.
    hot_payload = random_text(1, 50)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    fake_record = "\r\n\r\nWARC/1.1\r\n\r\n\x00"
    cases = [
        (n, f"http://a.example/{n}", hot_payload, "revisit", 9) for n in range(10, 300)
    ]
    cases += [
        (9, None, hot_payload, "response", None),
        (None, "http://b.example/", hot_payload, "revisit", 9),
    ]
    cases += [
        (2, "u", at_threshold, "revisit", 1),
        *[(1, "u", at_threshold, "response", None)] * 2,
    ]
    response_pages = enumerate(
        [below_threshold, below_threshold, None, "", random_text(2, 500_000)], 400
    )
    cases += [(n, "", page, "response", None) for n, page in response_pages]
    cases += [
        (0, " http://é.example/a b\r\nWARC-Type: x", fake_record, "response", None)
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    output_dir = tmp_path / "packages 100%"
    write_packages(pages, str(output_dir), package_bytes=5000)

    locations = locate_records(spark, str(output_dir))
    expected = [
        (page_id, *figures(page), warc_type, original_id, url)
        for page_id, url, page, warc_type, original_id in cases
    ]
    assert collect_sorted_tuples(
        describe_captures(fetch_records(locations))
    ) == sort_rows(expected)
    assert collect_sorted_tuples(
        fetch_records(locations.filter("url LIKE '%/29_'")), "page_id"
    ) == [(n,) for n in range(290, 300)]
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"


def test_reads_external_packages_with_or_without_index(spark, tmp_path):
    first, second = (
        gzip.compress(make_external_warc_record(url, url.encode() * 3)) for url in "ab"
    )
    locations = [("a", 0, len(first)), ("b", len(first), len(second))]
    entries = [
        {"url": u, "filename": "x.warc.gz", "offset": str(o), "length": n}
        for u, o, n in locations
    ]
    index = "".join(f"key 20240101 {json.dumps(entry)}\n" for entry in entries).encode()
    with zipfile.ZipFile(tmp_path / "other.zip", "w") as package:
        package.writestr("indexes/index.cdx.gz", gzip.compress(b"!meta 0 {}\n" + index))
        package.writestr("indexes/again.cdxj", index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/x.warc.gz", first + second)
        package.writestr(
            "archive/y.warc",
            make_external_warc_record("c", b"")
            + make_external_warc_record("d", b"\r\n"),
        )
    records = fetch_records(locate_records(spark, str(tmp_path)))
    assert collect_sorted_tuples(records, "url", "payload") == [
        ("a", b"aaa"),
        ("b", b"bbb"),
        ("c", b""),
        ("d", b"\r\n"),
    ]

    (tmp_path / "torn.wacz").write_bytes(b"PK\x03\x04 and no more")
    with pytest.raises(Exception, match="torn.wacz: There is no ZIP directory"):
        locate_records(spark, str(tmp_path)).collect()


def test_empty_table_round_trip_ignores_uncommitted_task_files(spark, tmp_path):
    write_packages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    (tmp_path / "pages-00000-000-99.wacz").write_bytes(
        b"left by a task that never reported"
    )
    assert describe_captures(
        fetch_records(locate_records(spark, str(tmp_path)))
    ).isEmpty()
