"""Read and write web pages as WACZ packages: ZIP files of WARC archives and a record index.

Packages are read without extraction. The ZIP central directory locates each archive and index,
the index locates each record within its archive, and tasks fetch records with byte-range reads.
This lets many tasks read one large package in parallel, and selective reads skip other records.
"""

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import BadDataError
from trackside.llm import files, warc, zip_directory
from trackside.llm.tables import load_pages, coalesce_to_empty
from trackside.llm.tasks import map_rows
from trackside.operators.joins import Lookup
from trackside.sources import filesystem
from trackside.sources.scratch import create_scratch_folder, store

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 2**29
SPLIT_BYTES = 2**21
MANIFEST = "packages.parquet"

_RECORDS_PER_PACKAGE = 200_000
_ARCHIVE_NAME = "data.warc.gz"
_ARCHIVE_PATTERN = re.compile(r"\.warc(\.gz)?$")
_INDEX_PATTERN = re.compile(r"\.cdxj?(\.gz)?$")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_LOCATION_SCHEMA = "path string, offset bigint, length bigint, url string"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, "
    "refers_to_record string, stated_digest string, payload binary"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write packages to a new folder, with one record per ``page_id``, ``url``, ``html`` row.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the lowest ID is
    stored as a response and the rest as revisits. Duplicates are found by grouping on digests
    rather than payloads. The manifest of completed packages is written last, so readers ignore
    partial output from failed tasks.

    Null HTML becomes an empty payload. Null IDs sort last and the URL breaks ties. Rows that match
    the stored page in all three columns are also written as responses. Every URL round-trips
    unchanged, including null. Empty input produces no packages. Extra columns are ignored.
    """
    folder = files.create_output_folder(pages.sparkSession, folder)
    payload = coalesce_to_empty("html").cast("binary").alias("payload")
    captures = pages.select(F.col("page_id").cast("bigint"), "url", payload)
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first")
    originals = captures.filter(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(
        "digest"
    )
    originals = originals.agg(first_page, F.count("*").alias("n_copies")).filter(
        "n_copies > 1"
    )
    originals = originals.selectExpr(
        "digest", "n_copies", "first.page_id AS id", "first.url AS at"
    )
    captures = Lookup(originals).join_to(captures, ["digest"])
    is_revisit = (
        "n_copies IS NOT NULL AND NOT (page_id <=> id AND url <=> at) AS is_revisit"
    )
    captures = captures.selectExpr(
        "page_id", "url", "payload", "digest", is_revisit, "id", "at"
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write = partial(_write_partition, folder, capture_time, package_bytes)
    map_rows(captures, write, "name string, n_records bigint").write.parquet(
        f"{folder}/{MANIFEST}"
    )


def locate_records(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Return the ``path``, ``offset``, ``length`` and ``url`` of every indexed record.

    Only ZIP directories and indexes are read, so filter the result to fetch a subset of records.
    An unindexed archive yields a single location with a null URL and is scanned in full.
    """
    if filesystem.exists(spark, f"{folder}/{MANIFEST}"):
        manifest = spark.read.schema("name string").parquet(f"{folder}/{MANIFEST}")
        paths = manifest.select(
            F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "name")
        )
    else:
        paths = files.list_files(spark, folder, pattern).select("path")
    paths = paths.toDF("path").repartition(_n_tasks(spark), "path")
    return map_rows(paths, _read_locations, _LOCATION_SCHEMA)


def fetch_records(locations: DataFrame) -> DataFrame:
    """Fetch the records and payloads at locations returned by ``locate_records``.

    A revisit has an empty payload and references its response in ``refers_to_record``. A corrupt
    package or record fails the read with an error that names the file.
    """
    split_id = F.expr(f"offset div {SPLIT_BYTES}")
    ranges = locations.select("path", "offset", "length")
    ranges = ranges.repartition(_n_tasks(locations.sparkSession), "path", split_id)
    return map_rows(
        ranges.sortWithinPartitions("path", "offset"), _fetch_partition, _RECORD_SCHEMA
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of the stored payload for each response and revisit.

    A revisit inherits both from its response, whose page ID is returned as ``refers_to``. All
    three are null if the response is not in ``records``.
    """
    stats = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    captures = records.filter("record_type IN ('response', 'revisit')").selectExpr(
        "*", *stats
    )
    captures = store(captures.drop("payload", "stated_digest", "date"))
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = captures.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = revisits.join(originals.distinct(), "refers_to_record", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the web pages, then read the packages back to report how each page was stored."""
    folder = output or create_scratch_folder(spark, "packages")
    write_packages(load_pages(spark, sf_dir), folder)
    return describe_captures(fetch_records(locate_records(spark, folder)))


def _n_tasks(spark: SparkSession) -> int:
    """Return a fixed partition count, so small but I/O-heavy partitions are not coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    with files.open_file(path) as file:
        try:
            yield file
        except BadDataError as error:
            raise BadDataError(f"{path}: {error}") from error


def _read_locations(paths: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in paths:
        with _open_package(path) as file:
            yield from ((path, *location) for location in _read_package_locations(file))


def _read_package_locations(
    file: pa.NativeFile,
) -> Iterator[tuple[int, int, str | None]]:
    members = zip_directory.read_directory(file)
    archives = {}
    indexed = set()
    for member in (
        member for member in members if _ARCHIVE_PATTERN.search(member.name)
    ):
        if member.method != zip_directory.STORED:
            raise BadDataError(
                f"{member.name} is compressed as a whole, so it has no ranges."
            )
        archives[member.name] = zip_directory.data_offset(file, member), member.size
    paths_by_basename = {posixpath.basename(name): name for name in archives}
    for member in (member for member in members if _INDEX_PATTERN.search(member.name)):
        for line in warc.open_decompressed_stream(
            zip_directory.read_member_chunks(file, member)
        ):
            if line.startswith(b"!") or b" {" not in line:
                continue
            entry = json.loads(line[line.index(b" {") :])
            name = paths_by_basename.get(entry["filename"], entry["filename"])
            offset = int(entry["offset"])
            length = int(entry["length"])
            if name not in archives or offset + length > archives[name][1]:
                raise BadDataError(f"{member.name} points outside the archive {name}.")
            indexed.add(name)
            yield archives[name][0] + offset, length, entry.get("url")
    yield from (
        (*extent, None) for name, extent in archives.items() if name not in indexed
    )


def _fetch_partition(locations: Iterator[tuple]) -> Iterator[tuple]:
    for path, package_locations in groupby(locations, itemgetter(0)):
        with _open_package(path) as file:
            for start, stop in _merge_ranges(package_locations):
                chunks = zip_directory.read_range_chunks(file, start, stop - start)
                yield from map(_record_to_row, warc.read_records(chunks))


def _merge_ranges(locations: Iterator[tuple]) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping byte ranges. Locations must be sorted by offset."""
    _, start, length = next(locations)
    stop = start + length
    for _, offset, length in locations:
        if offset > stop:
            yield start, stop
            start = offset
        stop = max(stop, offset + length)
    yield start, stop


def _record_to_row(record: warc.Record) -> tuple:
    get_header = record.headers.get
    page_id = get_header("page-id")
    original_url = get_header("page-url")
    return (
        get_header("warc-record-id"),
        get_header("warc-type"),
        int(page_id) if page_id else None,
        json.loads(original_url) if original_url else get_header("warc-target-uri"),
        get_header("warc-date"),
        get_header("warc-refers-to"),
        get_header("warc-payload-digest"),
        record.payload,
    )


def _write_partition(
    folder: str, moment: datetime, package_bytes: int, captures: Iterator[tuple]
) -> Iterator[tuple]:
    """Write a partition as packages, named per task attempt so that attempts never collide."""
    context = TaskContext.get()
    for file_index, first_row in zip(count(), captures):
        name = f"pages-{context.partitionId():05d}-{file_index:03d}-{context.taskAttemptId()}.wacz"
        with files.create_file(f"{folder}/{name}") as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            n_records = _fill_package(
                package, chain([first_row], captures), moment, package_bytes
            )
        yield name, n_records


def _fill_package(
    package: zipfile.ZipFile,
    captures: Iterator[tuple],
    moment: datetime,
    package_bytes: int,
) -> int:
    """Write captures until the size or record limit is reached, and return the record count."""
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    index = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            record = _build_capture_record(date, *capture)
            target_uri = _target(capture[1])
            entry = {
                "url": target_uri,
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index.append(
                f"{_surt_key(target_uri)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            offset += len(record)
            yield record
            if offset >= package_bytes or len(index) == _RECORDS_PER_PACKAGE:
                return

    resources = [_add_member(package, f"archive/{_ARCHIVE_NAME}", generate_records())]
    resources.append(_add_member(package, "indexes/index.cdxj", sorted(index)))
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
    return len(index)


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = posixpath.basename(path)
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_capture_record(
    date: str,
    page_id,
    url,
    payload: bytes,
    digest: str,
    is_revisit: bool,
    first_id,
    first_url,
) -> bytes:
    target_uri = _target(url)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page_id,
        "Page-URL": None if target_uri == url else json.dumps(url),
    }
    if is_revisit:
        headers["WARC-Profile"] = warc.REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(date, first_id, first_url, digest)
        headers["WARC-Refers-To-Target-URI"] = _target(first_url)
        headers["WARC-Refers-To-Date"] = date
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    return warc.compress_record(headers, block)


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _target(url: str | None) -> str:
    """Percent-encode a URL for a WARC header, using ``about:blank`` if it is null or empty."""
    return quote(url, _URL_SAFE_CHARS) if url else "about:blank"


def _surt_key(target_uri: str) -> str:
    """Build the SURT key (reversed host, then path) that replay tools use for index lookups."""
    host, _, path = (
        target_uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    )
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
