"""Send tables to a REST-style receiver as JSON arrays."""

import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import ExportError, SettingsError
from trackside.operators.columns import create_empty_df, without_nan
from trackside.sinks.destinations import split_record_batches, collect_sent_count
from trackside.sources import filesystem
from trackside.sources.scratch import store

TIMEOUT_SECONDS = 120

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class BatchRequest(NamedTuple):
    """A request with one JSON array for a table. Retried tasks reuse their ``batch_id`` values."""

    table: str
    batch_id: str
    payload: bytes
    timeout_seconds: float


class Response(NamedTuple):
    """A receiver's response. Any non-2xx status is a failure."""

    status: int
    body: str = ""


Receiver = Callable[[BatchRequest], Response]


def serialize_to_json(df: DataFrame) -> DataFrame:
    """Serialize each row to an object in the ``json`` column, with explicit nulls and no NaN."""
    return without_nan(df).select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("json"))


@dataclass(frozen=True)
class JsonBatchDestination:
    """A destination that sends each partition's rows to ``receiver``, one JSON array per request.

    ``max_connections`` keeps a large cluster from overwhelming the receiver.
    """

    receiver: Receiver
    max_connections: int | None = None
    ignores_repeats: ClassVar[bool] = False

    def append(self, table: str, df: DataFrame, export_id: str) -> int:
        receiver = self.receiver

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_id_prefix = f"{export_id}-{TaskContext.get().partitionId()}"
            sent_count = 0
            for batch_number, batch in enumerate(
                split_record_batches(batches), start=1
            ):
                payload = f"[{','.join(batch['json'].to_pylist())}]".encode()
                request = BatchRequest(
                    table, f"{batch_id_prefix}-{batch_number}", payload, TIMEOUT_SECONDS
                )
                status, body = receiver(request)
                if not 200 <= status < 300:
                    raise ExportError(
                        f"{table}, batch {request.batch_id}: status {status}: {body}"
                    )
                sent_count += batch.num_rows
            yield pa.record_batch({"sent": [sent_count]})

        if self.max_connections:
            # Materialize first so that coalesce does not reduce upstream parallelism.
            df = store(df).coalesce(self.max_connections)
        return collect_sent_count(
            serialize_to_json(df).mapInArrow(send_partition, "sent bigint")
        )


@dataclass(frozen=True)
class HttpReceiver:
    """Posts each request to ``<base_url>/<table>``. ``headers`` carries any credentials."""

    base_url: str | None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if not self.base_url:
            raise SettingsError("The receiver's URL is missing.")

    def __call__(self, request: BatchRequest) -> Response:
        url = f"{self.base_url.rstrip('/')}/{request.table}"
        headers = {"Content-Type": "application/json", **self.headers}
        http_request = urllib.request.Request(
            url, request.payload, headers, method="POST"
        )
        opener = urllib.request.build_opener(_NoRedirectHandler)
        try:
            response = opener.open(http_request, timeout=request.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Response(response.status, response.read().decode(errors="replace"))


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which would turn the POST into a GET that succeeds without the payload."""

    def redirect_request(self, *_):
        return None


@dataclass(frozen=True)
class FolderReceiver:
    """Writes each payload to ``<folder>/<table>/<batch_id>.json``, for dry runs and audits."""

    folder: str

    def __call__(self, request: BatchRequest) -> Response:
        fs, folder = pyarrow.fs.FileSystem.from_uri(f"{self.folder}/{request.table}")
        fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(request.payload)
        fs.move(temp_path, f"{folder}/{request.batch_id}.json")
        return Response(201)

    def payloads(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the ``batch_id`` and ``payload`` of every batch received for a table."""
        folder = f"{self.folder}/{table}"
        if not filesystem.exists(spark, folder):
            return create_empty_df(spark, "batch_id string, payload string")
        batch_id = F.regexp_replace("_metadata.file_name", r"\.json\z", "")
        files = spark.read.text(folder, wholetext=True)
        return files.select(batch_id.alias("batch_id"), F.col("value").alias("payload"))
