"""A compressed store of token ids with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly, so all frames share
one dictionary trained on serialized id arrays. A store is a folder containing:

- ``dictionary.zdict``: the dictionary; empty if there was too little text to train one.
- ``shard-<n>.tokz``: frames in ascending ``doc_id`` order, then one ``INDEX_ENTRY_DTYPE`` record
  per frame, then a footer (``FOOTER_FORMAT``) that holds the SHA-256 of the dictionary.
- ``manifest.parquet``: one row per shard. It is written last and marks the store as complete.
"""

import hashlib
import itertools
import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import BadDataError
from trackside.llm import files
from trackside.llm.arrays import sizes_to_offsets, run_offsets, slice_by_budget
from trackside.llm.tables import select_id_and_text, load_documents
from trackside.llm.tasks import (
    Batches,
    WorkerLocal,
    binary_column,
    flat_bytes,
    map_rows,
    split_batches,
)
from trackside.llm.tokens import ENCODE_BATCH_BYTES, Encoder, Vocabulary
from trackside.operators.ordering import with_exclusive_prefix_sum
from trackside.sources.scratch import create_scratch_folder, store

DOCUMENTS_PER_SHARD = 2**17
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES_PER_DOCUMENT = 4096
DICTIONARY_BYTES = 2**17
COMPRESSION_LEVEL = 3

MAGIC = b"TOKZSTD1"
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("is_anonymous", "?"), ("stop", "<i8"), ("n_ids", "<i8")]
)
# Footer fields: document count, bytes per token id, dictionary digest and MAGIC.
FOOTER_FORMAT = "<qB32s8s"
_FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
_MANIFEST_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, "
    "n_bytes bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_BATCH = 2**20


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> None:
    """Tokenize each ``text`` in full and write a token store to a new folder.

    The dictionary is trained on at most ``sample_documents`` documents, sampled by hash and each
    truncated to ``SAMPLE_BYTES_PER_DOCUMENT``. Documents are compressed before the single shuffle.

    Null or empty text is stored as just the end-of-document token. Rows with duplicate ids are all
    stored contiguously, and rows with null ids come last. Empty input produces a store with no
    shards. Extra columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    folder, id_type = files.create_output_folder(spark, folder), np.dtype(
        vocabulary.id_type
    )
    encoder = vocabulary.on_workers(spark)
    layout = _plan_shards(texts, documents_per_shard)
    dictionary = _train_dictionary(
        texts, layout.n_documents, sample_documents, encoder, id_type
    )
    with files.create_file(f"{folder}/dictionary.zdict") as file:
        file.write(dictionary)

    def encode_and_compress(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, _load_dictionary(dictionary), write_checksum=True
        )
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            arrays = _encode_to_bytes(encoder.get(), batch["text"], id_type)
            salts = np.array([zlib.crc32(array) for array in arrays])
            columns = {
                "shard": layout.shards_of(batch["doc_id"], salts),
                "doc_id": batch["doc_id"],
                "n_ids": [len(array) // id_type.itemsize for array in arrays],
                "frame": [compressor.compress(array) for array in arrays],
            }
            yield pa.record_batch(columns)

    def write_shards(batches: Batches) -> Batches:
        for shard, group in itertools.groupby(
            _split_by_shard(batches), lambda batch: batch["shard"][0]
        ):
            path = _shard_path(folder, shard.as_py())
            stats = _write_shard(path, group, id_type, dictionary)
            columns = {
                name: pa.array([value], pa.int64()) for name, value in stats.items()
            }
            yield pa.record_batch({"shard": pa.array([shard]), **columns})

    frames = texts.mapInArrow(
        encode_and_compress, "shard int, doc_id bigint, n_ids bigint, frame binary"
    )
    sort_keys = ["shard", F.asc_nulls_last("doc_id"), "frame"]
    sorted_frames = frames.repartitionById(
        layout.n_shards, "shard"
    ).sortWithinPartitions(*sort_keys)
    shard_stats = store(sorted_frames.mapInArrow(write_shards, _MANIFEST_SCHEMA))
    manifest = with_exclusive_prefix_sum(
        shard_stats, ["shard"], "n_tokens", "first_token"
    )
    manifest.write.parquet(f"{folder}/manifest.parquet")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents from a token store, one shard at a time per task.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` as little-endian
    32-bit integers. A corrupt frame or a mismatched dictionary fails the read.
    """
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with files.open_file(_shard_path(folder, entry["shard"])) as file:
                reader = _ShardReader(file, folder, entry["first_token"])
                yield from map(
                    reader.read,
                    slice_by_budget(reader.index["n_ids"], _TOKENS_PER_BATCH),
                )

    manifest = _read_manifest(spark, folder)
    return manifest.repartitionById(max(manifest.count(), 1), "shard").mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )


def fetch_documents(folder: str, requested_ids: DataFrame) -> DataFrame:
    """Like ``read_token_store``, but read only the frames whose ``doc_id`` is in ``requested_ids``.

    Requested ids are deduplicated. Null and unknown ids produce no rows.
    """
    spark = requested_ids.sparkSession
    folder = files.qualify_path(spark, folder)
    shard_ranges = _read_manifest(spark, folder).select(
        "shard", "first_token", "first_doc_id", "last_doc_id"
    )
    # Collect the top-level index, which holds only four numbers per shard file.
    shard_ranges = np.array(sorted(shard_ranges.dropna().collect()), np.int64).reshape(
        -1, 4
    )
    broadcast_ranges = spark.sparkContext.broadcast(shard_ranges.T.copy())

    def route_to_shards(ids: Iterator[tuple]) -> Iterator[tuple]:
        shards, first_tokens, first_ids, last_ids = broadcast_ranges.value
        for (doc_id,) in ids:
            for i in range(
                last_ids.searchsorted(doc_id), first_ids.searchsorted(doc_id, "right")
            ):
                yield shards[i], first_tokens[i], doc_id

    def fetch(lookups: Iterator[tuple]) -> Iterator[tuple]:
        for (shard, first_token), rows in itertools.groupby(lookups, itemgetter(0, 1)):
            with files.open_file(_shard_path(folder, shard)) as file:
                reader = _ShardReader(file, folder, first_token)
                for entry in (
                    entry for *_, doc_id in rows for entry in reader.entries_of(doc_id)
                ):
                    yield tuple(
                        reader.read(slice(entry, entry + 1)).to_pylist()[0].values()
                    )

    ids = requested_ids.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    lookups = map_rows(
        ids, route_to_shards, "shard bigint, first_token bigint, doc_id bigint"
    )
    return map_rows(
        lookups.repartition("shard").sortWithinPartitions("shard", "doc_id"),
        fetch,
        _DOCUMENT_SCHEMA,
    )


def stored_token_ids(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to a token store and list its contents with a checksum per document."""
    folder = output or create_scratch_folder(spark, "token-store")
    write_token_store(load_documents(spark, sf_dir), folder, Vocabulary())
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


class _ShardReader:
    """Reads documents from an open shard file using its index."""

    def __init__(self, file: pa.NativeFile, folder: str, first_token: int):
        with files.open_file(f"{folder}/dictionary.zdict") as dictionary_file:
            dictionary = dictionary_file.read()
        index_stop = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, index_stop)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(MAGIC):
            raise BadDataError(
                f"A shard in {folder} is cut short or is not a token shard."
            )
        n_documents, bytes_per_id, digest, _ = struct.unpack(FOOTER_FORMAT, footer)
        if digest != hashlib.sha256(dictionary).digest():
            raise BadDataError(
                f"A shard in {folder} was written with another dictionary."
            )
        index_bytes = n_documents * INDEX_ENTRY_DTYPE.itemsize
        self.index = np.frombuffer(
            file.read_at(index_bytes, index_stop - index_bytes), INDEX_ENTRY_DTYPE
        )
        self._doc_ids = self.index["doc_id"][~self.index["is_anonymous"]]
        self._offsets = np.concatenate([[0], self.index["stop"]])
        self._starts = first_token + sizes_to_offsets(self.index["n_ids"])
        self._file = file
        self._id_type = f"<u{bytes_per_id}"
        self._decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))

    def entries_of(self, doc_id: int) -> range:
        return range(
            *(
                np.searchsorted(self._doc_ids, doc_id, side)
                for side in ("left", "right")
            )
        )

    def read(self, entries: slice) -> pa.RecordBatch:
        offsets = self._offsets[entries.start : entries.stop + 1]
        index = self.index[entries]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        spans = itertools.pairwise((offsets - offsets[0]).tolist())
        buffer = b"".join(
            self._decompressor.decompress(data[start:stop]) for start, stop in spans
        )
        ids = np.frombuffer(buffer, self._id_type).astype("<u4")
        return pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"].copy(), mask=index["is_anonymous"].copy()
                ),
                "start": self._starts[entries],
                "n_tokens": index["n_ids"].copy(),
                "ids": binary_column(ids, sizes_to_offsets(index["n_ids"])),
            }
        )


class _ShardLayout(NamedTuple):
    """Range partitioning of documents into shards by ``doc_id``.

    ``borders`` holds the upper bounds. Shards numbered ``len(borders) + 1`` and up hold null ids.
    """

    n_documents: int
    n_shards: int
    borders: np.ndarray

    def shards_of(self, doc_ids: pa.Array, salts: np.ndarray) -> np.ndarray:
        """Assign each row to a shard, salting skewed ids that span several shards."""
        ids = doc_ids.fill_null(0).to_numpy()
        is_null = np.asarray(doc_ids.is_null())
        first = np.where(is_null, len(self.borders) + 1, self.borders.searchsorted(ids))
        last = np.where(
            is_null, self.n_shards - 1, self.borders.searchsorted(ids, "right")
        )
        return (first + salts % (last - first + 1)).astype(np.int32)


def _plan_shards(texts: DataFrame, documents_per_shard: int) -> _ShardLayout:
    n_documents, n_non_null_ids = texts.selectExpr("count(*)", "count(doc_id)").first()
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(2, n_partitions, math.ceil(n_non_null_ids / documents_per_shard))
    probabilities = ", ".join(f"{shard / n_ranges}D" for shard in range(1, n_ranges))
    quantiles = (
        f"approx_percentile(doc_id, array({probabilities}), {max(1000, 10 * n_ranges)})"
    )
    bounds = np.array(
        texts.selectExpr(f"{quantiles} AS borders").first().borders or [], np.int64
    )
    n_null_id_shards = math.ceil((n_documents - n_non_null_ids) / documents_per_shard)
    return _ShardLayout(n_documents, len(bounds) + 1 + n_null_id_shards, bounds)


def _train_dictionary(
    texts: DataFrame,
    n_documents: int,
    sample_documents: int,
    encoder: WorkerLocal,
    id_type: np.dtype,
) -> bytes:
    def encode_samples(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            arrays = _encode_to_bytes(encoder.get(), batch["text"], id_type)
            yield pa.record_batch(
                {"ids": [ids[:SAMPLE_BYTES_PER_DOCUMENT] for ids in arrays]}
            )

    sample_modulus = max(1, math.ceil(n_documents / sample_documents))
    sampled_texts = texts.filter(F.xxhash64("doc_id", "text") % sample_modulus == 0)
    arrays = sampled_texts.mapInArrow(encode_samples, "ids binary").orderBy(
        F.crc32("ids"), "ids"
    )
    samples = [bytes(row.ids) for row in arrays.take(sample_documents)]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _encode_to_bytes(
    encoder: Encoder, texts: pa.Array, id_type: np.dtype
) -> list[bytes]:
    ids, offsets = encoder.encode(texts)
    ids = ids.astype(id_type)
    return [
        ids[start:stop].tobytes()
        for start, stop in itertools.pairwise(offsets.tolist())
    ]


def _split_by_shard(batches: Batches) -> Batches:
    for batch in batches:
        runs = itertools.pairwise(run_offsets(batch["shard"].to_numpy()).tolist())
        yield from (batch[start:stop] for start, stop in runs)


def _write_shard(
    path: str, batches: Iterable[pa.RecordBatch], id_type: np.dtype, dictionary: bytes
) -> dict[str, int | None]:
    entries, n_bytes = [], 0
    with files.create_file(path) as file:
        for batch in batches:
            frames, offsets = flat_bytes(batch["frame"])
            doc_ids = batch["doc_id"]
            fields = [
                doc_ids.fill_null(0),
                doc_ids.is_null(),
                n_bytes + offsets[1:],
                batch["n_ids"],
            ]
            entries.append(np.rec.fromarrays(fields, dtype=INDEX_ENTRY_DTYPE))
            n_bytes += file.write(frames)
        index = np.concatenate(entries)
        digest = hashlib.sha256(dictionary).digest()
        n_bytes += file.write(index.tobytes())
        n_bytes += file.write(
            struct.pack(FOOTER_FORMAT, len(index), id_type.itemsize, digest, MAGIC)
        )
    return {
        "first_doc_id": None if index["is_anonymous"][0] else index["doc_id"][0],
        "last_doc_id": None if index["is_anonymous"][-1] else index["doc_id"][-1],
        "n_documents": len(index),
        "n_tokens": index["n_ids"].sum(),
        "n_bytes": n_bytes,
    }


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.tokz"


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(f"{_MANIFEST_SCHEMA}, first_token bigint")
    return reader.parquet(f"{folder}/manifest.parquet")
