import zlib

import numpy as np
import pytest
import zstandard

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.errors import SettingsError
from trackside.llm.tables import load
from trackside.llm.token_store import (
    INDEX_ENTRY_DTYPE,
    fetch_documents,
    read_token_store,
    stored_token_ids,
    write_token_store,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (-5, "first"),
    (2**63 - 1, "last"),
]
ROWS += [
    (40, "twice"),
    (40, "twice"),
    (40, "and another"),
    (41, random_text(1, 60_000)),
]


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.fixture
def folder(spark, vocabulary, tmp_path):
    documents = with_conflicting_columns(spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA))
    write_token_store(
        documents, str(tmp_path / "a store, 100%"), vocabulary, documents_per_shard=3
    )
    return tmp_path / "a store, 100%"


def test_sample_documents_round_trip_in_order(spark, sample, library_ids):
    expected, start = [], 0
    for row in load(spark, sample, "documents").orderBy("doc_id").collect():
        ids = np.array(library_ids(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_tuples(stored_token_ids(spark, sample)) == sort_rows(expected)


def test_edge_case_rows_round_trip_via_full_scan_and_id_lookup(
    spark, folder, library_ids
):
    stored = read_token_store(spark, str(folder)).orderBy("start").collect()
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row)) for row in stored
    ) == sort_rows((doc_id, library_ids(text)) for doc_id, text in ROWS)
    non_null_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    assert [row.start for row in stored[1:]] == np.cumsum(
        [r.n_tokens for r in stored[:-1]]
    ).tolist()

    lookup_ids = [-9, -5, 0, 0, 17, 40, 2**63 - 1, None]
    fetched = fetch_documents(
        str(folder), spark.createDataFrame(zip(lookup_ids), "doc_id bigint")
    )
    assert fetched.orderBy("start").collect() == [
        r for r in stored if r.doc_id in lookup_ids[:-1]
    ]


def test_skewed_and_null_ids_are_spread_across_shards(spark, vocabulary, tmp_path):
    rows = [([n, 150, None][n % 3], random_text(n, 5)) for n in range(300)]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    write_token_store(documents, str(tmp_path), vocabulary, documents_per_shard=20)
    assert max(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/manifest.parquet"), "n_documents"
        )
    ) < (50,)
    stored_ids = [
        row.doc_id
        for row in read_token_store(spark, str(tmp_path)).sort("start").collect()
    ]
    assert (
        stored_ids
        == sorted(doc_id for doc_id, _ in rows if doc_id is not None) + [None] * 100
    )
    assert (
        fetch_documents(str(tmp_path), documents.filter("doc_id = 150")).count() == 101
    )


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, folder, vocabulary):
    with pytest.raises(SettingsError, match="not empty"):
        write_token_store(
            spark.createDataFrame([], DOCUMENTS_SCHEMA), str(folder), vocabulary
        )
    (folder / "dictionary.zdict").write_bytes(b"a dictionary made up for the test")
    with pytest.raises(Exception, match="another dictionary"):
        read_token_store(spark, str(folder)).collect()


def test_dictionary_improves_compression_of_short_documents(
    spark, vocabulary, library_ids, tmp_path
):
    texts = [
        " ".join(random_text(n * k % 97, 6) for k in (1, 3, 7, 11)) for n in range(2000)
    ]
    write_token_store(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA),
        str(tmp_path),
        vocabulary,
    )
    baseline_bytes = sum(
        len(zstandard.compress(np.array(library_ids(t), "<u2").tobytes()))
        for t in texts
    )
    shard_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.tokz"))
    assert shard_bytes - len(texts) * INDEX_ENTRY_DTYPE.itemsize < baseline_bytes / 2


def test_empty_table_yields_empty_store(spark, vocabulary, tmp_path):
    write_token_store(
        spark.createDataFrame([], DOCUMENTS_SCHEMA), str(tmp_path), vocabulary
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    assert fetch_documents(str(tmp_path), spark.range(3).toDF("doc_id")).isEmpty()
