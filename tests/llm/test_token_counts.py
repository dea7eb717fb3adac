import random

import numpy as np
import pytest

from tests.llm.corpus import sort_rows, collect_sorted_tuples
from trackside.llm.token_counts import count_tokens, length_histogram

EOS_TOKEN_ID = 256


def reference_token_counts(file_name: str, ids: list[int]) -> list[tuple]:
    documents, start = [], 0
    for end, token in enumerate(ids, 1):
        if token == EOS_TOKEN_ID or end == len(ids):
            documents.append(
                (file_name, len(documents), start, end - start, token == EOS_TOKEN_ID)
            )
            start = end
    return documents


@pytest.mark.parametrize(
    ("id_type", "block_bytes"), [("<u2", 2), ("<u2", 15), ("<u4", 64), ("<u4", 2**20)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_type, block_bytes
):
    rng = random.Random(3)
    ids_by_file = {
        "mixed 50%.bin": rng.choices([0, 1, 257, EOS_TOKEN_ID], [5, 5, 5, 1], k=500),
        "only_ends.bin": [EOS_TOKEN_ID] * 9,
        "no_end.bin": [1, 0] * 40,
        "long.bin": [7] * 900 + [EOS_TOKEN_ID, EOS_TOKEN_ID, 7],
        "empty.bin": [],
    }
    for name, ids in ids_by_file.items():
        np.array(ids, id_type).tofile(tmp_path / name)
    (tmp_path / "notes.txt").write_text("not tokens")
    counts = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, id_type, block_bytes=block_bytes
    )
    actual = [(path.rpartition("/")[2], *rest) for path, *rest in counts.collect()]
    expected = [
        row
        for name, ids in ids_by_file.items()
        for row in reference_token_counts(name, ids)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_histogram_buckets_lengths_by_powers_of_two(spark, tmp_path):
    np.array(
        [EOS_TOKEN_ID, 1, EOS_TOKEN_ID, 1, 1, EOS_TOKEN_ID, 1, 1, 1, 1], "<u2"
    ).tofile(tmp_path / "a.bin")
    histogram = length_histogram(count_tokens(spark, str(tmp_path), EOS_TOKEN_ID))
    assert collect_sorted_tuples(histogram) == [
        (1, 1, 1, 0),
        (2, 2, 5, 0),
        (4, 1, 4, 1),
    ]


def test_empty_directory_truncated_file_and_out_of_range_separator(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).isEmpty()
    (tmp_path / "torn.bin").write_bytes(b"\x00\x01\x02")
    with pytest.raises(Exception, match="torn.bin does not hold a whole number"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, str(tmp_path), 70_000)
