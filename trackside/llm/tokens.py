"""Encode texts as token IDs using a ``tokenizers`` vocabulary file."""

import json
import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trackside.errors import SettingsError
from trackside.llm.arrays import sizes_to_offsets, concat_ranges
from trackside.llm.tasks import WorkerLocal, flat_bytes, configure_arrow_batch_size

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
ENCODE_BATCH_BYTES = 2_500_000
_REMEMBERED_BYTES = 56 * 2**20
_PARTS_PER_BATCH = 512
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Caching encoder that matches the library's IDs but tokenizes each distinct word only once.

    A byte-level tokenizer never merges across the space or newline before a word, or between a
    letter and the punctuation after it. Texts are split at those boundaries, and each segment's
    IDs are cached up to a fixed memory limit. Other tokenizer types receive unsplit texts.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, specials_as_text: bool = False
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._end_id = end_id
        self._opens_word = _word_start_mask(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and offsets for non-null texts, appending the end ID to each."""
        data, text_offsets = flat_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        segments = pc.dictionary_encode(
            _split_at_offsets(data, split_offsets), memory_pool=pa.system_memory_pool()
        )
        slots = self._slots_of(segments.dictionary)
        distinct_ids, distinct_sizes = _gather_lists(*self._ids.arrays(), slots)
        ids, sizes = _gather_lists(
            distinct_ids, sizes_to_offsets(distinct_sizes), segments.indices.to_numpy()
        )
        offsets = sizes_to_offsets(sizes)[np.searchsorted(split_offsets, text_offsets)]
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype(
            "<u4", copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[self._opens_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        is_boundary[spaces] = True
        is_boundary[spaces[data[spaces] == ord("\n")] + 1] = True
        punct = np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A"))) + 1
        is_boundary[
            punct[self._opens_word[data[punct]] & _IS_LETTER[data[punct - 1]]]
        ] = True
        return np.flatnonzero(is_boundary)

    def _slots_of(self, segments: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct segment, encoding any cache misses first."""
        if self._parts.n_bytes + self._ids.n_bytes > _REMEMBERED_BYTES:
            self._forget()
        find_indices = partial(
            pc.index_in, value_set=segments, memory_pool=pa.system_memory_pool()
        )
        slot_to_segment = find_indices(_split_at_offsets(*self._parts.arrays()))
        slots = np.full(len(segments), -1)
        slots[slot_to_segment.drop_null()] = np.flatnonzero(slot_to_segment.is_valid())
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(slot_to_segment) + np.arange(len(cache_misses))
        for start in range(0, len(cache_misses), _PARTS_PER_BATCH):
            self._learn(segments.take(cache_misses[start : start + _PARTS_PER_BATCH]))
        return slots

    def _learn(self, segments: pa.Array) -> None:
        texts = segments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        self._parts.extend(*flat_bytes(segments))
        self._ids.extend(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _forget(self) -> None:
        self._parts, self._ids = _ListBuffer(np.uint8), _ListBuffer(np.uint32)


class _ListBuffer:
    """Short lists stored as flat value and offset buffers that grow in place to avoid copies."""

    def __init__(self, dtype: type):
        self._type = dtype
        self._values = bytearray()
        self._offsets = bytearray(8)

    @property
    def n_bytes(self) -> int:
        return len(self._values) + len(self._offsets)

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the values and offsets. Release them before the next ``extend``."""
        return np.frombuffer(self._values, self._type), np.frombuffer(
            self._offsets, np.int64
        )

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets += (offsets[1:] + len(self._values) // values.itemsize).tobytes()
        self._values += values.tobytes()


class Vocabulary:
    """A tokenizer file and its end-of-document token ID.

    If no path is given, ``DEFAULT_VOCABULARY`` is loaded from ``TOKENIZER_DIR``. The file is
    shipped to the executors. With ``specials_as_text``, special token strings that appear in a
    text are encoded as ordinary text.
    """

    def __init__(
        self,
        path: str | None = None,
        end_id: int = END_ID,
        specials_as_text: bool = False,
    ):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise SettingsError(
                "Give the path of a tokenizer file, or set TOKENIZER_DIR."
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        self.definition = file.read_text(encoding="utf-8")
        self.end_id = end_id
        self.encoder = partial(Encoder, self.definition, end_id, specials_as_text)

    @property
    def id_type(self) -> str:
        """The smallest little-endian NumPy dtype (uint16 or uint32) that fits every token ID."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 2**16 else "<u4"

    def on_workers(self, spark: SparkSession) -> WorkerLocal[Encoder]:
        """Return one encoder per Python worker, so its cache is reused across tasks."""
        configure_arrow_batch_size(spark)
        return WorkerLocal(spark, self.encoder)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _gather_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and the sizes of the lists at ``indices``."""
    starts = offsets.take(indices)
    sizes = offsets.take(indices + 1) - starts
    return values.take(concat_ranges(starts, sizes)), sizes


def _word_start_mask(config: dict) -> np.ndarray:
    """Return a mask of the byte values that allow a split at the preceding space or newline."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    splits_before_words = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or {*t["content"]} & {" ", "\n"} for t in added
        )
    )
    mask = (np.arange(256) > ord(" ")) & splits_before_words
    mask[_WHITESPACE_LEAD_BYTES + [token["content"].encode()[0] for token in added]] = (
        False
    )
    return mask
