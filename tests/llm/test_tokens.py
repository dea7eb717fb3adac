import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from trackside.errors import SettingsError
from trackside.llm import tokens
from trackside.llm.tokens import Vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'sa1.,<é\u00a0\u2003\u3000\u0085\x1c\u1680",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
]


def encode_to_lists(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder()


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encode_to_lists(encoder, texts) == list(map(library_ids, texts))


def test_token_ids_are_correct_when_cache_is_full(vocabulary, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    encoder = vocabulary.encoder()
    for text in (random_text(seed % 3, 60) for seed in range(8)):
        assert encode_to_lists(encoder, [text]) == [library_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = Vocabulary(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 49407
    )
    texts = EDGE_CASE_TEXTS[1:]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 49407] for text in texts
    ]
    assert encode_to_lists(vocabulary.encoder(), texts) == expected


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = Vocabulary(end_id=50256, specials_as_text=True).encoder()
    assert encode_to_lists(encoder, ["a <|endoftext|> b"])[0].count(50256) == 1


def test_unset_tokenizer_dir_raises_settings_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SettingsError, match="TOKENIZER_DIR"):
        Vocabulary()
