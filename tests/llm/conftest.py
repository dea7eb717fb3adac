import pytest
from tokenizers import Tokenizer

from trackside.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
