import os

import pytest
from tokenizers import Tokenizer

from eventlayers.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that converts a full text to token IDs in a single `Tokenizer.encode` call."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
