import pytest
from tokenizers import Tokenizer

from starmart.llm.tokenizing import resolve_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_file():
    return resolve_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a function that encodes a whole text into reference token ids with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
