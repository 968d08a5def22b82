import os

import pytest
from tokenizers import Tokenizer

from cohortml.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that tokenizes a whole text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
