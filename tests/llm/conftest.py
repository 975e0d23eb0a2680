"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starloom.llm.tokens import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer():
    """Load the default tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
