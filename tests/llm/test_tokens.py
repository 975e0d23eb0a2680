"""Tests that the batch encoder produces the same token IDs as the `tokenizers` library."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.tokens import Encoder

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.<0é語😀\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    " the",
]
FRAGMENTS += ["<|endoftext|>", " <|endoftext|>", "x" * 300]
TEXTS = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), st.text()
)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_encode_matches_library_and_round_trips(encoder, tokenizer, texts):
    encoded = encoder.encode(texts)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoded] == expected
    assert list(map(encoder.decode, encoded)) == texts


def test_encodes_long_runs_of_repeated_characters(encoder, tokenizer):
    text = f"a{' ' * 200_000}b {'c' * 200_000} d"
    assert encoder.encode([text])[0].tolist() == tokenizer.encode(text).ids


def test_other_tokenizer_types_fall_back_to_library():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json).encode(["Two  Words"])[0].tolist() == expected
