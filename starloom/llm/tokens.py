"""Batch tokenization using a `tokenizers` definition file.

Byte-level BPE never merges across a word's leading space. For these vocabularies, the words in a
batch are deduplicated and encoded once with the faster `tiktoken`, and the token ids are copied to
each occurrence. Words ineligible for this fast path and all other vocabularies fall back to
`tokenizers`. Both paths produce the same ids.
"""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.arrays import lengths_to_offsets, concat_ranges
from starloom.llm.workers import ship_package

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible UTF-8 lead bytes of a Unicode whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Longer words are rare and cause backtracking in `tiktoken`.
MAX_FAST_PATH_WORD_LENGTH = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of a tokenizer file, defaulting to the one in `TOKENIZER_DIR`."""
    ship_package(spark)
    tokenizer_file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer JSON definition, cached per worker process."""
    return Encoder(definition)


class Encoder:
    """Batch version of `tokenizer.encode(text, add_special_tokens=False).ids`; never truncates."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()

        config = json.loads(definition)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = [token.encode() for token in added_tokens]
        self._quick = None
        if _is_plain_byte_level(config):
            ranks = _byte_ranks(config["model"]["vocab"], self._added)
            self._quick = tiktoken.Encoding(
                "words",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
            self._opens_word = np.ones(256, bool)
            self._opens_word[
                [*WHITESPACE_LEAD_BYTES, *(token[0] for token in self._added)]
            ] = False

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return a uint32 array of token ids for each text."""
        if self._quick is None or not any(texts):
            return [np.array(ids, np.uint32) for ids in self._encode_each(texts)]

        utf8_texts = [text.encode() for text in texts]
        text_offsets = lengths_to_offsets(list(map(len, utf8_texts)))
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)

        dict_encoded = words.dictionary_encode()
        ids, starts, lengths = self._encode_words(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        id_offsets = lengths_to_offsets(lengths[indices])[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.split(
            ids[concat_ranges(starts[indices], lengths[indices])], id_offsets[1:-1]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. The ids must start and end on character boundaries."""
        if self._quick is not None:
            return self._quick.decode(ids.tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_each(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and length in it."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        sizes = np.diff(offsets)
        first_byte = data[offsets[:-1]]
        second_byte = data[offsets[:-1] + (sizes > 1)]
        fast_mask = (
            (first_byte == ord(" "))
            & self._opens_word[second_byte]
            & (sizes <= MAX_FAST_PATH_WORD_LENGTH)
        )
        for token in self._added:
            fast_mask &= ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )

        fast_text = data[: offsets[-1]][np.repeat(fast_mask, sizes)].tobytes().decode()
        fast_ids = self._quick.encode_to_numpy(fast_text, disallowed_special=())
        fast_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[fast_ids]),
            lengths_to_offsets(sizes[fast_mask]),
        )
        fallback_id_lists = self._encode_each(
            [word.decode() for word in words.filter(~fast_mask).to_pylist()]
        )
        fallback_offsets = len(fast_ids) + lengths_to_offsets(
            list(map(len, fallback_id_lists))
        )

        starts, lengths = np.empty((2, len(words)), np.int64)
        starts[fast_mask], lengths[fast_mask] = fast_offsets[:-1], np.diff(fast_offsets)
        starts[~fast_mask], lengths[~fast_mask] = fallback_offsets[:-1], np.diff(
            fallback_offsets
        )
        fallback_ids = np.fromiter(chain.from_iterable(fallback_id_lists), np.uint32)
        return np.concatenate([fast_ids, fallback_ids]), starts, lengths


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer is byte-level BPE with ids in merge order and no extra steps."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def _byte_ranks(
    vocabulary: dict[str, int], added_tokens: Sequence[bytes]
) -> dict[bytes, int]:
    """Map each token's raw bytes to its rank, excluding added tokens.

    The vocabulary stores printable bytes as is and all other bytes as code points from 256 up.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=256)
    )
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token.encode() not in added_tokens
    }
