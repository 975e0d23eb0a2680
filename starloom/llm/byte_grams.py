"""Byte-level n-grams of UTF-8 text, each packed into one big-endian integer.

Bytes need no vocabulary or word boundaries, so they work for any script, and up to seven fit into a
64-bit key without hashing. Each text is padded with two sentinel bytes that never occur in UTF-8.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, batch_by_size

MAX_ORDER = 7
BEGIN, END = b"\xfe", b"\xff"
# Texts are processed in chunks of about this many bytes, regardless of their length.
CHUNK_BYTES = 2**20


class NgramChunk(NamedTuple):
    """N-grams in contiguous runs. The run at offset `starts[i]` belongs to the text at index `owners[i]`."""

    grams: np.ndarray
    starts: np.ndarray
    owners: np.ndarray


def iter_ngram_chunks(texts: Iterable[bytes], order: int) -> Iterator[NgramChunk]:
    """Yield chunks with one n-gram per byte of each text, plus one for its end marker."""
    overlap = order - 1

    def iter_segments() -> Iterator[tuple[int, bytes]]:
        for text_index, text in enumerate(texts):
            padded = BEGIN * overlap + text + END
            for start in range(0, len(text) + 1, CHUNK_BYTES):
                yield text_index, padded[start : start + CHUNK_BYTES + overlap]

    for batch in batch_by_size(
        iter_segments(), lambda segment: len(segment[1]), CHUNK_BYTES
    ):
        text_indices, segments = zip(*batch)
        offsets = lengths_to_offsets(list(map(len, segments)))
        data = b"".join([bytes(7), *segments])
        sliding_windows = np.ndarray(offsets[-1], ">i8", data, strides=(1,))
        is_complete = np.ones(offsets[-1], bool)
        is_complete[offsets[:-1, None] + np.arange(overlap)] = False
        grams = (sliding_windows & (256**order - 1))[is_complete]
        yield NgramChunk(
            grams,
            offsets[:-1] - overlap * np.arange(len(segments)),
            np.array(text_indices),
        )
