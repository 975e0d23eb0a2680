"""Tests that harmonic bin packing places each token once, in full sequences of one size class."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import packing, queries
from starloom.llm.packing import HarmonicSizeClasses, Piece, pack_documents
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import read_rows, supplied


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting contiguous pieces within the capacity."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def make_pieces(*lengths):
    return [
        Piece(doc_id, 0, length, b"", length) for doc_id, length in enumerate(lengths)
    ]


def test_class_k_sequence_is_complete_at_k_pieces():
    leftover_pieces = []
    pieces = make_pieces(7, 5, 4, 3, 6, 4, 3, 3, 2, 4, 2, 5)
    complete_sequences = list(
        HarmonicSizeClasses(capacity=12, classes=4).fill(pieces, leftover_pieces)
    )
    lengths = [[piece.length for piece in sequence] for sequence in complete_sequences]
    assert lengths == [[7], [5, 6], [4, 4, 4], [3, 3, 3, 2]]
    assert sorted(piece.length for piece in leftover_pieces) == [2, 5]


def test_splits_only_lengths_over_capacity_or_below_min_fill():
    assert list(HarmonicSizeClasses(min_fill=0).cuts(5596)) == [
        (0, 2048),
        (2048, 2048),
        (4096, 1500),
    ]
    assert list(HarmonicSizeClasses().cuts(2000)) == [(0, 2000)]
    assert list(HarmonicSizeClasses().cuts(1530)) == [(0, 1024), (1024, 506)]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70),
    st.integers(1, 9),
    st.floats(0, 1),
    st.lists(st.integers(1, 300)),
)
def test_pieces_are_packed_exactly_once_within_capacity(
    capacity, num_classes, min_fill, lengths
):
    size_classes = HarmonicSizeClasses(capacity, num_classes, min_fill)
    pieces = make_pieces(
        *[
            piece_length
            for length in lengths
            for _, piece_length in size_classes.cuts(length)
        ]
    )
    sequences = list(size_classes.fill_all(pieces))
    assert sum(piece.length for piece in pieces) == sum(lengths)
    assert sorted(piece for sequence in sequences for piece in sequence) == pieces
    assert all(
        0 < sum(piece.length for piece in sequence) <= capacity
        for sequence in sequences
    )


def test_edge_case_rows_round_trip_across_multiple_pools(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "POOLED_WORKERS", 2)
    rows = [
        *[(n, prose(n, n)) for n in range(90)],
        (90, prose(1, 30_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    size_classes = HarmonicSizeClasses(capacity=64, classes=8)
    pieces = pack_documents(
        documents(spark, rows).repartition(5), 1, size_classes
    ).collect()

    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "").ids, 1]
        expected.update(
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert sum(length < 48 for length in get_sequence_lengths(pieces, 64)) <= 2


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), 1).collect() == []


def test_rejects_zero_capacity():
    with pytest.raises(ValueError):
        HarmonicSizeClasses(capacity=0)


def test_preserves_token_ids_with_low_padding_on_supplied_dataset(spark, tokenizer):
    data_dir = supplied("sf0.001")
    token_ids = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 1], "<u4")
        for doc in read_rows(data_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = get_sequence_lengths(pieces, 2048)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.97 * 2048 * len(lengths)
    )
