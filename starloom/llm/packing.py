"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece is in size class k if a sequence fits k pieces of its length but not k + 1. A class-k
sequence is complete at exactly k pieces, so each partition is packed in a streaming pass, with one
open sequence per class and no shuffle. Only pieces left in open sequences are shuffled afterwards.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import to_record_batch, batch_by_size, iter_rows
from starloom.llm.corpus import text_or_empty
from starloom.llm.tokens import load_encoder, broadcast_tokenizer
from starloom.operators.keyed import union_by_name
from starloom.operators.sizing import repartition_if_small
from starloom.scratch import materialize_measured

ID_BYTES = 4
# Number of partitions whose open sequences are merged into one task at the next level.
POOLED_WORKERS = 256
_ENCODE_BATCH_CHARS = 4 * 2**20
_BATCH_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 64

_PLACEMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "worker": pa.int32(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


@dataclass(frozen=True)
class HarmonicSizeClasses:
    """Size classes for packing pieces into sequences of `capacity` tokens.

    Pieces of up to `capacity / classes` tokens form the last class, which is packed by next fit.
    `min_fill` trades padding against splits: a piece that would fill less than this fraction of
    its slot in a sequence is split at the next class boundary, where it fills a whole slot.
    With `min_fill=0`, documents are split only if they exceed the capacity.
    """

    capacity: int = 2048
    classes: int = 32
    min_fill: float = 0.95

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or not 0 <= self.min_fill <= 1:
            raise ValueError(f"Cannot pack with {self}")

    def class_of(self, length: int) -> int:
        """Return the size class of a piece with `length` tokens."""
        return min(self.capacity // length, self.classes)

    def cuts(self, num_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the (start, length) of each piece that a document is split into."""
        start = 0
        while remaining := num_tokens - start:
            slots = self.capacity // remaining
            keep_whole = slots >= self.classes or slots * remaining >= max(
                self.min_fill * self.capacity, 1
            )
            length = remaining if keep_whole else self.capacity // (slots + 1)
            yield start, length
            start += length

    def fill(
        self, pieces: Iterable[Piece], leftovers: list[Piece]
    ) -> Iterator[list[Piece]]:
        """Yield sequences as they complete, then append the remaining pieces to `leftovers`."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        last_class_tokens = 0
        for piece in pieces:
            size_class = self.class_of(piece.length)
            if size_class == self.classes:
                last_class_tokens += piece.length
                if last_class_tokens > self.capacity:
                    yield open_sequences.pop(size_class)
                    last_class_tokens = piece.length
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class < self.classes:
                yield open_sequences.pop(size_class)
        leftovers.extend(
            piece for sequence in open_sequences.values() for piece in sequence
        )

    def fill_all(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Run `fill`, then pack the leftover pieces by first-fit decreasing."""
        leftovers: list[Piece] = []
        yield from self.fill(pieces, leftovers)
        bins: dict[int, list[Piece]] = defaultdict(list)
        free_tokens = [self.capacity] * len(leftovers)
        for piece in sorted(leftovers, key=lambda piece: -piece.length):
            bin_index = next(
                i for i, free in enumerate(free_tokens) if free >= piece.length
            )
            free_tokens[bin_index] -= piece.length
            bins[bin_index].append(piece)
        yield from bins.values()


def pack_documents(
    docs: DataFrame,
    end_id: int,
    harmonic: HarmonicSizeClasses = HarmonicSizeClasses(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack every token into exactly one piece.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `ids`
    (little-endian uint32), `doc_tokens`, `sequence_id` and `offset` (contiguous from 0).
    Sequence ids are unique but not consecutive. They depend on the partitioning of `docs`, so the
    result is materialized before it is returned to keep it stable if an executor is lost.

    A null or empty text becomes the single token `end_id`. Each row is a separate document, even if
    its id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    schema = from_arrow_schema(_PLACEMENT_SCHEMA)
    placements = texts.mapInArrow(
        partial(_pack_texts, harmonic, tokenizer, end_id), schema
    )

    is_unassigned = col("sequence_id").isNull()
    level_dfs: list[DataFrame] = []
    while True:
        placements, metrics = materialize_measured(
            placements, last_open=F.max(when(is_unassigned, col("worker")))
        )
        level_dfs.append(placements.where(~is_unassigned).drop("worker"))
        if metrics["last_open"] is None:
            return union_by_name(level_dfs)
        num_partitions = metrics["last_open"] // POOLED_WORKERS + 1
        placements = (
            placements.where(is_unassigned)
            .repartitionById(num_partitions, col("worker"))
            .select(*Piece._fields)
            .sortWithinPartitions("doc_id", "start")
            .mapInArrow(
                partial(_pack_leftovers, harmonic, len(level_dfs), num_partitions == 1),
                schema,
            )
        )


def _pack_texts(
    harmonic: HarmonicSizeClasses,
    tokenizer: Broadcast,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_pieces() -> Iterator[Piece]:
        end_bytes = end_id.to_bytes(ID_BYTES, "little")
        for docs in batch_by_size(
            iter_rows(batches),
            lambda doc: len(doc[1]) + _ROW_OVERHEAD_BYTES,
            _ENCODE_BATCH_CHARS,
        ):
            doc_ids, texts = zip(*docs)
            for doc_id, token_ids in zip(
                doc_ids, load_encoder(tokenizer.value).encode(texts)
            ):
                doc_bytes = token_ids.astype("<u4", copy=False).tobytes() + end_bytes
                num_tokens = len(token_ids) + 1
                for start, length in harmonic.cuts(num_tokens):
                    piece_bytes = doc_bytes[
                        start * ID_BYTES : (start + length) * ID_BYTES
                    ]
                    yield Piece(doc_id, start, length, piece_bytes, num_tokens)

    return _assign_sequences(harmonic, iter_pieces(), level=0, is_last=False)


def _pack_leftovers(
    harmonic: HarmonicSizeClasses,
    level: int,
    is_last: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _assign_sequences(
        harmonic, map(Piece._make, iter_rows(batches)), level, is_last
    )


def _assign_sequences(
    harmonic: HarmonicSizeClasses, pieces: Iterable[Piece], level: int, is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Assign sequence ids and offsets within a partition. Both are null for leftover pieces."""
    partition_id = TaskContext.get().partitionId()

    def iter_placements() -> Iterator[tuple]:
        leftovers: list[Piece] = []
        sequences = (
            harmonic.fill_all(pieces) if is_last else harmonic.fill(pieces, leftovers)
        )
        for sequence_id, sequence in enumerate(
            sequences, start=(partition_id << 32) | (level << 28)
        ):
            offset = 0
            for piece in sequence:
                yield piece, sequence_id, offset
                offset += piece.length
        yield from ((piece, None, None) for piece in leftovers)

    for batch in batch_by_size(
        iter_placements(),
        lambda row: len(row[0].ids) + _ROW_OVERHEAD_BYTES,
        _BATCH_BYTES,
    ):
        yield to_record_batch(
            [(*piece, *placement, partition_id) for piece, *placement in batch],
            _PLACEMENT_SCHEMA,
        )
