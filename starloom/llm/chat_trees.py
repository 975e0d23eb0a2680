"""Merge conversations into prefix trees so that shared turns are trained on in a single pass.

Sorting conversations by their turn hashes puts them in depth-first order. A task then only needs
to track the path of the previous conversation: the prefix shared with the next one is already in
the tree, and the remaining turns are appended. A hot root (first turn), such as a common system
prompt, is split in that order into size-bounded slices that are distributed across tasks. A
conversation with a unique root is converted to a tree in place, without a second shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    floor,
    get,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import to_record_batch, batch_by_size, iter_rows
from starloom.llm.chat_template import (
    ChatTemplate,
    EncodedTurn,
    Turn,
    parse_conversation,
    unescape,
)
from starloom.llm.corpus import text_or_empty
from starloom.llm.tokens import load_encoder, broadcast_tokenizer
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import OrderedGroups
from starloom.scratch import materialize

MAX_TREE_TOKENS = 32_768
SLICE_BYTES = 2**20
_TURN_OVERHEAD_BYTES = 32
_ENCODE_BATCH_CHARS = 2 * 2**20
_BATCH_TOKENS = 2**19

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_NODE_FIELDS = [
    *_SPAN_FIELDS,
    ("ancestors", pa.list_(pa.struct(_SPAN_FIELDS))),
    ("weight", pa.int32()),
]
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": pa.binary(),
        "position_ids": pa.binary(),
        "loss_mask": pa.binary(),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "conversations": pa.list_(
            pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        "loss_texts": pa.list_(pa.string()),
        "n_tokens": pa.int64(),
    }
)


def build_trees(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = MAX_TREE_TOKENS,
    train_end_marker: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, and return one row per prefix tree.

    - `tree_id`: the id of the tree's first conversation. Each conversation is fully contained in
      exactly one tree.
    - `token_ids`: the tokens of its distinct turns, in depth-first order. `loss_mask` marks the
      assistant's text and, with `train_end_marker`, the end marker that follows it.
    - `position_ids`: each token's position in any conversation that contains it.
    - `nodes`: one per turn. A token in [`start`, `end`) attends to the `ancestors` spans and
      causally within its own node. `weight` is the number of conversations that share the turn.
    - `conversations`: each `conv_id` with the `node` of its last turn.

    Token and position ids are little-endian 32-bit integers and the mask has one byte per token,
    so all three can be read with `numpy.frombuffer`.

    A new tree, which repeats the shared turns, is started before the current one would exceed
    `max_tokens`; a longer conversation is not truncated. Turns are ordered by number (nulls last),
    then by role and text; duplicate rows are kept. A null role or text is treated as empty, and
    null ids form one conversation. Other columns are ignored, and empty input produces no trees.
    The result does not depend on partitioning.
    """
    role_and_text = array(text_or_empty("role"), text_or_empty())
    conversations = _collect_ordered_turns(turns, role_and_text)
    slice_assignments = materialize(
        _assign_shared_root_slices(turns, role_and_text, slice_bytes)
    )
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_shared_root = (
        conversations.join(slice_assignments, "key")
        .repartition(num_partitions, "root", "slice")
        .sortWithinPartitions("root", "slice", "before")
        .select(array("root", "slice").alias("group"), "key.conv_id", "turns")
    )
    # An anti join would be pushed below the aggregation, so the two branches could not share it.
    with_unique_root = (
        conversations.join(slice_assignments, "key", "left")
        .where(isnull("root"))
        .select(array("key.conv_id").alias("group"), "key.conv_id", "turns")
    )

    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_file)
    build_batches = partial(
        _build_tree_batches, tokenizer, max_tokens, train_end_marker
    )
    return with_shared_root.union(with_unique_root).mapInArrow(
        build_batches, from_arrow_schema(_TREE_SCHEMA)
    )


def read_conversations(
    trees: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode each conversation from the trees alone, using the attention spans of its last token.

    Returns one row per conversation: `conv_id`, `tree_id`, the `formatted` text, the `turns` parsed
    from it, the unescaped `loss_texts` selected by the loss mask, and `n_tokens`, which is derived
    from the last position id.
    """
    tokenizer = broadcast_tokenizer(trees.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(load_encoder(tokenizer.value))
        decoded_rows = (
            row for tree in iter_rows(batches) for row in _decode_tree(template, tree)
        )
        for rows in batch_by_size(decoded_rows, itemgetter(-1), _BATCH_TOKENS):
            yield to_record_batch(rows, _CONVERSATION_SCHEMA)

    return trees.select(*_TREE_SCHEMA.names).mapInArrow(
        decode_batches, from_arrow_schema(_CONVERSATION_SCHEMA)
    )


class _PrefixTreeBuilder:
    """Incrementally builds a prefix tree, tracking the path of the last conversation added."""

    def __init__(self) -> None:
        self.tokens = 0
        self._turns: list[EncodedTurn] = []
        self._positions: list[np.ndarray] = []
        self._nodes: list[dict] = []
        self._conversations: list[tuple[int | None, int]] = []
        self._path: list[tuple[Turn, int]] = []

    def shared(self, turns: Sequence[Turn]) -> int:
        """Count the leading turns that match the current path, comparing values, not hashes."""
        return sum(
            takewhile(bool, (new == old for new, (old, _) in zip(turns, self._path)))
        )

    def add(
        self, conv_id: int | None, turns: Sequence[Turn], suffix: Sequence[EncodedTurn]
    ) -> None:
        """Add a conversation. `suffix` holds the encoded turns that follow its shared prefix."""
        prefix_length = len(turns) - len(suffix)
        del self._path[prefix_length:]
        for turn, encoded in zip(turns[prefix_length:], suffix):
            ancestors = (
                _attention_spans(self._nodes[self._path[-1][1]]) if self._path else []
            )
            offset = sum(span["end"] - span["start"] for span in ancestors)
            start, self.tokens = self.tokens, self.tokens + len(encoded.ids)
            self._path.append((turn, len(self._nodes)))
            self._nodes.append(
                dict(start=start, end=self.tokens, ancestors=ancestors, weight=0)
            )
            self._turns.append(encoded)
            self._positions.append(
                np.arange(offset, offset + len(encoded.ids), dtype="<i4")
            )
        for _, node_index in self._path:
            self._nodes[node_index]["weight"] += 1
        self._conversations.append((conv_id, self._path[-1][1]))

    def row(self) -> tuple:
        """Return the tree as a row matching `_TREE_SCHEMA`."""
        ids, loss_mask = map(b"".join, zip(*self._turns))
        tree_id = self._conversations[0][0]
        positions = b"".join(self._positions)
        return tree_id, ids, positions, loss_mask, self._nodes, self._conversations


def _attention_spans(node: dict) -> list[dict]:
    """Return the token spans of a node and its ancestors, merging adjacent spans."""
    spans, start = node["ancestors"], node["start"]
    if spans and spans[-1]["end"] == start:
        spans, start = spans[:-1], spans[-1]["start"]
    return [*spans, {"start": start, "end": node["end"]}]


def _collect_ordered_turns(turns: DataFrame, value: Column) -> DataFrame:
    """Group by conversation `key` and collect each turn's `value` into an ordered `turns` array."""
    key = struct(col("conv_id").cast("long").alias("conv_id")).alias("key")
    ordered = sort_array(
        collect_list(struct(isnull("turn"), "turn", value.alias("value")))
    )
    return turns.groupBy(key).agg(ordered["value"].alias("turns"))


def _assign_shared_root_slices(
    turns: DataFrame, role_and_text: Column, slice_bytes: int
) -> DataFrame:
    """Assign a `slice` to each conversation that shares its `root` with another. `before` is its
    byte offset within that root in depth-first order. Only hashes and sizes are shuffled.
    """
    size = (
        octet_length(array_join(role_and_text, "")).cast("long") + _TURN_OVERHEAD_BYTES
    )
    summaries = _collect_ordered_turns(
        turns, struct(xxhash64(role_and_text).alias("hash"), size.alias("size"))
    )
    summaries = summaries.select(
        "key",
        get("turns.hash", 0).alias("root"),
        col("turns.hash").alias("path"),
        aggregate("turns.size", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "size"
        ),
    )
    ordered = OrderedGroups.slicing_hot(summaries, ["root"], ["path", "key"])
    shared_roots = (
        ordered.rows.groupBy("root").count().where("count > 1").select("root")
    )
    with_offsets = ordered.with_preceding(sums={"before": col("size")}).rows
    return lookup_join(
        with_offsets, shared_roots, ["root"], "left_semi", keys_as_in=ordered.rows
    ).select("key", "root", "before", floor(col("before") / slice_bytes).alias("slice"))


def _build_tree_batches(
    tokenizer: Broadcast,
    max_tokens: int,
    train_end_marker: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_conversations() -> Iterator[tuple]:
        for rows in batch_by_size(
            iter_rows(batches), _estimate_conversation_chars, _ENCODE_BATCH_CHARS
        ):
            template = ChatTemplate(load_encoder(tokenizer.value))
            distinct_turns = list(
                {Turn(*turn) for *_, raw_turns in rows for turn in raw_turns}
            )
            encoded_by_turn = dict(
                zip(distinct_turns, template.encode(distinct_turns, train_end_marker))
            )
            for group, conv_id, raw_turns in rows:
                turns = [Turn(*turn) for turn in raw_turns]
                yield group, conv_id, turns, [encoded_by_turn[turn] for turn in turns]

    def iter_trees() -> Iterator[_PrefixTreeBuilder]:
        for _, conversations in groupby(encode_conversations(), key=itemgetter(0)):
            tree = _PrefixTreeBuilder()
            for _, conv_id, turns, encoded in conversations:
                suffix = encoded[tree.shared(turns) :]
                added_tokens = sum(len(turn.ids) for turn in suffix)
                if (
                    tree.tokens
                    and added_tokens
                    and tree.tokens + added_tokens > max_tokens
                ):
                    yield tree
                    tree, suffix = _PrefixTreeBuilder(), encoded
                tree.add(conv_id, turns, suffix)
            yield tree

    for tree_batch in batch_by_size(
        iter_trees(), lambda tree: tree.tokens, _BATCH_TOKENS
    ):
        yield to_record_batch([tree.row() for tree in tree_batch], _TREE_SCHEMA)


def _estimate_conversation_chars(conversation: tuple) -> int:
    return sum(
        len(role) + len(text) + _TURN_OVERHEAD_BYTES for role, text in conversation[-1]
    )


def _decode_tree(template: ChatTemplate, tree: tuple) -> Iterator[tuple]:
    tree_id, token_ids, position_ids, loss_mask, nodes, conversations = tree
    token_arrays = np.frombuffer(token_ids, "<i4"), np.frombuffer(loss_mask, bool)
    positions = np.frombuffer(position_ids, "<i4")
    for conversation in conversations:
        spans = [
            slice(span["start"], span["end"])
            for span in _attention_spans(nodes[conversation["node"]])
        ]
        ids, mask = (
            np.concatenate([values[span] for span in spans]) for values in token_arrays
        )
        # A conversation starts with a marker, so the odd-indexed runs of the mask are trained on.
        boundaries = [
            0,
            *(np.flatnonzero(mask[1:] != mask[:-1]) + 1).tolist(),
            len(ids),
        ]
        runs = [template.decode(ids[start:end]) for start, end in pairwise(boundaries)]
        formatted = "".join(runs)
        loss_texts = list(map(unescape, runs[1::2]))
        n_tokens = int(positions[spans[-1].stop - 1]) + 1
        yield conversation["conv_id"], tree_id, formatted, parse_conversation(
            formatted
        ), loss_texts, n_tokens
