"""The chat template: `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.

Every special token starts with `<|`. Roles and texts are escaped by inserting a backslash between
those two characters, or an extra one if backslashes are already there. This prevents content from
injecting a special token and keeps the escaping reversible.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starloom.llm.tokens import Encoder

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n([^<]*(?:<(?!\\|)[^<]*)*){re.escape(END)}\n"
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class EncodedTurn(NamedTuple):
    """The token ids of a formatted turn and a mask of those included in the training loss."""

    ids: np.ndarray
    loss_mask: np.ndarray


def escape(text: str) -> str:
    """Escape the text so that it contains no special tokens."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_conversation(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into turns."""
    return [
        Turn(_unescape_role(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


class ChatTemplate:
    """Encodes turns as token ids and decodes them. The two special tokens get the first ids after the vocabulary."""

    def __init__(self, encoder: Encoder) -> None:
        self._encoder = encoder
        self.start_id = encoder.size
        self.end_id = encoder.size + 1

    def encode(
        self, turns: Sequence[Turn], train_end_marker: bool = False
    ) -> list[EncodedTurn]:
        """Encode each turn, tokenizing its text separately so that the loss mask aligns exactly."""
        parts = [
            part
            for role, text in turns
            for part in (f"{_escape_role(role)}\n", escape(text))
        ]
        newline_ids, *encoded_parts = self._encoder.encode(["\n", *parts])
        encoded_turns = []
        for turn, header, body in zip(turns, encoded_parts[::2], encoded_parts[1::2]):
            ids = np.concatenate(
                [[self.start_id], header, body, [self.end_id], newline_ids]
            )
            loss_mask = np.zeros(len(ids), bool)
            body_start = 1 + len(header)
            loss_mask[body_start : body_start + len(body) + train_end_marker] = (
                turn.role == TRAINED_ROLE
            )
            encoded_turns.append(EncodedTurn(ids.astype("<i4"), loss_mask))
        return encoded_turns

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, without unescaping it."""
        parts, start = [], 0
        for marker_index in np.flatnonzero(ids >= self.start_id):
            parts += [self._encoder.decode(ids[start:marker_index])]
            parts += [START if ids[marker_index] == self.start_id else END]
            start = marker_index + 1
        return "".join([*parts, self._encoder.decode(ids[start:])])


def _escape_role(role: str) -> str:
    """Escape a role, including its newlines, because the first newline terminates the role."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(
        r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], unescape(role)
    )
