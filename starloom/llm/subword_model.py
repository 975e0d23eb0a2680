"""A fastText-style text classifier (Joulin et al., 2017): mean-pooled embeddings of hashed subwords
and a linear softmax layer, trained with stochastic gradient descent."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import regex

BUCKET_BITS = 18
DIMENSIONS = 16
LONGEST_SUBWORD = 4
# Each embedding gets only a fraction of an example's gradient, so it needs a higher learning rate.
EMBEDDING_LEARNING_RATE = 4.0
OUTPUT_LEARNING_RATE = 0.02
MIN_UPDATES = 5000
# Never accept a prediction that is more likely to be wrong than right.
MIN_ACCEPTED_SCORE = 0.5

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASHED_WORDS = 50_000
_INVERSE_TEMPERATURE_GRID = np.geomspace(0.25, 8, 16)
_HALF_SATURATION_GRID = (0, 10, 30, 100, 300)


class Subwords(NamedTuple):
    """Sparse features of a text: its distinct subword hash buckets and the count for each."""

    buckets: np.ndarray
    counts: np.ndarray


def tokenize_words(text: str) -> list[str]:
    """Split a text in any script into lowercase words."""
    return _WORD_PATTERN.findall(text.lower())


def subwords(words: Sequence[str]) -> Subwords:
    """Hash and count the character n-grams (lengths 1 to 4) of each space-padded word."""
    if len(words) > _HASHED_WORDS:
        totals = np.zeros(2**BUCKET_BITS, np.float32)
        for start in range(0, len(words), _HASHED_WORDS):
            buckets, counts = subwords(words[start : start + _HASHED_WORDS])
            totals[buckets] += counts
        return Subwords(np.flatnonzero(totals).astype(np.int32), totals[totals > 0])

    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    is_letter = code_points != ord(" ")
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = [hashes[is_letter]]
    within_word = np.ones(len(code_points) - 1, bool)
    for length in range(2, LONGEST_SUBWORD + 1):
        hashes = (
            (hashes[:-1] >> 15) ^ hashes[:-1] ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[within_word])
        within_word = within_word[:-1] & is_letter[length - 1 : -1]
    buckets, counts = np.unique(
        np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS), return_counts=True
    )
    return Subwords(buckets.astype(np.int32), counts.astype(np.float32))


Example = tuple[Subwords, int]


@dataclass(frozen=True)
class SubwordModel:
    """Model weights (a fixed 16 MB) and calibration parameters.

    A mean over few subwords is noisy, so the logits of a text with n subwords are scaled by
    `sharpness * n / (n + half_trust)`. Callers should reject predictions scoring below `min_score`.
    """

    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    min_score: float = MIN_ACCEPTED_SCORE

    @classmethod
    def train(
        cls, examples: Sequence[Example], classes: int, epochs: int, seed: int
    ) -> "SubwordModel":
        """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero.

        Embeddings are initialized to zero, so unseen subwords do not favour any class.
        """
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
        output = rng.normal(0, 0.5, (DIMENSIONS, classes)).astype(np.float32)
        epochs = max(epochs, math.ceil(MIN_UPDATES / len(examples)))
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for step, example_index in enumerate(order):
            (buckets, counts), label = examples[example_index]
            frequencies = counts / counts.sum()
            vectors = embeddings.take(buckets, axis=0)
            mean_embedding = frequencies @ vectors
            gradient = _softmax(mean_embedding @ output)
            gradient[label] -= 1
            gradient *= 1 - step / len(order)
            embeddings[buckets] = vectors - np.outer(
                frequencies, EMBEDDING_LEARNING_RATE * (output @ gradient)
            )
            output -= np.outer(OUTPUT_LEARNING_RATE * mean_embedding, gradient)
        return cls(embeddings, output)

    def calibrated(
        self, examples: Sequence[Example], precision: float
    ) -> "SubwordModel":
        """Fit the logit scaling to held-out examples by maximum likelihood, then set `min_score`
        to the lowest threshold that achieves `precision`, floored at `MIN_ACCEPTED_SCORE`.
        """
        if not examples:
            return self
        logits, subword_counts = self._logits([features for features, _ in examples])
        labels = np.array([label for _, label in examples])

        def log_likelihood(model: SubwordModel) -> float:
            label_probs = model._scaled(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            return np.log(label_probs.clip(min=1e-12)).sum()

        grid = product(_INVERSE_TEMPERATURE_GRID.tolist(), _HALF_SATURATION_GRID)
        best_model = max(
            (replace(self, sharpness=a, half_trust=b) for a, b in grid),
            key=log_likelihood,
        )
        probs = best_model._scaled(logits, subword_counts)
        confidence_order = np.argsort(-probs.max(axis=1))
        is_correct = (probs.argmax(axis=1) == labels)[confidence_order]
        meets_precision = np.cumsum(is_correct) >= precision * np.arange(
            1, len(is_correct) + 1
        )
        threshold = probs.max(axis=1)[confidence_order][meets_precision].min(
            initial=np.inf
        )
        return replace(best_model, min_score=max(float(threshold), MIN_ACCEPTED_SCORE))

    def probabilities(self, text: Subwords) -> np.ndarray:
        """Return the calibrated class probabilities. `text` must have at least one subword."""
        return self._scaled(*self._logits([text]))[0]

    def _logits(self, texts: Sequence[Subwords]) -> tuple[np.ndarray, np.ndarray]:
        embedding_sums = np.array(
            [text.counts @ self.embeddings.take(text.buckets, 0) for text in texts]
        )
        subword_counts = np.array([[text.counts.sum()] for text in texts], np.float64)
        return embedding_sums @ self.output / subword_counts, subword_counts

    def _scaled(self, logits: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_trust))
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
