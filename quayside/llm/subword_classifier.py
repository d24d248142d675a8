"""A language classifier: a linear softmax over averaged embeddings of hashed subwords.

The design follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
Averaging discards text length, so the softmax is calibrated with a temperature that decreases
with the number of subwords. The temperature is fitted on held-out examples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

MAX_SUBWORD_CHARS = 4
BUCKET_BITS = 16
DIMENSIONS = 16

# Number of characters processed at a time during subword extraction, regardless of word length.
SLICE_CHARS = 1 << 18


@dataclass(frozen=True)
class SGDConfig:
    """Stochastic gradient descent hyperparameters. The learning rate decays linearly to zero."""

    epochs: int = 3
    min_steps: int = 400
    batch_size: int = 32
    rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A trained language classifier.

    Logits are scaled by ``scale * n_subwords ** power``. Predictions that score below
    ``threshold`` should be rejected.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    power: float = 0.0
    threshold: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each text's most likely language and its calibrated probability."""
        probabilities = self._calibrated(*self._logits(texts))
        return probabilities.argmax(axis=1), probabilities.max(axis=1)

    def calibrate(
        self, texts: pa.Array, labels: np.ndarray, precision: float
    ) -> Classifier:
        """Fit the temperature and the lowest threshold that achieves the target ``precision``."""
        if not len(labels):
            return self
        logits, n_subwords = self._logits(texts)

        def log_loss(model: Classifier) -> float:
            label_probabilities = model._calibrated(logits, n_subwords)[
                np.arange(len(labels)), labels
            ]
            return -np.log(label_probabilities + 1e-12).sum()

        grid = product(np.geomspace(0.02, 2, 21), np.linspace(0, 1, 6))
        best_model = min(
            (replace(self, scale=scale, power=power) for scale, power in grid),
            key=log_loss,
        )
        probabilities = best_model._calibrated(logits, n_subwords)
        confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
        is_correct = (probabilities.argmax(axis=1) == labels)[confidence_order]
        valid_cutoffs = np.flatnonzero(
            np.cumsum(is_correct) >= precision * np.arange(1, len(labels) + 1)
        )
        n_accepted = valid_cutoffs[-1] + 1 if len(valid_cutoffs) else 0
        if n_accepted == len(labels):
            return replace(best_model, threshold=0.5)
        max_rejected_score = probabilities[confidence_order[n_accepted]].max()
        return replace(best_model, threshold=float(np.nextafter(max_rejected_score, 1)))

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and subword count.

        Each distinct word is embedded once. A text's embedding is the sum of its word vectors
        divided by its subword count.
        """
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        word_vectors = np.zeros((DIMENSIONS + 1, len(words.dictionary)))
        embedding_table = np.vstack(
            [self.embeddings.T, np.ones(len(self.embeddings), np.float32)]
        )
        for word_indices, buckets in extract_subwords(words.dictionary):
            run_starts = np.flatnonzero(is_run_start(word_indices))
            sums = [
                np.add.reduceat(row.take(buckets), run_starts)
                for row in embedding_table
            ]
            word_vectors[:, word_indices[run_starts]] += np.stack(sums)

        word_ids = words.indices.to_numpy().astype(np.intp)
        text_starts = lengths_to_offsets(word_lists.value_lengths().to_numpy())[:-1]
        *sums, n_subwords = (
            np.add.reduceat(row.take(word_ids), text_starts) for row in word_vectors
        )
        return (np.stack(sums) / np.maximum(n_subwords, 1)).T @ self.weights, n_subwords

    def _calibrated(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.scale * n_subwords[:, None] ** self.power)


def extract_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text index, hash bucket) for character n-grams, with word boundaries."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")
    text_indices = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(normalized).to_numpy() + 1)
    )
    joined = (
        " "
        + " ".join(normalized.to_numpy(zero_copy_only=False))
        + " " * MAX_SUBWORD_CHARS
    )
    for start in range(0, len(text_indices), SLICE_CHARS):
        size = min(SLICE_CHARS, len(text_indices) - start)
        text_slice = joined[start : start + size + MAX_SUBWORD_CHARS]
        code_points = np.frombuffer(text_slice.encode("utf-32-le"), "<u4")
        is_letter = code_points != ord(" ")
        buckets = np.empty((size, MAX_SUBWORD_CHARS), np.intp)
        is_valid = np.empty(buckets.shape, bool)
        hashes = np.zeros(size, np.uint64)
        is_within_word = True
        has_letter = False
        for offset in range(MAX_SUBWORD_CHARS):
            hashes = mix64(hashes + code_points[offset : offset + size])
            has_letter = has_letter | is_letter[offset : offset + size]
            if offset > 1:
                is_within_word = (
                    is_within_word & is_letter[offset - 1 : offset - 1 + size]
                )
            buckets[:, offset], is_valid[:, offset] = (
                hashes >> (64 - BUCKET_BITS),
                has_letter & is_within_word,
            )
        yield np.repeat(
            text_indices[start : start + size], is_valid.sum(axis=1)
        ), buckets[is_valid]


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    languages: Sequence[str],
    config: SGDConfig = SGDConfig(),
) -> Classifier:
    """Train with minibatch SGD on cross-entropy loss. Embeddings of unseen subwords stay zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(size=(DIMENSIONS, len(languages))).astype(np.float32)
    text_indices, buckets = (
        np.concatenate(column) for column in zip(*extract_subwords(texts), strict=True)
    )
    n_subwords = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(n_subwords)
    nonempty_indices = np.flatnonzero(n_subwords)

    n_steps = max(
        config.min_steps, config.epochs * len(nonempty_indices) // config.batch_size
    )
    for step in range(n_steps if len(nonempty_indices) else 0):
        batch = rng.choice(nonempty_indices, config.batch_size)
        features = buckets[concat_ranges(starts[batch], n_subwords[batch])]
        counts = n_subwords[batch, None]
        hidden = (
            np.add.reduceat(
                embeddings[features], lengths_to_offsets(n_subwords[batch])[:-1]
            )
            / counts
        )
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        errors *= config.rate * (1 - step / n_steps)
        updates = np.repeat(
            (errors @ weights.T / counts).astype(np.float32), n_subwords[batch], axis=0
        )
        flat_indices = features[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
        np.subtract.at(
            embeddings.reshape(-1), flat_indices.reshape(-1), updates.reshape(-1)
        )
        weights -= hidden.T @ errors / len(batch)
    return Classifier(languages, embeddings, weights)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
