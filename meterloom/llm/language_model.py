"""NumPy language classifier: averaged embeddings of hashed character n-grams, followed by a linear softmax layer.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). An extra noise class, trained on
random n-grams, absorbs the probability mass of out-of-distribution texts.
"""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterloom.llm.tasks import Columns
from meterloom.llm.words import (
    SPACE,
    Words,
    flatten_bytes,
    build_byte_table,
    mix64,
    concat_ranges,
    hash_ngrams,
)

UNDETERMINED = "und"

_LETTER_BYTE_TABLE = build_byte_table(rb"[^A-Za-z\x80-\xFF]", lower_case=True)
_NGRAM_LENGTHS = (1, 2, 3, 4)
_MIN_STEPS = 3000


class Example(NamedTuple):
    """A training example: class label, distinct subword buckets and the count for each bucket."""

    label: int
    buckets: np.ndarray
    counts: np.ndarray


class Subwords:
    """Hashed character n-grams of the space-padded words in a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array, n_buckets: int):
        self.words = Words(pc.utf8_lower(texts), _LETTER_BYTE_TABLE)
        encoded_words = self.words.dictionary()
        self._word_types = encoded_words.indices.to_numpy()
        vocab_text = " " + flatten_bytes(encoded_words.dictionary)[0].tobytes().decode()
        characters = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )

        space_offsets = np.flatnonzero(characters == SPACE)
        max_lengths = (
            np.repeat(space_offsets[1:], np.diff(space_offsets))
            - np.arange(len(characters) - 1)
            + 1
        )
        valid_mask = max_lengths[:, None] >= np.array(_NGRAM_LENGTHS)
        valid_mask[space_offsets[:-1], 0] = False
        characters = mix64(characters)
        hashes = np.stack(
            [
                hash_ngrams(characters, length)[:-1].astype(np.uint32)
                for length in _NGRAM_LENGTHS
            ],
            axis=1,
        )
        self._buckets = (hashes[valid_mask] % np.uint32(n_buckets)).astype(np.intp)
        self._starts = np.append(0, np.cumsum(valid_mask.sum(axis=1)))[space_offsets]

    def bag(self, first_word: int, end_word: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets and their counts for the words in ``[first_word, end_word)``."""
        word_ids = self._word_types[first_word:end_word]
        starts = self._starts[word_ids]
        return np.unique(
            self._buckets[concat_ranges(starts, self._starts[word_ids + 1] - starts)],
            return_counts=True,
        )

    def counts(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return self._per_text(np.diff(self._starts))

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum ``bucket_values`` over the subwords of each text."""
        return self._per_text(
            np.add.reduceat(bucket_values.take(self._buckets), self._starts[:-1])
        )

    def _per_text(self, vocab_values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.words.counts))
        has_words = self.words.counts > 0
        totals[has_words] = np.add.reduceat(
            vocab_values.take(self._word_types), self.words.first[:-1][has_words]
        )
        return totals


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier whose size is determined by its configuration.

    Attributes:
        languages: class labels, excluding the final noise class.
        embeddings: matrix of shape (dimensions, buckets).
        weights: matrix of shape (classes, dimensions + 1), with the biases in the last column.
        sharpness: calibration parameters ``(a, b)``. Logits are scaled by ``a * n ** b`` for a text of n subwords,
            since longer texts justify higher confidence.
        min_score: texts are rejected if the top language's probability is below this threshold.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: tuple[float, float]
    min_score: float

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text. Texts must be non-null, valid UTF-8."""
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "rejected": ~has_letter,
            }
        subwords = Subwords(texts, self.embeddings.shape[1])
        lengths = np.maximum(subwords.counts(), 1)
        means = (
            np.stack(
                [subwords.totals(dimension) for dimension in self.embeddings], axis=1
            )
            / lengths[:, None]
        )
        probabilities = np.exp(
            _log_probabilities(_logits(means, self.weights), lengths, self.sharpness)
        )[:, :-1]
        score = probabilities.max(axis=1) * has_letter
        top_class = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(top_class),
            "score": score,
            "rejected": ~has_letter | (score < self.min_score),
        }


def generate_noise_examples(
    label: int, count: int, n_buckets: int, rng: np.random.Generator
) -> list[Example]:
    """Generate bags of random buckets to simulate hashed text in an unknown script."""
    bags = (rng.integers(n_buckets, size=1 << rng.integers(3, 9)) for _ in range(count))
    return [Example(label, *np.unique(bag, return_counts=True)) for bag in bags]


def fit_sgd(
    examples: list[Example],
    shape: tuple[int, int, int],
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights for ``shape`` (classes, dimensions, buckets) using per-example SGD.

    The learning rate decays linearly to zero. Embedding updates are normalised so that the change in a text's mean
    embedding is independent of its subword count.
    """
    n_classes, n_dimensions, n_buckets = shape
    embeddings = np.zeros((n_buckets, n_dimensions), np.float32)
    weights = rng.normal(
        scale=n_dimensions**-0.5, size=(n_classes, n_dimensions)
    ).astype(np.float32)
    biases = np.zeros(n_classes, np.float32)
    term_freqs = [
        (example.counts / example.counts.sum()).astype(np.float32)
        for example in examples
    ]
    n_passes = max(epochs, _MIN_STEPS // len(examples))
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(n_passes)]
    ).tolist()
    for idx, step_size in zip(
        order, np.linspace(learning_rate, 0, len(order), dtype=np.float32), strict=True
    ):
        (label, buckets, _), freqs = examples[idx], term_freqs[idx]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean = freqs @ bucket_embeddings
        logits = weights @ mean + biases
        gradient = np.exp(logits - logits.max())
        gradient /= gradient.sum()
        gradient[label] -= 1
        gradient *= step_size
        embeddings[buckets] = bucket_embeddings - np.outer(
            freqs / (freqs @ freqs), gradient @ weights
        )
        weights -= np.outer(gradient, mean)
        biases -= gradient
    return np.ascontiguousarray(embeddings.T), np.column_stack([weights, biases])


def calibrate(
    examples: list[Example], embeddings: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Grid-search the sharpness that maximises held-out likelihood. Platt's label smoothing keeps it finite."""
    lengths = np.array([example.counts.sum() for example in examples], float)
    means = (
        np.stack([embeddings[:, buckets] @ counts for _, buckets, counts in examples])
        / lengths[:, None]
    )
    logits = _logits(means, weights)
    epsilon = 1 / (len(examples) + 2)
    targets = np.eye(len(weights))[[example.label for example in examples]] * (
        1 - epsilon
    ) + epsilon / len(weights)
    grid = product(np.geomspace(0.01, 4, 27).tolist(), np.linspace(0, 0.75, 7).tolist())
    return max(
        grid,
        key=lambda sharpness: (
            targets * _log_probabilities(logits, lengths, sharpness)
        ).sum(),
    )


def _logits(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return means @ weights[:, :-1].T + weights[:, -1]


def _log_probabilities(
    logits: np.ndarray, lengths: np.ndarray, sharpness: tuple[float, float]
) -> np.ndarray:
    scaled_logits = logits * (sharpness[0] * lengths ** sharpness[1])[:, None]
    return scaled_logits - np.logaddexp.reduce(scaled_logits, axis=1, keepdims=True)
