"""Per-task logic for near-duplicate detection: compute MinHash sketches, prune candidate pairs and verify the rest.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from meterloom.llm.tasks import Columns
from meterloom.llm.words import (
    Words,
    build_byte_table,
    list_array,
    list_rows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_ngrams,
)

_LOWER_CASE_BYTE_TABLE = build_byte_table(rb"[\x20\x09-\x0D]", lower_case=True)
_LEFT_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and batch operations for near-duplicate detection.

    Attributes:
        threshold: minimum Jaccard similarity between two documents' shingle sets for them to be near duplicates.
        shingle_words: number of words per shingle.
        miss_probability: false-negative tolerance. The number of bands is chosen so that a pair exactly at the
            threshold shares no band with at most this probability. Also bounds the posterior probability that a
            pruned pair is a match.
        rows_per_band: number of hashes per band, all of which must match to make a pair a candidate.
        hashes_per_batch: number of hashes compared between posterior checks.
        block_documents: number of typical-length documents per side of a tile. Does not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    rows_per_band: int = 5
    hashes_per_batch: int = 32
    block_documents: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must lie strictly between 0 and 1"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.rows_per_band))
        )

    @cached_property
    def n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    @cached_property
    def min_matches(self) -> dict[int, int]:
        """Minimum number of matching hashes, keyed by the total number compared at the end of each batch.

        Under a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1) posterior,
        whose mass above t is the probability of at most m successes in n + 1 trials with success probability t.
        ``miss_probability`` is split equally across the batches.
        """
        batch_ends = [
            *range(self.hashes_per_batch, self.n_hashes, self.hashes_per_batch),
            self.n_hashes,
        ]
        tolerance = self.miss_probability / len(batch_ends)
        return {
            n: sum(
                cdf < tolerance for cdf in accumulate(_binomial(n + 1, self.threshold))
            )
            for n in batch_ends
        }

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        """Compute each document's sorted ``shingles``, ``set_key`` digest and ``signature`` (16 bits per hash)."""
        shingles, offsets = self._shingle_sets(
            Words(docs["text"], _LOWER_CASE_BYTE_TABLE)
        )
        sizes = np.diff(offsets)
        signatures = np.zeros((len(docs), self.n_hashes), "<u2")
        # Multiplying by an odd number permutes the odd numbers, and the shingle hashes are already well mixed.
        values = shingles.astype(np.uint32) | 1
        starts = offsets[:-1][sizes > 0]
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures[sizes > 0] = np.stack(min_hashes, axis=1) >> 1
        return {
            "doc_id": docs["doc_id"],
            "text_key": docs["text_key"],
            "n_shingles": sizes,
            "set_key": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "signature": [signature.tobytes() for signature in signatures],
            "shingles": list_array(shingles, offsets),
        }

    def prune(self, tiles: pa.RecordBatch) -> Columns:
        """Compare signatures across the two sides of each tile and return the rows in pairs that pass pruning.

        Input must be sorted by ``tile`` and ``is_right``. Each left row lists its candidates in ``partners``. A
        pair is skipped if it is within one ``component``, is also compared in reverse order, or shares no band.
        """
        tile, doc_id, component, is_right, only_right = (
            tiles[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "doc_id", "component", "is_right", "only_right")
        )
        signatures = np.frombuffer(
            b"".join(tiles["signature"].to_pylist()), "<u2"
        ).reshape(len(tiles), -1)
        left_rows = np.flatnonzero(~is_right)
        right_rows = np.flatnonzero(is_right)
        starts, ends = (
            np.searchsorted(tile[right_rows], tile, side) for side in ("left", "right")
        )

        candidate_pairs = []
        for batch in np.array_split(
            left_rows, len(left_rows) // _LEFT_ROWS_PER_BATCH + 1
        ):
            counts = ends[batch] - starts[batch]
            left, right = pairs = np.stack(
                [
                    np.repeat(batch, counts),
                    right_rows[concat_ranges(starts[batch], counts)],
                ]
            )
            pair_mask = (component[left] != component[right]) & (
                only_right[right] | (doc_id[left] < doc_id[right])
            )
            left, right = pairs = self.surviving_pairs(signatures, pairs[:, pair_mask])
            same_band = (
                (signatures[left] == signatures[right])
                .reshape(-1, self.bands, self.rows_per_band)
                .all(axis=2)
            )
            candidate_pairs.append(pairs[:, same_band.any(axis=1)])

        left, right = pairs = np.concatenate(candidate_pairs, axis=1)
        rows = np.unique(pairs)
        partners = list_array(
            doc_id[right], np.append(np.searchsorted(left, rows), len(left))
        )
        return {
            "tile": tile[rows],
            "doc_id": doc_id[rows],
            "component": component[rows],
            "partners": partners,
        }

    def surviving_pairs(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compare hashes in batches, pruning each pair as soon as its posterior rules out a match."""
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for end, required in self.min_matches.items():
            batch = signatures[:, start:end]
            matches += np.count_nonzero(batch[pairs[0]] == batch[pairs[1]], axis=1)
            pairs = pairs[:, matches >= required]
            matches = matches[matches >= required]
            start = end
        return pairs

    def verify(self, candidates: pa.RecordBatch) -> Columns:
        """Verify pairs by exact Jaccard similarity and return only the edges needed to connect their components."""
        doc_ids = candidates["doc_id"].to_pylist()
        component_by_doc = dict(
            zip(doc_ids, candidates["component"].to_pylist(), strict=True)
        )
        sets_by_doc = defaultdict(list)
        for doc_id, shingles in zip(
            doc_ids, list_rows(candidates["shingles"]), strict=True
        ):
            if not any(
                np.array_equal(shingles, existing) for existing in sets_by_doc[doc_id]
            ):
                sets_by_doc[doc_id].append(shingles)
        parent = {}

        def find_root(node: int) -> int:
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        for doc_id, partners in zip(
            doc_ids, list_rows(candidates["partners"]), strict=True
        ):
            for partner in partners.tolist():
                low, high = sorted(
                    (
                        find_root(component_by_doc[doc_id]),
                        find_root(component_by_doc[partner]),
                    )
                )
                if low != high and any(
                    self._similar(a, b)
                    for a in sets_by_doc[doc_id]
                    for b in sets_by_doc[partner]
                ):
                    parent[high] = low
        return {"high": list(parent), "low": [find_root(node) for node in parent]}

    def _similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        overlap = int(np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a))
        return (
            overlap * self.exact_threshold.denominator
            >= self.exact_threshold.numerator * (len(a) + len(b) - overlap)
        )

    def _shingle_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        offsets = lengths_to_offsets(sizes)
        shingles = hash_ngrams(words.hashes(), self.shingle_words)[
            concat_ranges(words.first[:-1], sizes)
        ]
        short_rows = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        short_texts = words.spell(words.first[short_rows], words.first[short_rows + 1])
        shingles[offsets[short_rows]] = np.array(
            [xxhash.xxh3_64_intdigest(text) for text in short_texts], np.uint64
        )

        shingles = shingles.view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][sizes > 0]] = True
        return (
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )


def _binomial(trials: int, probability: float) -> list[float]:
    """Return the binomial probability mass function for 0 through ``trials`` successes."""
    log_p = math.log(probability)
    log_q = math.log1p(-probability)
    return [
        math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
        for k in range(trials + 1)
    ]
