"""Task-level logic for substring deduplication: sample suffixes and find repeated spans from their subtrees."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from meterloom.llm.tasks import Columns
from meterloom.llm.words import Words, build_byte_table, mix64, hash_ngrams

CASE_SENSITIVE_BYTE_TABLE = build_byte_table(rb"[\x20\x09-\x0D]", lower_case=False)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class SuffixTree:
    """A tree of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    Sequence i consists of ``lengths[i]`` elements of ``codes``, read from ``starts[i]`` with step ``direction``.
    """

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
    ):
        steps = np.arange(lengths.max() + 1)
        paths = (codes.take(starts[:, None] + direction * steps, mode="clip") + 1) * (
            steps < lengths[:, None]
        )
        self._leaves = np.argsort(paths.view(f"S{paths[0].nbytes}").ravel())
        paths = paths[self._leaves]
        self._parting_depths = ((paths[1:] == paths[:-1]) & (paths[1:] > 0)).argmin(
            axis=1
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each sequence's shallowest ancestor node at or below ``depth``."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._parting_depths < depth)
        return node_ids


@dataclass(frozen=True)
class SuffixSampler:
    """Samples minimizers: per window of ``window_words``, the suffix whose first ``seed_words`` hash lowest."""

    window_words: int
    seed_words: int

    def seeds(self, docs: pa.RecordBatch) -> Columns:
        """Return the seed hash of every sampled suffix."""
        words = Words(docs["text"], CASE_SENSITIVE_BYTE_TABLE)
        seeds, _, positions, _ = self._sample(words)
        return {"doc_id": docs["doc_id"].take(words.text_of(positions)), "seed": seeds}

    def suffixes(self, docs: pa.RecordBatch) -> Columns:
        """Return the sampled suffixes whose seed is in their document's ``seeds``, with the words of their windows."""
        words = Words(docs["text"], CASE_SENSITIVE_BYTE_TABLE)
        sampled = self._sample(words)
        salts = mix64(np.arange(len(docs), dtype=np.uint64)).view(np.int64)
        seed_keys = docs["seeds"].flatten().to_numpy() ^ np.repeat(
            salts, docs["seeds"].value_lengths().to_numpy()
        )
        _, starts, positions, ends = sampled[
            :, np.isin(sampled[0] ^ salts[words.text_of(sampled[2])], seed_keys)
        ]

        rows = words.text_of(positions)
        n_before = positions - starts
        window_texts = words.spell(starts, ends)
        return {
            "doc_id": docs["doc_id"].take(rows),
            "text_key": docs["text_key"].take(rows),
            "position": positions - words.first[rows],
            "n_before": n_before,
            "n_after": ends - positions,
            "leaf": list(map(xxhash.xxh3_128_digest, window_texts, n_before.tolist())),
            "words": window_texts,
        }

    def repeats(self, leaves: pa.RecordBatch) -> Columns:
        """Return the span of each leaf that duplicates a leaf with an earlier ``first_doc``.

        The span extends ``back`` words before the suffix start and ``on`` words from it. Two leaves share the
        window starting ``back`` words earlier if they have a common ancestor deep enough to cover the rest of
        the window in the forward tree, and one at least ``back`` deep in the backward tree.
        """
        words = Words(leaves["words"], CASE_SENSITIVE_BYTE_TABLE)
        n_before, n_after, first_doc = (
            leaves[name].to_numpy() for name in ("n_before", "n_after", "first_doc")
        )
        codes = words.dictionary().indices.to_numpy()
        starts = words.first[:-1] + n_before
        forward = SuffixTree(codes, starts, n_after, 1)
        backward = SuffixTree(codes, starts - 1, n_before, -1)

        max_before, max_after = np.zeros((2, len(leaves)), np.int32)
        for before in range(self.window_words - self.seed_words + 1):
            after = self.window_words - before
            rows = np.flatnonzero((n_before >= before) & (n_after >= after))
            node_pairs = (
                forward.nodes_at(after)[rows] * len(leaves)
                + backward.nodes_at(before)[rows]
            )
            _, first_indices, group_ids = np.unique(
                node_pairs, return_index=True, return_inverse=True
            )
            earliest_doc = first_doc[rows[first_indices]]
            np.minimum.at(earliest_doc, group_ids, first_doc[rows])
            duplicates = rows[first_doc[rows] > earliest_doc[group_ids]]
            max_before[duplicates], max_after[duplicates] = before, np.maximum(
                max_after[duplicates], after
            )
        matched = np.flatnonzero(max_after)
        return {
            "leaf": leaves["leaf"].take(matched),
            "back": max_before[matched],
            "on": max_after[matched],
        }

    def _sample(self, words: Words) -> np.ndarray:
        """Return a 4 x n array of each sampled suffix's seed, first window start, position and last window end."""
        seeds = hash_ngrams(words.hashes(), self.seed_words)
        # Pack the position into the low bits, so ties go to the leftmost seed and the minimum carries its position.
        minima = (seeds & ~_POSITION_MASK) | np.arange(len(seeds), dtype=np.uint64)
        covered = 1
        seeds_per_window = self.window_words - self.seed_words + 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        windows = words.run_starts(self.window_words)
        minimizers = (minima[windows] & _POSITION_MASK).astype(np.int64)
        first = np.flatnonzero(np.diff(minimizers, prepend=-1))
        last = np.flatnonzero(np.diff(minimizers, append=-1))
        positions = minimizers[first]
        return np.stack(
            [
                seeds[positions].view(np.int64),
                windows[first],
                positions,
                windows[last] + self.window_words,
            ]
        )
