"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python overhead."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_table(separator_pattern: bytes, lower_case: bool) -> bytes:
    """Build a translation table that maps a regex character class to spaces and optionally lowercases ASCII."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


class Words:
    """A batch of tokenized texts stored in one contiguous buffer, with a single space after each word.

    Attributes:
        data: The concatenated bytes of all words.
        offsets: The start offset of each word in ``data``, followed by the end offset of the last word.
        first: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, byte_table: bytes):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        raw, text_offsets = flatten_bytes(padded)
        normalized = np.frombuffer(raw.tobytes().translate(byte_table), np.uint8)
        in_word = normalized != SPACE
        prev_in_word = np.roll(in_word, 1)
        self.first = np.searchsorted(
            np.flatnonzero(in_word & ~prev_in_word), text_offsets
        )
        self.data = normalized[in_word | prev_in_word]
        self.offsets = np.append(0, np.flatnonzero(self.data == SPACE) + 1)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each word span, including the trailing space."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(
                self.offsets[starts].tolist(), self.offsets[ends].tolist(), strict=True
            )
        ]

    def dictionary(self) -> pa.DictionaryArray:
        """Dictionary-encode the words, keeping their trailing spaces."""
        return binary_array(self.data, self.offsets).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing all of its bytes in 8-byte chunks."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets) - 1
        chunk_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = (
                chunk_view[positions]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * _ODD_MULTIPLIER)

        hashes = hash_chunks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values starting at each position, truncating at the end of the array."""
    combined = hashes.copy()
    for step in range(1, length):
        combined *= _ODD_MULTIPLIER
        combined[:-step] += hashes[step:]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a text array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_rows(lists: pa.Array) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each row in a numeric list column."""
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    return np.split(lists.flatten().to_numpy(), ends)[:-1]
