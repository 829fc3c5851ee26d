"""Batch-encode texts to token ids using a ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meterloom.llm.tasks import WorkerCachedObject, iter_text_slices
from meterloom.llm.words import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_SLICE_BYTES = 2 << 20
_CHUNKS_PER_CALL = 512

# Byte classes used to find safe split points. In UTF-8, all non-ASCII whitespace starts with C2 or E1 to E3.
_UNCERTAIN, _WHITE, _OTHER_ASCII, _LETTER, _OTHER_LEAD = range(5)
_KIND_PATTERNS = {
    _WHITE: rb"[\t-\r ]",
    _OTHER_ASCII: rb"[!-@\[-`{-~]",
    _LETTER: rb"[A-Za-z]",
    _OTHER_LEAD: rb"[\xC3-\xE0\xE4-\xF4]",
}
_KINDS = bytes(
    next(
        (
            kind
            for kind, pattern in _KIND_PATTERNS.items()
            if re.match(pattern, bytes([byte]))
        ),
        _UNCERTAIN,
    )
    for byte in range(256)
)


def share_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> WorkerCachedObject:
    """Broadcast an ``Encoder``. The tokenizer file is read on the driver, by default from ``TOKENIZER_DIR``."""
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return WorkerCachedObject(spark, Encoder(path.read_text(encoding="utf-8")))


class Encoder:
    """Encodes texts without adding special tokens. Special-token strings in the input are treated as plain text.

    A plain byte-level BPE never merges across words. For such a tokenizer, texts are split into chunks at word
    boundaries, and the ids of about ``max_chunks`` distinct chunks are cached. Only cache misses are encoded,
    which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, max_chunks: int = 500_000):
        self._definition = tokenizer_json
        self._max_chunks = max_chunks
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must be non-null, valid UTF-8."""
        if self._tokenizer is None:
            self._load()
        for row_slice in iter_text_slices(texts, _SLICE_BYTES):
            if self._token_bytes is None:
                yield from (
                    np.array(self._ids_of(text), np.uint32)
                    for text in texts[row_slice].to_pylist()
                )
            else:
                yield from self._encode_by_chunks(texts[row_slice])
            pa.default_memory_pool().release_unused()

    def _load(self) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if _splits_between_words(json.loads(self._definition)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]
        self._chunks, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, int),
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_by_chunks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        # Do not split before a text's last byte: the next text's first byte cannot show if a whitespace run ends.
        is_split_point[
            np.setdiff1d(text_offsets[text_offsets > 0] - 1, text_offsets)
        ] = False
        split_points = np.flatnonzero(is_split_point)
        chunks = binary_array(data, split_points).dictionary_encode()
        cache_indices = self._remember(chunks.dictionary)
        starts = self._offsets[cache_indices]
        lengths = np.diff(self._offsets)[cache_indices]
        chunk_indices = chunks.indices.to_numpy()
        for start, end in pairwise(
            np.searchsorted(split_points, text_offsets).tolist()
        ):
            text_chunk_indices = chunk_indices[start:end]
            yield self._ids[
                concat_ranges(starts[text_chunk_indices], lengths[text_chunk_indices])
            ]

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any uncached chunks, and return every chunk's cache index. ``chunks`` must be distinct."""
        if len(self._chunks) > self._max_chunks:
            # Evict the newest entries, since frequent words tend to be cached first.
            n_retained = self._max_chunks // 2
            self._chunks, self._offsets = (
                self._chunks[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_chunks)) + len(
            self._chunks
        )

        ids, offsets = self._encode_chunks(new_chunks)
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        return cache_indices

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks and return their concatenated token ids and per-chunk offsets.

        A chunk that starts with a word's leading whitespace is encoded in the same call as the previous chunk.
        Chunk boundaries are then recovered from the tokens' byte lengths.
        """
        data, offsets = flatten_bytes(chunks)
        kinds = np.append(_classify_bytes(data), _UNCERTAIN)
        starts = offsets[:-1]
        can_concat = (
            (kinds[starts] == _WHITE)
            & (kinds[starts + 1] > _WHITE)
            & (np.diff(offsets) > 1)
        )
        can_concat[::_CHUNKS_PER_CALL] = False
        segments = (
            data[start:end].tobytes().decode()
            for start, end in pairwise([*starts[~can_concat], len(data)])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, segments)), np.uint32)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _splits_between_words(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE with all 256 bytes and standard pre-tokenization."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark the offsets no token spans: after a word's last letter, and before the last byte of a whitespace run."""
    kinds = _classify_bytes(data)
    current_kind, next_kind = kinds[:-1], kinds[1:]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (current_kind == _LETTER) & (
        (next_kind == _WHITE) | (next_kind == _OTHER_ASCII)
    )
    is_split_point[:-2] |= (current_kind == _WHITE) & (next_kind > _WHITE)
    return is_split_point


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
