"""Harmonic bin packing of tokenised documents into training sequences.

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class k, and a bin of that class
is closed as soon as it holds k pieces (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985). This needs no
search and only one open bin per class, so each task packs its partition in a streaming pass, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.documents import select_id_and_text
from meterloom.llm.tasks import arrow_schema, configure_arrow_batch_size
from meterloom.llm.tokenizing import Encoder, share_encoder

TOKEN_BYTES = 4

_SEQUENCES_PER_TASK = 1 << 32
_SEQUENCES_PER_BATCH = 512
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary,"
    " pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Settings for packing documents into sequences.

    Attributes:
        capacity: maximum number of tokens per sequence.
        slack: maximum fraction of a closed bin that may be padding. A piece that would need more is split at the
            maximum length of the next size class. With 1, only documents longer than a sequence are split.
        end_id: id of the end-of-document token appended to every document.
        pad_id: id of the padding token.
    """

    capacity: int = 1024
    slack: float = 0.05
    end_id: int = 0
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 <= self.slack <= 1:
            raise ValueError("capacity must be positive and slack between 0 and 1")

    def piece_lengths(self, n_tokens: int) -> Iterator[int]:
        while n_tokens:
            pieces_per_bin = self.capacity // n_tokens
            within_slack = (
                pieces_per_bin
                and pieces_per_bin * n_tokens >= (1 - self.slack) * self.capacity
            )
            length = n_tokens if within_slack else self.capacity // (pieces_per_bin + 1)
            yield length
            n_tokens -= length

    def fill_bins(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each class-k bin once it holds k pieces, then pack the remaining pieces by first-fit decreasing."""
        open_bins = defaultdict(list)
        for piece in pieces:
            pieces_per_bin = self.capacity // piece.length
            open_bins[pieces_per_bin].append(piece)
            if len(open_bins[pieces_per_bin]) == pieces_per_bin:
                yield open_bins.pop(pieces_per_bin)

        remaining = sorted(
            (piece for open_bin in open_bins.values() for piece in open_bin),
            key=lambda p: -p.length,
        )
        while remaining:
            current_bin = []
            overflow = []
            free_capacity = self.capacity
            for piece in remaining:
                if piece.length <= free_capacity:
                    current_bin.append(piece)
                    free_capacity -= piece.length
                else:
                    overflow.append(piece)
            yield current_bin
            remaining = overflow


DEFAULT_PACKING_CONFIG = HarmonicPackingConfig()


def pack_documents(
    docs: DataFrame,
    config: HarmonicPackingConfig = DEFAULT_PACKING_CONFIG,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise and pack documents (``doc_id``, ``text``) so that each token is in exactly one sequence.

    Returns one row per sequence: ``sequence_id``, ``n_tokens`` before padding, ``token_ids`` as little-endian
    unsigned 32-bit integers, and ``pieces``. Each piece has a ``doc_id``, its ``start`` in the document, its
    ``length``, the document's token count (``doc_tokens``) and its ``offset`` in the sequence. A sequence is padded
    to capacity unless its length is a power of two.

    A null or empty text produces only the end token, and a long text spans multiple sequences. Every row is packed,
    even if its id is null or duplicated. Which pieces share a sequence depends on partitioning and ordering, which
    are stable for a table read from files.
    """
    configure_arrow_batch_size(docs.sparkSession)
    encoder = share_encoder(docs.sparkSession, tokenizer_file)
    schema = arrow_schema(_SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = config.fill_bins(
            piece
            for batch in batches
            for piece in _split_into_pieces(batch, encoder.value, config)
        )
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        sequences = (
            _build_sequence(sequence_id, pieces, config)
            for sequence_id, pieces in enumerate(bins, first_id)
        )
        while rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        select_id_and_text(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and their checksum ``ids_crc32``."""
    token_ids = F.substring(
        "token_ids", F.col("offset") * TOKEN_BYTES + 1, F.col("length") * TOKEN_BYTES
    )
    pieces = sequences.select(
        "sequence_id", "token_ids", F.inline("pieces")
    ).withColumn("token_ids", token_ids)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _split_into_pieces(
    docs: pa.RecordBatch, encoder: Encoder, config: HarmonicPackingConfig
) -> Iterator[Piece]:
    end_token = config.end_id.to_bytes(TOKEN_BYTES, "little")
    for doc_id, ids in zip(
        docs["doc_id"].to_pylist(), encoder.encode(docs["text"]), strict=True
    ):
        tokens = ids.astype("<u4").tobytes() + end_token
        n_tokens = len(ids) + 1
        start = 0
        for length in config.piece_lengths(n_tokens):
            yield Piece(
                doc_id,
                start,
                length,
                n_tokens,
                tokens[start * TOKEN_BYTES : (start + length) * TOKEN_BYTES],
            )
            start += length


def _build_sequence(
    sequence_id: int, pieces: list[Piece], config: HarmonicPackingConfig
) -> dict:
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    n_padding = 0 if n_tokens.bit_count() == 1 else config.capacity - n_tokens
    padding = config.pad_id.to_bytes(TOKEN_BYTES, "little") * n_padding
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "token_ids": b"".join([*(piece.token_ids for piece in pieces), padding]),
        "pieces": [
            (*piece[:-1], offset) for piece, offset in zip(pieces, offsets, strict=True)
        ],
    }
