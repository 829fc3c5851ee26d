import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterloom.llm.packing import (
    HarmonicPackingConfig,
    Piece,
    list_pieces,
    pack_documents,
)
from meterloom.llm.tokenizing import DEFAULT_TOKENIZER_FILE, Encoder
from tests.compare import get_executed_plan, rows, count_shuffles
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\u00a0\u2003\u3000.,'!7é日🙂",
    "  ",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(filename=DEFAULT_TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def make_reference_encoder(filename=DEFAULT_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    encoder = Encoder(read_tokenizer_definition(name), max_chunks=200)
    reference_encode = make_reference_encoder(name)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=8
        )
    )
    @settings(max_examples=500, deadline=None, database=None)
    def assert_matches_reference(texts):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 1 + seed * 7 % 600) for seed in range(400)),
    ]
    sequences_df = pack_documents(
        make_documents_df(spark, list(enumerate(texts))).coalesce(2)
    )
    assert count_shuffles(get_executed_plan(sequences_df)) == 0

    reference_encode = make_reference_encoder()
    reconstructed = defaultdict(list)
    sequence_lengths = defaultdict(int)
    expected = {
        doc_id: [*reference_encode(text), 0] for doc_id, text in enumerate(texts)
    }
    pieces = list_pieces(sequences_df).collect()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            len(reconstructed[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(piece.token_ids)
        reconstructed[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert reconstructed == expected

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)


def test_class_k_bin_holds_k_pieces_and_remaining_pieces_share_bins():
    pieces = [
        Piece(doc_id, 0, length, length, b"")
        for doc_id, length in enumerate([7, 5, 4, 6, 4, 3, 4, 5, 3, 1])
    ]
    bins = HarmonicPackingConfig(capacity=12).fill_bins(pieces)
    assert [[piece.length for piece in bin_pieces] for bin_pieces in bins] == [
        [7],
        [5, 6],
        [4, 4, 4],
        [5, 3, 3, 1],
    ]


def test_splits_pieces_only_when_size_class_waste_exceeds_slack():
    assert list(HarmonicPackingConfig().piece_lengths(1000)) == [1000]
    assert list(HarmonicPackingConfig().piece_lengths(2048 + 712)) == [
        1024,
        1024,
        512,
        200,
    ]
    assert list(HarmonicPackingConfig(slack=1).piece_lengths(2048 + 712)) == [
        1024,
        1024,
        712,
    ]


@pytest.mark.parametrize(
    ("n_rows", "ids"), [(0, []), (2, [[9, 9]]), (3, [[9, 9, 9, 7, 7, 7, 7, 7]])]
)
def test_packs_null_rows_and_pads_unless_length_is_power_of_two(spark, n_rows, ids):
    docs_df = make_documents_df(spark, [(None, None)] * n_rows).coalesce(1)
    sequences_df = pack_documents(
        docs_df, HarmonicPackingConfig(capacity=8, end_id=9, pad_id=7)
    )
    assert [
        np.frombuffer(tokens, "<u4").tolist()
        for (tokens,) in rows(sequences_df, "token_ids")
    ] == ids
