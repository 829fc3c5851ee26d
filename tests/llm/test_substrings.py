import random
from itertools import groupby

import numpy as np
import pytest

from meterloom.llm.substrings import SubstringDedupConfig, remove_repeated_substrings
from meterloom.llm.suffix_trees import SuffixTree
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    words_of,
)


def brute_force_deduplicate(texts, window_size):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_indices = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        removed_spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), [
            (span[0], len(span)) for span in removed_spans
        ], deduped_text


def test_removal_matches_brute_force_with_copies_edits_and_shared_passages(spark):
    source = random_text(1, 400)
    passages = [
        " ".join(source.split()[i * 9 :][:length])
        for i, length in enumerate([49, 50, 51, 99] * 6)
    ]
    texts = [
        f"{random_text(100 + i, i)}\n{passage}\t{random_text(200 + i, i % 3)}"
        for i, passage in enumerate(passages)
    ]
    texts += [
        source,
        source,
        source.upper(),
        *(apply_random_edits(source, i, i) for i in range(12)),
    ]
    texts += [
        f"{random_text(2, 60)} {random_text(2, 60)}",
        *EDGE_CASE_TEXTS,
        "again " * 50,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 500),
    ]
    assert rows(
        remove_repeated_substrings(make_documents_df(spark, list(enumerate(texts))))
    ) == list(brute_force_deduplicate(texts, 50))


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(12, 5, 10_000),
        SubstringDedupConfig(12, 7, 12),
        SubstringDedupConfig(9, 1, 3),
        SubstringDedupConfig(8, 8, 5),
    ],
)
def test_result_is_independent_of_subtree_size_limit(spark, repeats):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abc", [6, 3, 1], k=rng.randrange(60))) for _ in range(150)
    ]
    expected = list(brute_force_deduplicate(texts, repeats.window_words))
    assert (
        rows(
            remove_repeated_substrings(
                make_documents_df(spark, list(enumerate(texts))), repeats
            )
        )
        == expected
    )


def test_handles_null_negative_and_duplicate_ids(spark):
    first_text = random_text(1, 50)
    second_text = random_text(2, 60)
    data = [
        (None, first_text),
        (-3, first_text),
        (-3, first_text),
        (5, first_text),
        (5, second_text),
        (None, second_text),
    ]
    assert rows(
        remove_repeated_substrings(make_documents_df(spark, data)),
        "doc_id",
        "n_words",
        "n_removed",
    ) == [
        (None, 50, 0),
        (None, 60, 0),
        (-3, 50, 0),
        (-3, 50, 0),
        (5, 50, 50),
        (5, 60, 0),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()


def test_suffixes_share_nodes_up_to_common_prefix_length():
    banana_tokens = np.array([1, 0, 2, 0, 2, 0], np.int32)
    tree = SuffixTree(banana_tokens, np.arange(6), np.arange(6, 0, -1), 1)
    for depth, expected_groups in [
        (1, [[0], [1, 3, 5], [2, 4]]),
        (3, [[0], [1, 3], [2], [4], [5]]),
    ]:
        nodes = tree.nodes_at(depth)
        assert (
            sorted(np.flatnonzero(nodes == node).tolist() for node in set(nodes))
            == expected_groups
        )
