from itertools import combinations

import numpy as np
import pyarrow as pa

from meterloom.llm.minhash import MinHash
from meterloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import rows
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    words_of,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(texts):
    tokenized_texts = [words_of((text or "").translate(ASCII_LOWER)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def compute_signatures(texts):
    doc_ids = list(range(len(texts)))
    sketches = MinHash().sketch(
        pa.record_batch({"doc_id": doc_ids, "text_key": doc_ids, "text": texts})
    )
    return np.frombuffer(b"".join(sketches["signature"]), "<u2").reshape(len(texts), -1)


def test_groups_match_brute_force_with_chains_boilerplate_and_skewed_buckets(spark):
    edit_chain = [random_text(1, 200)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 4))
    near_threshold_texts = [
        apply_random_edits(random_text(2, 150), 100 + i, 1 + i % 5) for i in range(120)
    ]
    shared_boilerplate = [
        f"{random_text(3, 60)} {random_text(300 + i, 6 + i % 25)}" for i in range(120)
    ]
    similar_clusters = [
        f"{apply_random_edits(random_text(4, 200), i % 2, 4)} end{i}" for i in range(60)
    ]
    texts = [
        *edit_chain[::-1],
        *near_threshold_texts,
        *shared_boilerplate,
        *similar_clusters,
        *[random_text(5, 30)] * 40,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        random_text(5, 30).upper(),
        "É one",
        "é one",
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 900),
        "again " * 5,
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts))), MinHash(block_documents=8)
    )
    assert rows(groups_df, *COLUMNS) == brute_force_near_duplicates(texts)


def test_threshold_is_inclusive_and_edge_case_ids_are_handled(spark):
    words = random_text(6, 104).split()
    other_words = random_text(7, 104).split()
    data = [
        (-5, " ".join(words)),
        (2**62, " ".join(words[:79])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:78])),
        (None, " ".join(words)),
        (7, "same row"),
        (7, "same row"),
        (8, "first text"),
        (9, "first text"),
        (9, "second text"),
        (10, "second text"),
    ]
    assert rows(near_duplicate_groups(make_documents_df(spark, data)), *COLUMNS) == [
        (None, 100, None, True),
        (-5, 100, -5, True),
        (3, 100, 3, True),
        (4, 74, 4, True),
        (7, 1, 7, True),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (9, 1, 8, False),
        (9, 1, 8, False),
        (10, 1, 8, False),
        (2**62, 75, -5, False),
    ]


def test_empty_input_returns_empty_result(spark):
    docs_df = make_documents_df(spark, [])
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, deduped_df.count()) == (docs_df.columns, 0)


def test_signature_matches_are_binomial_and_pruning_keeps_pairs_at_threshold():
    tokenized_texts = [random_text(seed, 204).split() for seed in range(500)]
    signatures = compute_signatures(
        [" ".join(words[:end]) for end in (204, 154, 84) for words in tokenized_texts]
    )
    base_indices = np.arange(500)
    match_rates = (signatures[base_indices] == signatures[base_indices + 500]).mean(
        axis=1
    )
    assert abs(match_rates.mean() - 0.75) < 0.005
    assert 0.85 < match_rates.std() / (0.75 * 0.25 / signatures.shape[1]) ** 0.5 < 1.15
    assert MinHash().surviving_pairs(
        signatures, np.stack([base_indices, base_indices + 500])
    ).shape == (2, 500)
    assert MinHash().surviving_pairs(
        signatures, np.stack([base_indices, base_indices + 1000])
    ).shape == (2, 0)


def test_posterior_crosses_miss_probability_at_pruning_bounds():
    minhash = MinHash(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)
    miss_probability_per_check = minhash.miss_probability / len(minhash.min_matches)

    def duplicate_posterior(n_matches, n_compared):
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.75].sum() / density.sum()

    for n_compared, min_matches in minhash.min_matches.items():
        assert (
            duplicate_posterior(min_matches - 1, n_compared)
            < miss_probability_per_check
            <= duplicate_posterior(min_matches, n_compared)
        )
