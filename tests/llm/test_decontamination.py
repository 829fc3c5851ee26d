import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest

from meterloom.llm.decontamination import (
    SimHash,
    drop_contaminated,
    find_contamination,
    find_pairs_within_radius,
)
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").upper())
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))]


def brute_force_similarities(texts, items):
    """Return the maximum sliding-window similarity for each document-item pair that scores at least 0.75."""
    item_bags = [Counter(shingles(item)) for item in items]
    item_frequencies = Counter(shingle for bag in item_bags for shingle in bag)
    idf = {
        shingle: math.ceil(math.log2((len(items) + 1) / n))
        for shingle, n in item_frequencies.items()
    }

    def weighted_jaccard(window, bag):
        intersection = Counter(window) & bag
        unmatched_weight = math.ceil(math.log2(len(items) + 1)) * (
            len(window) - intersection.total()
        )
        return sum(map(idf.get, intersection.elements())) / (
            sum(map(idf.get, bag.elements())) + unmatched_weight
        )

    max_similarities = [
        (
            doc_id,
            item_id,
            max(
                weighted_jaccard(doc_shingles[start : start + bag.total()], bag)
                for start in range(len(doc_shingles))
            ),
        )
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, bag in enumerate(item_bags)
    ]
    return [row for row in max_similarities if row[2] >= 0.75]


def test_contamination_matches_brute_force(spark):
    template = "Answer the following question about the passage below"
    items = [f"{template} {random_text(i, 6 + 7 * i)}" for i in range(8)] + [
        random_text(20, 50),
        "so on and " * 9,
    ]
    passages = [apply_random_edits(item, i, i % 3) for item in items for i in range(6)]
    passages += [
        item.rsplit(" ", n_trimmed)[0] for item in items for n_trimmed in (2, 9)
    ] + [template, f"{items[0]} {items[5]}"]
    texts = [
        f"{random_text(100 + i, i % 3 * 20)} {text} {random_text(-i, i % 2 * 20)}"
        for i, text in enumerate(passages)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    expected = brute_force_similarities(texts, items)
    assert sum(similarity < 1 for *_, similarity in expected) >= 10
    assert rows(matches_df, "doc_id", "item_id", "similarity") == expected


def test_handles_nulls_duplicates_and_edge_case_texts(spark):
    item = "Die große Frage ist, wie viele Äpfel am Ende übrig bleiben."
    items = [
        (1, item),
        (1, item),
        (None, "two words"),
        (2, None),
        (3, "?!"),
        (4, EDGE_CASE_TEXTS[-1][-3000:-40]),
    ]
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"x {item.upper().replace(' ', ' | ')} y {item}"),
        (21, item),
        (21, item),
        (21, "a clean text under the same id"),
        (None, "Two\nwords."),
        (22, "just two words among others"),
    ]
    docs_df = make_documents_df(spark, data)
    items = make_benchmark_df(spark, items)
    matches = rows(
        find_contamination(docs_df, items),
        "doc_id",
        "item_id",
        "first_word",
        "hamming_distance",
    )
    assert [row[:2] for row in matches] == [(None, None), (9, 4), (20, 1), (21, 1)]
    assert matches[2:] == [(20, 1, 1, 0), (21, 1, 0, 0)]
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id") == [(doc_id,) for doc_id in [*range(9), 21, 22]]


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [random_text(i, 20 + i % 40) for i in range(500)]
    word_offsets = accumulate((len(item.split()) for item in items[:-1]), initial=0)
    matches_df = find_contamination(
        make_documents_df(spark, [(1, "\n".join(items))]),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    assert rows(matches_df, "item_id", "first_word", "similarity") == [
        (i, offset, 1.0) for i, offset in enumerate(word_offsets)
    ]


@pytest.mark.parametrize(
    ("table", "items"),
    [([], [(1, random_text(1, 20))]), ([(1, random_text(1, 20))], [])],
)
def test_empty_input_returns_no_matches(spark, table, items):
    assert find_contamination(
        make_documents_df(spark, table), make_benchmark_df(spark, items)
    ).isEmpty()


def test_simhash_blocking_finds_all_pairs_within_hamming_radius(spark):
    rng = random.Random(0)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for item in items
        for n in range(14, 21)
    ]
    # Flipping the lowest bits distributes the differing bits across blocks as evenly as possible.
    windows += [items[0] ^ ((1 << n) - 1) for n in (0, 17, 18)]

    def make_fingerprints_df(id_col, fingerprints):
        signed_rows = [
            (row_id, 1, int.from_bytes(bits.to_bytes(8), signed=True))
            for row_id, bits in enumerate(fingerprints)
        ]
        return spark.createDataFrame(
            signed_rows, f"{id_col} int, size int, fingerprint bigint"
        )

    distances = [
        (w, i, (a ^ b).bit_count())
        for w, a in enumerate(windows)
        for i, b in enumerate(items)
    ]
    pairs_df = find_pairs_within_radius(
        make_fingerprints_df("window", windows),
        make_fingerprints_df("item", items),
        SimHash(),
    )
    assert rows(pairs_df) == [row for row in distances if row[2] <= 17]
