import hashlib

import pytest

from meterloom.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from tests.compare import get_executed_plan, rows, count_shuffles
from tests.llm.corpora import make_documents_df

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_highest_id_among_exact_duplicates(spark, tmp_path):
    long_text = "é" * 500_000
    data = [
        (1, "a"),
        (2, "a"),
        (3, "A"),
        (4, "a "),
        (5, None),
        (6, ""),
        (7, long_text),
        (8, long_text + "."),
        (None, "A"),
    ]
    result_df = DigestIndex(spark, str(tmp_path)).add(make_documents_df(spark, data))
    assert rows(result_df, *COLUMNS) == [
        (None, 3, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
    ]
    expected = {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in data
    }
    assert dict(rows(result_df, "doc_id", "text_sha256")) == expected


def test_incremental_add_uses_persisted_index_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "the corpus's index")
    DigestIndex(spark, path, buckets=3).add(
        make_documents_df(spark, [(1, "old"), (2, "older")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    for _ in range(2):
        index = DigestIndex(spark, path)
        result_df = index.add(
            make_documents_df(spark, [(7, "old"), (8, "new"), (9, "new")])
        )
        assert rows(result_df, *COLUMNS) == [
            (7, 1, 1, False),
            (8, 9, 2, False),
            (9, 9, 2, True),
        ]
        assert rows(index.entries(), "keep_id") == [(1,), (2,), (9,)]
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, path, buckets=4)


def test_sort_merge_anti_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    index.add(make_documents_df(spark, [(1, "a")]))
    plan = get_executed_plan(
        index.unknown(spark.createDataFrame([(b"x",)], "digest binary"))
    )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "SelectedBucketsCount: 5 out of 5" in plan
    )
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ([], []),
        (
            [(2, "a"), (2, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c")],
            [(None, "c"), (1, "b"), (2, "a")],
        ),
    ],
)
def test_keeps_one_row_per_distinct_text(spark, tmp_path, table, expected):
    docs_df = make_documents_df(spark, table)
    deduped_df = drop_exact_duplicates(docs_df, DigestIndex(spark, str(tmp_path)))
    assert (deduped_df.columns, rows(deduped_df, "doc_id", "text")) == (
        docs_df.columns,
        expected,
    )


def test_duplicate_row_does_not_trigger_shuffle_of_other_texts(spark, tmp_path):
    data = [(doc_id, f"text {doc_id}") for doc_id in range(50)]
    deduped_df = drop_exact_duplicates(
        make_documents_df(spark, [*data, data[7]]), DigestIndex(spark, str(tmp_path))
    )
    assert rows(deduped_df, "doc_id", "text") == data
    plan = get_executed_plan(deduped_df)
    assert count_shuffles(plan) == 1
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
