import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterloom.llm import queries, queries_sql
from meterloom.llm.license_rules import BASE_PHRASES
from meterloom.llm.tasks import checkpoint_dataframe
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
)


@pytest.fixture(scope="module")
def sample_documents(sample_tables):
    return (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_tables, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.register(
                table_name, pq.read_table(f"{sample_tables}/{table_name}.parquet")
            )
        assert_same_rows(
            query(spark, sample_tables), connection.sql(sql).to_arrow_table()
        )


def test_base_license_phrases_match_brute_force_search(
    spark, sample_tables, sample_documents
):
    for doc, result_row in zip(
        sample_documents,
        rows(queries.license_labels(spark, sample_tables)),
        strict=True,
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (doc["text"] or "").translate(ASCII_LOWER),
        )
        phrases = [(label, phrase.split()) for label, _, phrase in BASE_PHRASES]
        matches = {
            i: label
            for label, phrase_words in phrases
            for i in range(len(words))
            if words[i : i + len(phrase_words)] == phrase_words
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        assert result_row[:6] == (
            doc["doc_id"],
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert (
            set(matches.values()) <= set(result_row[6].split(","))
            and 0 <= result_row[7] <= 1
        )


def test_predicts_language_of_held_out_documents(
    spark, sample_tables, sample_documents
):
    predictions = rows(
        queries.predicted_languages(spark, sample_tables).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in sample_documents
        if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0
    }
    assert [doc_id for doc_id, _ in predictions] == list(labels)
    assert sum(labels[doc_id] == lang for doc_id, lang in predictions) >= 0.97 * len(
        labels
    )


def test_flags_documents_containing_benchmark_items(
    spark, sample_tables, sample_documents
):
    items = pq.read_table(f"{sample_tables}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        doc["doc_id"]
        for doc in sample_documents
        if any(item in (doc["text"] or "") for item in items)
    }
    results = rows(
        queries.benchmark_contamination(spark, sample_tables), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id, contaminated in results if contaminated}
    assert len(results) == len(sample_documents)
    assert (
        exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= len(results) // 200
    )


def test_classifies_every_page(spark, sample_tables):
    verdicts = rows(queries.url_verdicts(spark, sample_tables), "page_id", "verdict")
    page_ids = pq.read_table(f"{sample_tables}/pages.parquet")["page_id"].to_pylist()
    assert [page_id for page_id, _ in verdicts] == sorted(page_ids)
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}


def test_pipeline_drops_unidentified_duplicate_and_contaminated_documents(
    spark, sample_documents, tmp_path
):
    words = " ".join(
        doc["text"] for doc in sample_documents if doc["lang"] == "en" and doc["text"]
    ).split()
    # Sample words with a large stride to build English texts that share no passages.
    clean_texts = [" ".join(words[start::101][:200]) for start in range(40)]
    item = " ".join(words[50::101][:30])
    texts = [
        *clean_texts,
        None,
        "1 + 1",
        clean_texts[0],
        apply_random_edits(clean_texts[1], 0, 1),
        f"{' '.join(words[60::101][:90])} {item}",
    ]
    docs_df = make_documents_df(
        spark, [(i, text, "en") for i, text in enumerate(texts)], ", lang string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    packed_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert rows(packed_df.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in [*range(1, 40), 42]
    ]


@pytest.mark.parametrize("n_copies", [0, 2])
def test_stages_preserve_columns_for_edge_case_and_empty_input(
    spark, sample_tables, n_copies
):
    data = [
        (i, text, "en" if i % 3 else None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "again one", "en")]
    docs_df = make_documents_df(spark, data * n_copies, ", lang string")
    input_columns = docs_df.columns
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_dataframe(stage(spark, docs_df, sample_tables), stage_name)
        assert docs_df.columns == input_columns
    retained_ids = rows(docs_df, "doc_id")
    assert len(set(retained_ids)) == len(retained_ids) and bool(retained_ids) == bool(
        n_copies
    )
    assert (
        rows(
            corpus_pipeline.packing(spark, docs_df, sample_tables).filter("start = 0"),
            "doc_id",
        )
        == retained_ids
    )


# The second value is deliberately invalid UTF-8.
@pytest.mark.parametrize("text", ["NULL", "repeat(string(x'61FF20C3'), 60)"])
def test_queries_handle_single_row_with_nulls_or_invalid_utf8(spark, tmp_path, text):
    null_bigint_exprs = [
        f"bigint(NULL) AS {col_name}"
        for col_name in ("doc_id", "page_id", "item_id", "quality", "toxic")
    ]
    single_row_df = spark.range(1).selectExpr(
        *null_bigint_exprs,
        "'en' AS lang",
        *[f"string({text}) {c}" for c in ("text", "url", "html")],
    )
    for table_name in ("documents", "pages", "benchmark", "labels"):
        single_row_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    for query in (
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.packed_pieces,
        queries.license_labels,
        queries.archived_pages,
        queries.url_verdicts,
        queries.predicted_languages,
        queries.repeated_passages,
        queries.exact_duplicates,
    ):
        result_df = query(spark, str(tmp_path))
        assert {row[0] for row in result_df.collect()} == {None}
