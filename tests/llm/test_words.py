import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm.tasks import map_groups, configure_arrow_batch_size, iter_text_slices
from meterloom.llm.words import Words, build_byte_table
from tests.compare import rows
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_reference_split(texts):
    words = Words(
        pa.array(["skipped", *texts], pa.string())[1:],
        build_byte_table(rb"[\x20\x09-\x0D]", lower_case=False),
    )
    expected = [word for text in texts for word in words_of(text)]
    word_indices = np.arange(len(expected))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spell(word_indices, word_indices + 1) == [
        f"{word} ".encode() for word in expected
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "dd"])
    assert list(iter_text_slices(texts, slice_bytes=8)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert list(iter_text_slices(texts[:0])) == []


def test_groups_are_not_split_across_batches(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    group_sizes = [1, 3, 4, 4, 9, 1, 2]
    df = spark.createDataFrame(
        [(key,) for key, size in enumerate(group_sizes) for _ in range(size)],
        "key bigint",
    )

    def count_by_key(batch):
        return dict(
            zip(("key", "n"), np.unique(batch["key"], return_counts=True), strict=True)
        )

    assert rows(map_groups(df, "key", count_by_key, "key bigint, n bigint")) == list(
        enumerate(group_sizes)
    )


def test_limits_arrow_batch_size_unless_explicitly_configured(spark, set_conf):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts_df = spark.range(0, 20, 1, 1).selectExpr(
        "repeat(chr(97 + id), 1048576) AS text"
    )

    def measure_max_batch_rows():
        configure_arrow_batch_size(spark)
        batch_sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
            "n bigint",
        )
        return max(row.n for row in batch_sizes_df.collect())

    set_conf({conf_key: "32m"})
    assert measure_max_batch_rows() == 20
    spark.conf.unset(conf_key)
    assert measure_max_batch_rows() == 4
