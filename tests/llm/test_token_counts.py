import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm.token_counts import count_document_tokens
from meterloom.sources.task_files import list_files
from tests.compare import rows
from tests.llm.corpora import with_conflicting_columns

SEPARATOR = 256
FILES = {
    "empty": [],
    "long": [7] * 100 + [SEPARATOR] + [1] * 50,
    "none": [1, 2, 3],
    # A misaligned read from an odd byte offset would decode these tokens as separators.
    "ones": [1, 1, 1, 1, 1, 1, 1, SEPARATOR],
    "random": np.random.default_rng(0).choice([5, 6, 7, SEPARATOR], 300).tolist(),
    "separators": [SEPARATOR] * 9,
}


def reference_scan(filename, token_ids):
    documents, start = [], 0
    for position, token in enumerate(token_ids):
        if token == SEPARATOR:
            documents.append((filename, len(documents), start, position - start, True))
            start = position + 1
    return documents + [
        (filename, len(documents), start, len(token_ids) - start, False)
    ] * (start < len(token_ids))


@pytest.mark.parametrize(
    ("token_type", "block_tokens"),
    [("<u2", 1), ("<u2", 8), (">i4", 13), ("<u4", 1 << 20)],
)
def test_counts_match_reference_scan_regardless_of_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    input_dir = tmp_path / "tökens 100%"
    input_dir.mkdir()
    for filename, token_ids in FILES.items():
        (input_dir / filename).write_bytes(
            np.array(token_ids, token_type).tobytes() + b"\x01" * (filename == "long")
        )
    files_df = list_files(spark, str(input_dir)).select("location", "n_bytes")
    null_metadata_df = spark.createDataFrame(
        [(None, 8), ("file:/nowhere", None)], "location string, n_bytes bigint"
    )
    files_df = files_df.union(files_df).union(null_metadata_df)
    counts_df = count_document_tokens(
        with_conflicting_columns(files_df), SEPARATOR, token_type, block_tokens
    )
    counts_df = counts_df.withColumn("location", F.substring_index("location", "/", -1))
    assert rows(counts_df) == [
        row
        for filename, token_ids in FILES.items()
        for row in reference_scan(filename, token_ids)
    ]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_document_tokens(list_files(spark, str(tmp_path)), SEPARATOR).isEmpty()


def test_rejects_separator_out_of_range_for_token_dtype(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot hold"):
        count_document_tokens(list_files(spark, str(tmp_path)), 100_257)
