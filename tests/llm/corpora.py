"""Small synthetic text corpora for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket component content count digest high host item_id kept low payload position prediction row score size"
    " start text_key window words"
).split()


def random_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("other")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, always with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"doc_id bigint, text string{extra_ddl}")
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "one\x00",
    "É no\u00a0break \u2003 日本語 🙂",
    "x" * 70_000,
    "again " * 3_000,
    random_text(-1, 40_000),
]
