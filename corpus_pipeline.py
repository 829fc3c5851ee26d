"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py TABLES_DIR RESULT``.

Every stage except the last filters rows without modifying them. Each stage's output is checkpointed to the
cluster's shared storage, so executor loss never recomputes a completed stage. See each stage's operator for how
it handles null, empty and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterloom import build_session
from meterloom.llm.decontamination import drop_contaminated
from meterloom.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from meterloom.llm.languages import drop_unidentified, fit_language_model
from meterloom.llm.near_duplicates import drop_near_duplicates
from meterloom.llm.packing import list_pieces, pack_documents
from meterloom.llm.queries import read_table
from meterloom.llm.tasks import checkpoint_dataframe
from meterloom.sources.scratch import scratch_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts with no letters or no clear language."""
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the highest id. Null text is treated as empty."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, scratch_folder(spark, "digest-index"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id in each cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Rows with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return each piece with its position and token ids."""
    return list_pieces(pack_documents(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_dataframe(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack documents."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result", help="new folder for the packed pieces, as Parquet")
    options = parser.parse_args()
    run_pipeline(build_session(), options.tables).write.parquet(options.result)
