"""Exact deduplication against a persistent digest index of all previously seen texts.

The index is a Parquet table bucketed and sorted by digest, so a sort-merge join shuffles only the incoming
digests. Neither the index nor the document text is shuffled.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.documents import (
    semi_join_documents,
    select_id_and_text,
    text_key,
    text_of,
    anti_join_documents,
)
from meterloom.llm.tasks import checkpoint_dataframe
from meterloom.operators.relational import join_lookup
from meterloom.session import get_shuffle_partitions
from meterloom.sources.folder import Folder

_BUCKETS_PREFIX = "buckets-"


class DigestIndex:
    """Persistent index mapping each text's SHA-256 digest to the id of its canonical document (``keep_id``).

    The index is stored under ``path`` and can be reopened by later sessions. Concurrent writers are not supported.
    The bucket count is fixed at creation to ``buckets``, which defaults to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        root = Folder(spark, path)
        stored = [
            int(name.removeprefix(_BUCKETS_PREFIX))
            for name in root.names()
            if name.startswith(_BUCKETS_PREFIX)
        ]
        if stored and buckets not in (None, *stored):
            raise ValueError(
                f"the index in {path} has {stored[0]} buckets, not {buckets}"
            )
        self._spark = spark
        self._buckets = (
            stored[0] if stored else buckets or get_shuffle_partitions(spark)
        )
        table_dir = root / f"{_BUCKETS_PREFIX}{self._buckets}"
        if not stored:
            table_dir.create()
        # Register the table on open: bucketing metadata is in Spark's catalog, which may not persist across sessions.
        self._table = f"digest_index_{hashlib.sha256(table_dir.absolute_path().encode()).hexdigest()[:24]}"
        location = table_dir.absolute_path().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return digests.repartition(self._buckets, "digest").join(
            self.entries().hint("merge"), "digest", "anti"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the unseen texts in ``docs`` (``doc_id``, ``text``) and return each row's deduplication result.

        An already indexed text keeps its canonical document. For a new text, the row with the highest id is
        kept. The operation is idempotent, including on retry after a failure.

        Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (number of input rows with the same
        text), ``kept`` (whether the two ids match), ``text_sha256`` and ``text_key``. Texts are compared without
        truncation or normalization, with null treated as empty. Null ids rank lowest. Duplicate rows get
        identical results.
        """
        texts = select_id_and_text(docs)
        digests = checkpoint_dataframe(
            texts.select(
                "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), text_key(texts)
            ),
            "digests",
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        groups = checkpoint_dataframe(groups, "digest-groups")
        self.unknown(groups.drop("group_size")).write.insertInto(self._table)

        canonical_ids = groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        return join_lookup(digests, canonical_ids, on="digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "text_key",
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the deduplicated rows, preserving all columns.

    Among rows with the same id and text, an arbitrary one is kept. Only those rows are shuffled to select it.
    """
    duplicates = index.add(docs).filter(~F.col("kept") | (F.col("group_size") > 1))
    key_counts = checkpoint_dataframe(
        duplicates.groupBy("doc_id", "text_key", "kept").count(), "contested-documents"
    )
    unique_docs = anti_join_documents(
        docs, key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    tied_keys = key_counts.filter(F.col("kept") & (F.col("count") > 1))
    if tied_keys.isEmpty():
        return unique_docs
    ties = semi_join_documents(docs, tied_keys)
    deduped = ties.groupBy(ties["doc_id"], F.sha2(text_of(ties), 256)).agg(
        F.first(F.struct("*")).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))
