"""Join keys and filters for DataFrames with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.tasks import broadcast_if_small, checkpoint_dataframe


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_of(docs).alias("text"))


def text_of(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def text_key(docs: DataFrame) -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_of(docs)).alias("text_key")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, with no match in ``doc_keys`` on ``doc_id`` and ``text_key``."""
    return _filter_by_keys(docs, doc_keys, "anti")


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, with a match in ``doc_keys`` on ``doc_id`` and ``text_key``."""
    return _filter_by_keys(docs, doc_keys, "semi")


def _filter_by_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(
        checkpoint_dataframe(
            doc_keys.select("doc_id", "text_key").distinct(), "document-keys"
        )
    )
    return docs.join(
        keys,
        docs["doc_id"].eqNullSafe(keys["doc_id"])
        & (text_key(docs) == keys["text_key"]),
        how,
    )
