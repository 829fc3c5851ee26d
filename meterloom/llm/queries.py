"""Queries that run each operator with default settings on a full table, as ``(spark, tables_dir) -> DataFrame``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.decontamination import find_contamination
from meterloom.llm.documents import text_key
from meterloom.llm.exact_duplicates import DigestIndex
from meterloom.llm.languages import fit_language_model, identify_languages
from meterloom.llm.license_rules import BASE_PHRASES, TAG
from meterloom.llm.licenses import scan_licenses
from meterloom.llm.near_duplicates import near_duplicate_groups
from meterloom.llm.packing import list_pieces, pack_documents
from meterloom.llm.substrings import remove_repeated_substrings
from meterloom.llm.url_filters import UrlRule, classify_urls
from meterloom.llm.warc import read_warc, write_warc
from meterloom.sources.scratch import scratch_folder

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).drop(
        "text_key"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and most similar item."""
    docs = read_table(spark, tables_dir, "documents")
    matches = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    best_match = F.min(F.struct(-F.col("similarity"), "item_id", "similarity")).alias(
        "best"
    )
    matches = matches.groupBy(F.struct("doc_id", "text_key").alias("row")).agg(
        F.count("*").alias("n_items"), best_match
    )
    doc_keys = docs.select(
        F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_key(docs)).alias(
            "row"
        )
    )
    return doc_keys.join(matches, "row", "left").select(
        "row.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.similarity",
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1024-token training sequences."""
    return list_pieces(pack_documents(read_table(spark, tables_dir, "documents"))).drop(
        "token_ids"
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of the four base phrases, even if suppressed.

    ``score`` is the highest detection priority divided by the maximum possible, or 0 if there are no detections.
    """

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(detections["label"])), ",")

    scanned = scan_licenses(read_table(spark, tables_dir, "documents"))
    scanned = scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["rule"] < len(BASE_PHRASES)),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base")).alias("base_labels"),
        format_labels(F.concat("base", unsuppressed)).alias("labels"),
        (F.coalesce(F.array_max("detections.priority"), F.lit(0)) / TAG).alias("score"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = f"{scratch_folder(spark, 'warc')}/archives"
    write_warc(read_table(spark, tables_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation.

    Labels are keyed by document, so pages are joined to them on the document id in the last URL path segment. A
    page is bad if its document is labelled toxic or low quality.
    """
    pages = read_table(spark, tables_dir, "pages")
    doc_id = F.regexp_extract(
        "url", r"^[^/]*//[^?#]*/([0-9]+)(\.[a-z]+|/)?([?#]|\z)", 1
    ).try_cast("bigint")
    labelled = pages.select("url", doc_id.alias("doc_id")).join(
        read_table(spark, tables_dir, "labels"), "doc_id"
    )
    url_labels = labelled.select(
        pages["url"], ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("is_bad")
    )
    return classify_urls(pages, url_labels, URL_RULES)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the 20% marked ``held_out``."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, and return word counts and the cleaned text's hash."""
    cleaned = remove_repeated_substrings(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all documents into a new digest index and report which copy of each document is kept."""
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    return index.add(read_table(spark, tables_dir, "documents")).drop("text_key")
