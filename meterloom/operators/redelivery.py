"""Detect duplicate and partially overlapping exchange files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.file_types import type_from_file_name
from meterloom.operators.components import connected_components
from meterloom.operators.meters import PerMeter
from meterloom.operators.relational import join_lookup, with_rows_before
from meterloom.operators.settle import ENTRY, SLOT
from meterloom.sources.scratch import materialize

_LINES_PER_BLOCK = 16_384
# SHA-256 digests are XOR-aggregated in four chunks of 15 hex digits, the most that fit in a positive bigint.
_DIGEST_PIECES = 4
_HEX_DIGITS_PER_PIECE = 15


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find accepted files with the same type and line sequence as a file received earlier.

    A cheap, order-independent signature rules out nearly all files without shuffling any lines. Only files with
    matching signatures have their lines numbered, in blocks, and are compared by a 240-bit digest of every line
    and its position.
    """
    files = lines.groupBy("file_name").agg(
        type_from_file_name(F.col("file_name")).alias("file_type"),
        F.min("received_at").alias("received_at"),
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_text")).alias("signature"),
    )
    files = materialize(files, "file-signatures").filter(F.col("file_type").isNotNull())
    signature_keys = ["file_type", "n_lines", "signature"]
    duplicate_signatures = (
        files.groupBy(*signature_keys).count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        join_lookup(files, duplicate_signatures, "left_semi", on=signature_keys),
        "suspect-files",
    )

    candidate_lines = join_lookup(
        lines, candidates.select("file_name"), "left_semi", on="file_name"
    )
    file_digests = materialize(
        candidates.join(_ordered_digests(candidate_lines), "file_name"), "file-digests"
    )
    content_keys = [*signature_keys, "digest"]
    originals = file_digests.groupBy(*content_keys).agg(
        F.min(F.struct("received_at", "file_name"))["file_name"].alias("original_file")
    )
    duplicates = join_lookup(file_digests, originals, on=content_keys).filter(
        F.col("file_name") != F.col("original_file")
    )
    return duplicates.select("file_name", "original_file", "n_lines")


def find_file_groups(readings: DataFrame) -> DataFrame:
    """Group files that share an entry, directly or transitively. ``family`` is the group's lowest file name.

    Each file is linked only to the lowest file name with the same entry, so an entry in k files adds k - 1 edges.
    """
    return _build_file_groups(
        materialize(readings.select(*ENTRY, "file_name"), "entry-copies")
    )


def with_related_files(files: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the distinct ``file_name`` values of the given files and all other files in their groups.

    Both inputs are scanned several times, so they should be materialized.
    """
    file_groups = materialize(_build_file_groups(readings), "families")
    matched_groups = (
        file_groups.join(files, "file_name", "left_semi").select("family").distinct()
    )
    return (
        join_lookup(file_groups, matched_groups, "left_semi", on="family")
        .select("file_name")
        .union(files)
        .distinct()
    )


def _build_file_groups(readings: DataFrame) -> DataFrame:
    entries = readings.select(*ENTRY, "file_name")
    # The hash only speeds up the sort.
    hashed = (
        PerMeter.of_all(entries)
        .split_all(entries)
        .map(lambda df: df.withColumn("slot_hash", F.xxhash64(*SLOT)))
    )
    linked = hashed.with_group_values(
        {("slot_hash", *ENTRY): {"low": F.min("file_name")}}
    ).union()
    edges = linked.select(F.col("file_name").alias("high"), "low")
    roots = connected_components(edges.filter(F.col("low") < F.col("high"))).toDF(
        "file_name", "root"
    )

    files = entries.select("file_name").distinct().join(roots, "file_name", "left")
    non_root_counts = roots.groupBy(F.col("root").alias("family")).count()
    members = files.select("file_name", F.coalesce("root", "file_name").alias("family"))
    return join_lookup(members, non_root_counts, "left", on="family").select(
        "file_name", "family", (F.coalesce("count", F.lit(0)) + 1).alias("n_files")
    )


def _ordered_digests(lines: DataFrame) -> DataFrame:
    numbered = with_rows_before(
        lines, ["file_name"], F.floor(F.col("line_no") / _LINES_PER_BLOCK), ["line_no"]
    )
    hashed = numbered.select(
        "file_name",
        F.sha2(F.concat_ws(";", "rows_before", "line_text"), 256).alias("hash"),
    )
    chunks = [
        F.conv(
            F.substring("hash", 1 + i * _HEX_DIGITS_PER_PIECE, _HEX_DIGITS_PER_PIECE),
            16,
            10,
        )
        for i in range(_DIGEST_PIECES)
    ]
    digest = F.array(*[F.bit_xor(chunk.cast("bigint")) for chunk in chunks])
    return hashed.groupBy("file_name").agg(digest.alias("digest"))
