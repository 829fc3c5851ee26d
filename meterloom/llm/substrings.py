"""Remove passages that appear in an earlier document, using prefix-partitioned, word-level suffix trees.

A full suffix tree would shuffle every word once per window that contains it. This tree is sparse: each window
samples only its minimizer, the suffix whose first ``seed_words`` words have the lowest hash. Identical windows
therefore sample the same position, and adjacent windows usually share a suffix. Each suffix stores the words that
its windows cover on both sides.

1. Drop suffixes whose seed occurs in only one document, as they cannot share a deep node with another document.
2. Deduplicate identical suffixes into one leaf labelled with the earliest document, so each is inserted only once.
3. Partition the leaves by the shortest prefix that keeps each partition within the size limit, as in Mansour et
   al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011). Each partition
   forms a subtree.
4. In each task, build subtrees from the actual words. An internal node at least ``seed_words`` deep is a
   right-maximal repeat. Extending it to the left as far as its leaves match makes it maximal.
5. Merge each document's repeated spans and remove them.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.documents import select_id_and_text, text_key
from meterloom.llm.suffix_trees import CASE_SENSITIVE_BYTE_TABLE, SuffixSampler
from meterloom.llm.tasks import (
    Columns,
    broadcast_if_small,
    map_groups,
    map_texts,
    checkpoint_dataframe,
)
from meterloom.llm.words import Words, list_array, lengths_to_offsets
from meterloom.operators.relational import join_lookup
from meterloom.session import get_shuffle_partitions

# To give every task work, subtrees are made smaller than the memory limit requires, down to this many leaves.
_SMALL_SUBTREE = 256
_SUFFIX_SCHEMA = "doc_id bigint, text_key bigint, position bigint, n_before int, n_after int, leaf binary, words binary"
_CLEANED_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " removed array<struct<first_word: bigint, n_words: bigint>>, text binary"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication. Only ``window_words`` affects the result.

    Attributes:
        window_words: minimum length of a repeated passage, in words.
        seed_words: number of leading words hashed to sample suffixes. Lower values give a sparser tree, but more
            leaves whose repeats turn out to be too short.
        subtree_leaves: maximum number of leaves a task holds in memory for one subtree.
    """

    window_words: int = 50
    seed_words: int = 20
    subtree_leaves: int = 20_000

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.window_words:
            raise ValueError("seed_words must lie between 1 and window_words")


DEFAULT_SUBSTRING_DEDUP_CONFIG = SubstringDedupConfig()


def remove_repeated_substrings(
    docs: DataFrame, config: SubstringDedupConfig = DEFAULT_SUBSTRING_DEDUP_CONFIG
) -> DataFrame:
    """Remove from each document (``doc_id``, ``text``) the word windows that also occur in one with a lower id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input, and repeats within a single document are kept. Long texts are never truncated.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` spans, and the
    remaining words as ``text``, joined by single spaces. A null text has no words. Rows that share an id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    texts = select_id_and_text(docs)
    texts = texts.select("*", text_key(texts))
    spans = _find_repeated_spans(texts.filter(F.col("doc_id").isNotNull()), config)
    spans_by_doc = spans.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    with_spans = texts.join(
        checkpoint_dataframe(spans_by_doc, "repeated-spans"),
        ["doc_id", "text_key"],
        "left",
    )
    return map_texts(with_spans, _remove_spans, _CLEANED_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def _find_repeated_spans(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the ``start`` and ``end`` of any repeated span around each sampled suffix."""
    sampler = SuffixSampler(config.window_words, config.seed_words)
    suffixes = checkpoint_dataframe(
        _find_suffixes_with_shared_seeds(texts, sampler), "suffixes"
    )
    leaves = suffixes.groupBy("leaf", "n_before", "n_after", "words").agg(
        F.min("doc_id").alias("first_doc")
    )
    leaves = checkpoint_dataframe(leaves, "leaves")

    subtrees = _partition_by_prefix(leaves, config)
    repeats = map_groups(
        subtrees.filter(~F.col("too_many")),
        "prefix",
        sampler.repeats,
        "leaf binary, back int, on int",
    )
    repeats = repeats.unionByName(
        _find_repeats_by_full_window(subtrees.filter("too_many"), config.window_words)
    )
    leaf_repeats = checkpoint_dataframe(
        leaves.select("leaf", "first_doc").join(repeats, "leaf", "left"),
        "leaf-outcomes",
    )

    is_duplicate = F.col("doc_id") > F.col("first_doc")
    return (
        suffixes.join(leaf_repeats, "leaf")
        .filter(is_duplicate | F.col("back").isNotNull())
        .select(
            "doc_id",
            "text_key",
            (
                F.col("position")
                - F.when(is_duplicate, F.col("n_before")).otherwise(F.col("back"))
            ).alias("start"),
            (
                F.col("position")
                + F.when(is_duplicate, F.col("n_after")).otherwise(F.col("on"))
            ).alias("end"),
        )
    )


def _find_suffixes_with_shared_seeds(
    texts: DataFrame, sampler: SuffixSampler
) -> DataFrame:
    """Return the sampled suffixes whose seed occurs in multiple documents.

    Seeds are aggregated as hashes only, so words are materialised just for the suffixes that need them.
    """
    seeds = checkpoint_dataframe(
        map_texts(texts, sampler.seeds, "doc_id bigint, seed bigint"), "seeds"
    )
    seed_flags = seeds.groupBy("seed").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_seeds = join_lookup(seeds, seed_flags.filter("is_shared"), "semi", on="seed")
    seeds_by_doc = checkpoint_dataframe(
        shared_seeds.groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")),
        "shared-seeds",
    )
    candidates = texts.join(
        broadcast_if_small(seeds_by_doc.select("doc_id")), "doc_id", "semi"
    ).join(seeds_by_doc, "doc_id")
    return map_texts(candidates, sampler.suffixes, _SUFFIX_SCHEMA).withColumn(
        "words", F.col("words").cast("string")
    )


def _partition_by_prefix(leaves: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Add a ``prefix`` partition key, doubling its length up to ``seed_words`` while ``too_many`` leaves share it."""
    leaves_per_task = leaves.count() // get_shuffle_partitions(leaves.sparkSession)
    max_leaves = min(config.subtree_leaves, max(leaves_per_task, _SMALL_SUBTREE))
    lengths = [
        *(1 << power for power in range((config.seed_words - 1).bit_length())),
        config.seed_words,
    ]
    leaves = leaves.withColumn(
        "suffix", F.expr("substring_index(words, ' ', -1 - n_after)")
    )
    prefixes = [
        F.xxhash64(F.lit(length), F.substring_index("suffix", " ", length))
        for length in lengths
    ]

    counts = (
        leaves.select(F.posexplode(F.array(*prefixes)).alias("level", "prefix"))
        .groupBy("level", "prefix")
        .count()
    )
    frequent_prefixes = checkpoint_dataframe(
        counts.filter(F.col("count") > max_leaves), "frequent-prefixes"
    )
    max_level = frequent_prefixes.agg(F.coalesce(F.max("level"), F.lit(-1))).first()[0]
    frequent_prefixes = broadcast_if_small(
        frequent_prefixes.select("prefix", F.lit(True).alias("too_many"))
    )

    leaves = leaves.withColumns({"prefix": prefixes[0], "too_many": F.lit(False)})
    for next_prefix in [*prefixes[1:], F.col("prefix")][: max_level + 1]:
        leaves = leaves.drop("too_many").join(frequent_prefixes, "prefix", "left")
        leaves = leaves.withColumn(
            "prefix", F.when(F.col("too_many"), next_prefix).otherwise(F.col("prefix"))
        )
    is_still_oversized = F.col("too_many").eqNullSafe(True) & F.lit(
        max_level == len(lengths) - 1
    )
    return leaves.withColumn("too_many", is_still_oversized).drop("suffix")


def _find_repeats_by_full_window(leaves: DataFrame, window_words: int) -> DataFrame:
    """Find repeats for skewed seeds by using each full window around the seed as the prefix.

    The subtree for such a prefix is a single deep node, so an aggregation finds its earliest document regardless
    of the number of leaves.
    """
    back_offsets = F.sequence(window_words - F.col("n_after"), F.col("n_before"))
    window_text = F.array_join(
        F.slice("words", F.col("n_before") - F.col("back") + 1, window_words), " "
    )
    windows = leaves.withColumn("words", F.split("words", " ")).withColumn(
        "back", F.explode(back_offsets)
    )
    windows = windows.select(
        "leaf", "first_doc", "back", F.unhex(F.sha2(window_text, 256)).alias("node")
    )
    nodes = windows.groupBy("node").agg(F.min("first_doc").alias("earliest"))
    repeated = join_lookup(windows, nodes, on="node").filter(
        F.col("first_doc") > F.col("earliest")
    )
    return repeated.groupBy("leaf").agg(
        F.max("back").alias("back"), (window_words - F.min("back")).alias("on")
    )


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"], CASE_SENSITIVE_BYTE_TABLE)
    spans = docs["spans"].flatten()
    doc_offsets = np.repeat(
        words.first[:-1], docs["spans"].value_lengths().fill_null(0).to_numpy()
    )
    n_starts, n_ends = (
        np.bincount(doc_offsets + positions.to_numpy(), minlength=len(words.offsets))
        for positions in spans.flatten()
    )
    is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0

    continues_span = np.append(False, is_removed) & np.append(is_removed, False)
    continues_span[words.first] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    merged_spans = pa.StructArray.from_arrays(
        [starts - words.first[words.text_of(starts)], ends - starts],
        ["first_word", "n_words"],
    )
    n_bytes = np.diff(words.offsets)
    cleaned_bytes = words.data[np.repeat(~is_removed, n_bytes)].tobytes()
    byte_offsets = lengths_to_offsets(n_bytes * ~is_removed)[words.first].tolist()
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(is_removed)[words.first]),
        "removed": list_array(merged_spans, np.searchsorted(starts, words.first)),
        "text": [
            cleaned_bytes[start : max(start, end - 1)]
            for start, end in pairwise(byte_offsets)
        ],
    }
