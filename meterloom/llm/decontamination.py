"""Benchmark decontamination using SimHash over item-sized sliding windows, with only native DataFrame functions.

1. Weight shingles by inverse document frequency (IDF) in the benchmark. Out-of-vocabulary shingles do not affect
   fingerprints, so the corpus is scanned once and filtered to in-vocabulary shingles.
2. Build candidate windows with as many shingles as an item. Sliding past a leading shingle that is not in the item
   never lowers the similarity, so windows only need to start at shingles that occur in items of that size.
3. Compute 64-bit SimHash fingerprints for items and distinct windows.
4. Split fingerprints into blocks. Any two within ``radius`` bits differ by at most ``radius // blocks`` in some
   block, so probing those variants of each block finds every pair (Norouzi et al., "Fast Search in Hamming Space
   with Multi-Index Hashing", 2012).
5. Verify each candidate (window, item) pair using the exact weighted similarity.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.documents import select_id_and_text, text_key, anti_join_documents
from meterloom.llm.tasks import broadcast_if_small, checkpoint_dataframe
from meterloom.operators.relational import join_lookup

_BITS = 64
_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SimHash:
    """Parameters for matching document passages to benchmark items.

    Attributes:
        threshold: minimum weighted similarity for a match.
        shingle_words: words per shingle.
        radius: maximum Hamming distance between fingerprints. An exact copy has distance 0, and a passage at the
            default threshold has a distance of about 8 +/- 3.
        blocks: number of blocks a fingerprint is split into for indexing. Does not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 2 <= self.blocks <= _BITS):
            raise ValueError(
                f"threshold must lie in (0, 1] and blocks between 2 and {_BITS}"
            )


DEFAULT_SIMHASH = SimHash()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Find exact or near matches of benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    Words are case-insensitive alphanumeric tokens. A shingle that occurs in d of the n items has weight
    ``ceil(log2((n + 1) / d))``. Similarity is the weight shared by the window and the item, divided by the sum of
    the item's weight and the maximum weight for each unmatched window shingle. Every shingle occurrence counts.

    Returns the best window per (document, item) pair, with ties broken by earliest position: ``doc_id``,
    ``text_key``, ``item_id``, ``similarity``, zero-based ``first_word`` and ``hamming_distance``. Texts are never
    truncated, and those that are null or have no words never match. An item shorter than one shingle only matches
    a document with exactly the same words. Null ids are preserved, and duplicate rows count once.
    """
    items, max_weight = _weight_item_shingles(benchmark, simhash)
    vocabulary = items.groupBy("shingle", "weight").agg(
        F.array_sort(F.collect_set("size")).alias("sizes")
    )
    vocabulary = checkpoint_dataframe(vocabulary, "benchmark-vocabulary")
    windows = checkpoint_dataframe(
        _build_candidate_windows(select_id_and_text(docs), vocabulary, simhash),
        "windows",
    )

    # Deduplicate windows so a frequently repeated passage is fingerprinted and verified only once.
    deduped = windows.select("window", "size", "length", "shingles").distinct()
    shingles = deduped.withColumn("shingle", F.explode("shingles")).groupBy(
        "window", "size", "length", "shingle"
    )
    shingles = checkpoint_dataframe(
        shingles.count().join(vocabulary.drop("sizes"), "shingle"), "window-contents"
    )
    pairs = find_pairs_within_radius(
        compute_fingerprints(shingles, "window"),
        compute_fingerprints(items, "item"),
        simhash,
    )
    matches = _compute_similarities(pairs, shingles, items, max_weight).filter(
        F.col("similarity") >= simhash.threshold
    )

    hits = join_lookup(
        windows.select("window", "doc_id", "text_key", "first_word"),
        matches,
        on="window",
    )
    best = F.min(
        F.struct(-F.col("similarity"), "first_word", "hamming_distance", "similarity")
    ).alias("best")
    keys = ["doc_id", "text_key", "item_id"]
    return (
        hits.groupBy(*keys)
        .agg(best)
        .select(*keys, "best.similarity", "best.first_word", "best.hamming_distance")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    return anti_join_documents(docs, find_contamination(docs, benchmark, simhash))


def compute_fingerprints(shingles: DataFrame, key: str) -> DataFrame:
    """Compute a SimHash per ``key`` and ``size``: the bitwise majority of shingles, weighted by ``count * weight``."""
    bit_exprs = (
        f"shiftleft(bigint(sum(count * weight * (2 * bit_get(shingle, {bit}) - 1)) > 0), {bit})"
        for bit in range(_BITS)
    )
    return shingles.groupBy(key, "size").agg(
        F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def find_pairs_within_radius(
    windows: DataFrame, items: DataFrame, simhash: SimHash
) -> DataFrame:
    """Find all (``window``, ``item``) pairs of equal ``size`` whose ``hamming_distance`` is within the radius."""
    block_bits = [
        range(block, _BITS, simhash.blocks) for block in range(simhash.blocks)
    ]
    flip_counts = range(simhash.radius // simhash.blocks + 1)
    masks = _bit_patterns(block_bits)
    flips = F.array(
        *[
            _bit_patterns([c for n in flip_counts for c in combinations(bits, n)])
            for bits in block_bits
        ]
    )
    block_value = F.col("fingerprint").bitwiseAND(F.col("mask"))

    index = items.select("*", F.posexplode(masks).alias("block", "mask"))
    index = index.select(
        "size",
        "block",
        block_value.alias("value"),
        "item",
        F.col("fingerprint").alias("indexed"),
    )
    probes = windows.select("*", F.posexplode(masks).alias("block", "mask"))
    probes = probes.withColumn("flip", F.explode(F.get(flips, "block")))
    probes = probes.withColumn("value", block_value.bitwiseXOR(F.col("flip")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed")))
    pairs = probes.join(
        broadcast_if_small(checkpoint_dataframe(index, "hamming-index")),
        ["size", "block", "value"],
    )
    return (
        pairs.filter(distance <= simhash.radius)
        .select("window", "item", distance.alias("hamming_distance"))
        .distinct()
    )


def _bit_patterns(bit_sets: list) -> Column:
    patterns = (sum(1 << bit for bit in bits).to_bytes(8) for bits in bit_sets)
    return F.expr(
        f"array({', '.join(f'{int.from_bytes(pattern, signed=True)}L' for pattern in patterns)})"
    )


def _explode_shingles(texts: DataFrame, simhash: SimHash) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with its ``position`` and the text's shingle count as ``size``."""
    words = F.regexp_extract_all(F.upper("text"), F.lit(_WORD), 0)
    size = F.greatest(F.size("words") - simhash.shingle_words + 1, F.lit(1))
    ngrams = F.arrays_zip(
        *[
            F.slice("words", offset + 1, F.col("size"))
            for offset in range(simhash.shingle_words)
        ]
    )
    df = texts.withColumn("words", words).drop("text").withColumn("size", size)
    df = df.select("*", F.posexplode(ngrams).alias("position", "run"))
    return df.withColumn("shingle", F.xxhash64("run")).drop("words", "run")


def _weight_item_shingles(
    benchmark: DataFrame, simhash: SimHash
) -> tuple[DataFrame, int]:
    """Return each item's shingles with their ``count`` and IDF ``weight``, and the maximum possible weight."""
    texts = (
        benchmark.select("item_id", F.col("text").cast("string"))
        .filter(F.col("text").rlike(_WORD))
        .distinct()
    )
    n_items = texts.count()
    shingles = _explode_shingles(
        texts.withColumn("item", F.xxhash64("item_id", "text")), simhash
    )
    counts = shingles.groupBy("item", "item_id", "size", "shingle").count()
    # The bit length of n // d equals ceil(log2((n + 1) / d)) and avoids rounding error.
    weights = counts.groupBy("shingle").agg(
        F.length(F.bin(F.floor(n_items / F.count("*")))).alias("weight")
    )
    item_weight = F.sum(F.col("count") * F.col("weight")).over(
        Window.partitionBy("item")
    )
    items = join_lookup(counts, weights, on="shingle").withColumn(
        "item_weight", item_weight
    )
    return checkpoint_dataframe(items, "benchmark-items"), n_items.bit_length()


def _build_candidate_windows(
    texts: DataFrame, vocabulary: DataFrame, simhash: SimHash
) -> DataFrame:
    """Build windows with enough in-vocabulary ``shingles`` to reach the threshold for an item of the same ``size``.

    ``length`` is less than ``size`` when a window is truncated by the end of the document. Lookahead is limited
    to the longest item, so memory stays bounded even if a document contains the entire benchmark.
    """
    shingles = _explode_shingles(
        texts.select("*", text_key(texts)), simhash
    ).withColumnRenamed("size", "doc_size")
    in_vocabulary = shingles.join(
        broadcast_if_small(vocabulary.select("shingle")), "shingle", "semi"
    )
    weighted = (
        checkpoint_dataframe(in_vocabulary, "weighted-shingles")
        .distinct()
        .join(vocabulary, "shingle")
    )
    max_item_size = vocabulary.agg(F.max(F.array_max("sizes"))).first()[0] or 1
    lookahead_spec = (
        Window.partitionBy("doc_id", "text_key")
        .orderBy("position")
        .rangeBetween(0, max_item_size - 1)
    )
    lookahead = F.sort_array(
        F.collect_list(F.struct("position", "shingle")).over(lookahead_spec)
    )

    start, length = F.col("position"), F.col("length")
    candidates = weighted.withColumn("ahead", lookahead).withColumn(
        "size", F.explode("sizes")
    )
    candidates = candidates.withColumn(
        "length", F.least("size", F.col("doc_size") - start)
    )
    min_shingles = F.greatest(F.floor(length * simhash.threshold), F.lit(1)).cast("int")
    dense_candidates = candidates.filter(
        F.get("ahead", min_shingles - 1)["position"] < start + length
    )

    window_shingles = F.filter(
        F.slice("ahead", 1, length), lambda x: x["position"] < start + length
    )
    windows = dense_candidates.select(
        "doc_id",
        "text_key",
        start.cast("bigint").alias("first_word"),
        "size",
        "length",
        F.sort_array(window_shingles["shingle"]).alias("shingles"),
    )
    return windows.withColumn(
        "window", F.unhex(F.md5(F.struct("size", "length", "shingles").cast("string")))
    )


def _compute_similarities(
    pairs: DataFrame, window_shingles: DataFrame, items: DataFrame, max_weight: int
) -> DataFrame:
    window_counts = window_shingles.select(
        "window", "length", "shingle", F.col("count").alias("in_window")
    )
    joined = join_lookup(
        pairs.join(window_counts, "window"), items, on=["item", "shingle"]
    )
    shared_count = F.least("count", "in_window")
    union_weight = F.col("item_weight") + max_weight * (
        F.col("length") - F.sum(shared_count)
    )
    grouped = joined.groupBy(
        "window", "length", "item", "item_id", "item_weight", "hamming_distance"
    )
    return grouped.agg(
        (F.sum(shared_count * F.col("weight")) / union_weight).alias("similarity")
    )
