"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents whose signatures match on a band share a bucket and become candidates. A bucket may hold a third of the
corpus, so its pairs are never materialised. Instead they are compared in tiles, each pairing a bounded block of
left documents with a block of right documents and emitting only the edges that merge components:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Choose the member with the most candidates as each bucket's pivot. Merge the buckets that share a pivot, which
   mostly overlap, into its neighbourhood.
3. Compare each document with the pivot it shares the most bands with. This connects a cluster of near duplicates
   of any size with one comparison per member.
4. In neighbourhoods that still have multiple components, compare the members outside the largest component with
   all other members, so no candidate is missed. If there are many, first apply an exact similarity bound to
   prune those that cannot match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.documents import select_id_and_text, text_key, anti_join_documents
from meterloom.llm.minhash import MinHash
from meterloom.llm.tasks import (
    broadcast_if_small,
    map_groups,
    map_texts,
    checkpoint_dataframe,
)
from meterloom.operators.components import connected_components
from meterloom.operators.relational import join_lookup

DEFAULT_MINHASH = MinHash()

# A long document takes one extra tile slot for each multiple of this many shingles.
_SHINGLES_PER_SLOT = 8192
# A single pivot is cheap to replicate, so its tiles can be small enough to distribute evenly across tasks.
_SLOTS_PER_PIVOT = 32
_SKETCH_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, signature binary"


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near duplicates.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle is treated as a single
    shingle. Every match is verified on the full sets of 64-bit shingle hashes, regardless of text length, and the
    threshold is inclusive.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id), ``kept``
    (whether the document has that id) and ``text_key``. Null or blank texts never match. Rows with a null id never
    match either; they have a null component and are kept. Rows that share an id are treated as one document with
    the matches of all their texts.
    """
    texts = select_id_and_text(docs)
    texts = texts.select("*", text_key(texts))
    sketches = checkpoint_dataframe(
        map_texts(texts, minhash.sketch, _SKETCH_SCHEMA), "sketches"
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sketches = checkpoint_dataframe(
        _deduplicate_sketches(valid_sketches), "distinct-sets"
    )
    exact_edges = valid_sketches.select("set_key", F.col("doc_id").alias("high"))
    exact_edges = exact_edges.join(
        distinct_sketches.select("set_key", F.col("doc_id").alias("low")), "set_key"
    )

    members = checkpoint_dataframe(
        _build_neighbourhoods(
            checkpoint_dataframe(
                _find_shared_buckets(distinct_sketches, minhash), "buckets"
            )
        ),
        "neighbourhoods",
    )
    candidate_ids = broadcast_if_small(
        checkpoint_dataframe(members.select("doc_id").distinct(), "candidate-ids")
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "semi").distinct()
    candidates = checkpoint_dataframe(
        map_texts(
            candidate_texts, minhash.sketch, f"{_SKETCH_SCHEMA}, shingles array<bigint>"
        ),
        "candidates",
    )

    pivot_components = connected_components(
        _verify_candidate_pairs(_build_pivot_tiles(members), candidates, minhash)
    )
    unresolved = _find_unresolved_members(
        members, pivot_components, candidates, minhash
    )
    remaining_edges = _verify_candidate_pairs(
        _build_remaining_tiles(unresolved), candidates, minhash
    )
    edges = (
        exact_edges.filter(F.col("high") > F.col("low"))
        .drop("set_key")
        .unionByName(pivot_components)
        .unionByName(remaining_edges)
    )

    components = connected_components(edges).withColumnRenamed("high", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("low", "doc_id").alias("component_id"),
        F.col("low").isNull().alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` marks as kept, preserving all columns."""
    return anti_join_documents(
        docs, near_duplicate_groups(docs, minhash).filter(~F.col("kept"))
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("set_key", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )


def _find_shared_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of multi-document LSH buckets, with tile slot counts (``places``) per member and bucket."""
    band = F.col("band")
    band_bytes = 2 * minhash.rows_per_band
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    members = bands.select(
        F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "doc_id",
        (F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT) + 1).alias("places"),
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"), F.sum("places").alias("bucket_places")
    )
    return join_lookup(members, buckets.filter(F.col("n_members") > 1), on="bucket")


def _build_neighbourhoods(members: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with the distinct members of its buckets, itself included, and count their shared bands."""
    # Each document belongs to one bucket per band.
    scored = members.withColumn(
        "n_candidates", F.sum(F.col("n_members") - 1).over(Window.partitionBy("doc_id"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(F.struct("n_candidates", "doc_id"))["doc_id"].alias("pivot")
    )
    pivot_pairs = join_lookup(members, pivots, on="bucket").groupBy(
        "pivot", "doc_id", "places"
    )
    return pivot_pairs.agg(
        F.count("*").alias("n_bands"), F.max("bucket_places").alias("bucket_places")
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair a block of documents (left) with the pivot they share the most bands with (right)."""
    non_pivots = members.filter(F.col("doc_id") != F.col("pivot"))
    best_pivots = non_pivots.groupBy("doc_id").agg(
        F.max(F.struct("n_bands", "bucket_places", "pivot")).alias("best")
    )
    tile = F.xxhash64(
        "best.pivot",
        _document_block_id(F.ceil(F.col("best.bucket_places") / _SLOTS_PER_PIVOT)),
    )
    sides = best_pivots.select(
        tile.alias("tile"),
        F.posexplode(F.array("doc_id", "best.pivot")).alias("side", "doc_id"),
    )
    is_pivot = F.col("side") == 1
    return sides.distinct().select(
        "tile",
        "doc_id",
        F.col("doc_id").alias("component"),
        is_pivot.alias("is_right"),
        is_pivot.alias("only_right"),
    )


def _find_unresolved_members(
    members: DataFrame,
    pivot_components: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the members that may still match a document in another component of their neighbourhood."""
    labelled = members.join(
        pivot_components.withColumnRenamed("high", "doc_id"), "doc_id", "left"
    )
    unresolved = _find_multi_component_neighbourhoods(
        labelled.withColumn("component", F.coalesce("low", "doc_id")), minhash
    )
    is_large = F.col("left_blocks") > 1
    if unresolved.filter(is_large).isEmpty():
        return unresolved
    matchable = _prune_unmatchable_members(
        unresolved.filter(is_large), candidates, minhash
    )
    return unresolved.filter(~is_large).unionByName(
        _find_multi_component_neighbourhoods(matchable, minhash)
    )


def _find_multi_component_neighbourhoods(
    members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return members of multi-component neighbourhoods, with the largest (``main``) component and blocks per side."""
    members = checkpoint_dataframe(
        members.select("pivot", "doc_id", "places", "component"), "labelled-members"
    )
    components = members.groupBy("pivot", "component").agg(
        F.sum("places").alias("places")
    )
    block_counts = components.groupBy("pivot").agg(
        F.max(F.struct("places", "component"))["component"].alias("main"),
        F.ceil((F.sum("places") - F.max("places")) / minhash.block_documents).alias(
            "left_blocks"
        ),
        F.ceil(F.sum("places") / minhash.block_documents).alias("right_blocks"),
    )
    return checkpoint_dataframe(
        join_lookup(members, block_counts.filter(F.col("left_blocks") > 0), on="pivot"),
        "mixed-neighbourhoods",
    )


def _prune_unmatchable_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold, such as those that only share boilerplate.

    A shingle is private if no other component contains it. It adds to the union of any remaining pair but never to
    the intersection, which gives an upper bound on a document's Jaccard similarity across its whole neighbourhood.
    """
    documents = (
        members.select("doc_id", "component").distinct().join(candidates, "doc_id")
    )
    shingles = documents.select(
        "doc_id",
        "text_key",
        "n_shingles",
        "component",
        F.explode("shingles").alias("shingle"),
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared_shingles = join_lookup(
        shingles, shingle_flags.filter("several"), "semi", on="shingle"
    )
    counts = shared_shingles.groupBy("doc_id", "text_key", "n_shingles").count()
    counts = counts.groupBy("doc_id").agg(
        F.max("count").alias("n_shared"),
        F.min(F.col("n_shingles") - F.col("count")).alias("n_private"),
    )
    members = checkpoint_dataframe(members.join(counts, "doc_id"), "private-shingles")
    min_private_counts = members.groupBy("pivot").agg(
        F.min("n_private").alias("least_private")
    )
    min_union_size = F.col("n_shared") + F.col("n_private") + F.col("least_private")
    threshold = minhash.exact_threshold
    can_match = (
        F.col("n_shared") * threshold.denominator
        >= min_union_size * threshold.numerator
    )
    return join_lookup(members, min_private_counts, on="pivot").filter(can_match)


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside the main component with every member of its neighbourhood."""
    is_main = F.col("component") == F.col("main")

    def build_side(
        df: DataFrame, own_blocks_col: str, other_blocks_col: str, is_right: bool
    ) -> DataFrame:
        own_block = _document_block_id(F.col(own_blocks_col))
        other_block = F.col("other")
        return df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col(other_blocks_col) - 1))
        ).select(
            F.xxhash64(
                "pivot",
                *((other_block, own_block) if is_right else (own_block, other_block)),
            ).alias("tile"),
            "doc_id",
            "component",
            F.lit(is_right).alias("is_right"),
            is_main.alias("only_right"),
        )

    left = build_side(
        members.filter(~is_main), "left_blocks", "right_blocks", is_right=False
    )
    return left.unionByName(
        build_side(members, "right_blocks", "left_blocks", is_right=True)
    )


def _document_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _verify_candidate_pairs(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges. Signatures are joined to all tiles, full shingle sets only to rows that pass pruning."""
    with_signatures = tiles.join(candidates.select("doc_id", "signature"), "doc_id")
    filtered_schema = (
        "tile bigint, doc_id bigint, component bigint, partners array<bigint>"
    )
    filtered_tiles = map_groups(
        with_signatures,
        "tile",
        minhash.prune,
        filtered_schema,
        order=["is_right", "doc_id"],
    )
    with_shingles = filtered_tiles.join(
        candidates.select("doc_id", "shingles"), "doc_id"
    )
    return checkpoint_dataframe(
        map_groups(with_shingles, "tile", minhash.verify, "high bigint, low bigint"),
        "links",
    )
