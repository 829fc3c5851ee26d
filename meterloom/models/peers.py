"""Approximate nearest-neighbour search over load shapes, using an inverted file (IVF) index.

Each meter is assigned to the cell of its nearest centroid and compared with the members of its nearest few cells.
The number of cells is capped. The number to probe is calibrated on a sample of meters, whose exact neighbours are
found in one brute-force pass over all shapes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.models.segments import compute_load_shapes
from meterloom.sources.scratch import materialize

_MAX_CELLS = 50_000
_SAMPLED_METERS = 300
_BLOCKS_OF_CELLS = 8
_ROWS_PER_BATCH = 128
_PAIR_SCHEMA = (
    "id string, peer_id string, distance double, use_ratio double, peer_cell int"
)


def find_nearest_peers(
    series: DataFrame, k: int = 10, recall: float = 0.98, meters_per_cell: int = 256
) -> DataFrame:
    """Return each meter's ``k`` nearest peers by load shape, with their rank (``place``) and exact ``distance``.

    ``recall`` is the approximate fraction of rows that are true nearest neighbours; the rest are the next closest
    meters found. ``use_ratio`` is the meter's daily consumption divided by its peer's.
    """
    meters = materialize(compute_load_shapes(series).drop("n_hours"), "load-shapes")
    # Keep at most k + 1 meters with an identical shape, since a query needs only k besides itself.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.col("shape").cast("string")).orderBy("id")
    )
    candidates = materialize(
        meters.withColumn("twin_no", duplicate_rank).where(F.col("twin_no") <= k + 1),
        "candidates",
    )
    n_cells = min(candidates.count() // meters_per_cell + 1, _MAX_CELLS)
    sampled = (
        candidates.where(F.col("twin_no") == 1).orderBy(F.xxhash64("id")).limit(n_cells)
    )
    centroids = series.sparkSession.sparkContext.broadcast(
        np.array([row.shape for row in sampled.collect()])
    )

    members = materialize(
        _assign_nearest_cells(candidates.drop("twin_no"), centroids, 1), "cell-members"
    )
    # Each cell contains at least its centroid meter, so probing k + 1 cells always yields k peers.
    n_probes = (
        k + 1
        if n_cells <= k + 1
        else max(
            k + 1, _estimate_cells_to_probe(meters, members, centroids.value, k, recall)
        )
    )
    queries = materialize(
        _assign_nearest_cells(meters, centroids, n_probes), "cell-visitors"
    )
    return _keep_top_k(
        _compare_in_blocks(queries, members, k, _BLOCKS_OF_CELLS * meters_per_cell), k
    ).drop("peer_cell")


def _assign_nearest_cells(
    meters: DataFrame, centroids: Broadcast, n_cells: int
) -> DataFrame:
    @F.pandas_udf("array<int>")
    def find_nearest_cells(shapes: pd.Series) -> pd.Series:
        return pd.Series(
            list(_find_nearest_indices(np.stack(shapes), centroids.value, n_cells))
        )

    return meters.withColumn("cell", F.explode_outer(find_nearest_cells("shape")))


def _estimate_cells_to_probe(
    meters: DataFrame, members: DataFrame, centroids: np.ndarray, k: int, recall: float
) -> int:
    sample = (
        meters.orderBy(F.xxhash64("id", F.lit("sample")))
        .limit(_SAMPLED_METERS)
        .toPandas()
    )

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_find_nearest_pairs(sample, batch, k) for batch in batches)

    ground_truth = (
        _keep_top_k(members.mapInPandas(search_batches, _PAIR_SCHEMA), k)
        .toPandas()
        .merge(sample, on="id")
    )
    distances = (
        np.linalg.norm(centroids - shape, axis=1) for shape in ground_truth["shape"]
    )
    ranks = [
        (row <= row[cell]).sum()
        for row, cell in zip(distances, ground_truth["peer_cell"], strict=True)
    ]
    return int(np.quantile(ranks, recall, method="higher"))


def _compare_in_blocks(
    queries: DataFrame, members: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Compare each cell's queries with its members, splitting either side into blocks when large to limit skew."""
    block_counts = [
        df.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias(f"{axis}s"))
        for df, axis in ((queries, "row"), (members, "column"))
    ]
    # There are at most _MAX_CELLS rows to broadcast.
    grid_sizes = F.broadcast(block_counts[0].join(block_counts[1], "cell"))

    def assign_blocks(df: DataFrame, salt_axis: str, other_axis: str) -> DataFrame:
        salted = df.join(grid_sizes, "cell").withColumn(
            salt_axis, F.pmod(F.xxhash64("id"), F.col(f"{salt_axis}s"))
        )
        return salted.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1))
        ).drop("rows", "columns")

    keys = ["cell", "row", "column"]
    left = assign_blocks(queries, "row", "column")
    right = assign_blocks(members, "column", "row")
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInPandas(lambda a, b: _find_nearest_pairs(a, b, k), _PAIR_SCHEMA)
    )


def _find_nearest_pairs(
    queries: pd.DataFrame, members: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Pair each query with at least its ``k`` nearest members (all, if there are fewer), excluding self-matches."""
    if queries.empty or members.empty:
        return pd.DataFrame()
    query_shapes = np.stack(queries["shape"])
    member_shapes = np.stack(members["shape"])
    nearest = _find_nearest_indices(query_shapes, member_shapes, k + 1)
    query_idx = np.repeat(np.arange(len(query_shapes)), nearest.shape[1])
    member_idx = nearest.ravel()
    pairs = pd.DataFrame(
        {
            "id": queries["id"].values[query_idx],
            "peer_id": members["id"].values[member_idx],
            "distance": np.linalg.norm(
                query_shapes[query_idx] - member_shapes[member_idx], axis=1
            ),
            "use_ratio": queries["daily_kwh"].values[query_idx]
            / members["daily_kwh"].values[member_idx],
            "peer_cell": members["cell"].values[member_idx],
        }
    )
    return pairs[pairs["id"] != pairs["peer_id"]]


def _find_nearest_indices(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the unsorted indices of each query's ``k`` nearest candidates (all, if there are fewer)."""
    k, sq_norms = min(k, len(candidates)), (candidates * candidates).sum(axis=1)
    batches = np.array_split(queries, len(queries) // _ROWS_PER_BATCH + 1)
    return np.vstack(
        [
            (sq_norms - 2 * batch @ candidates.T).argpartition(k - 1)[:, :k].copy()
            for batch in batches
        ]
    )


def _keep_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "peer_id"))
    return pairs.select("id", rank.alias("place"), *pairs.drop("id").columns).where(
        F.col("place") <= k
    )
