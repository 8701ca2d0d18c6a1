"""Near-duplicate detection for embeddings using a pivot-permutation index."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    factorize,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from quayside.llm.components import connected_components, label_components
from quayside.llm.corpus import bounded_sample, deduplicate_by_key
from quayside.llm.steps import (
    prepare_for_skew_join,
    store,
    materialize_with_count,
    stores_result,
)
from quayside.llm.tasks import broadcast_model

_VECTOR_BATCH_SIZE = 512
_POSTING_LIST_KEY = ["scope", "dimensions", "pivot"]
_CLIQUE_KEY = ["scope", "dimensions", "clique"]
_NO_CLIQUE = -1
# A dense cluster needs at least this many sampled vectors within the similarity threshold of one of them.
_DENSE_CLUSTER_SIZE = 3
# Safety margin, well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for vector indexing and candidate retrieval.

    A vector's signature is its ``described`` nearest pivots, ordered by distance. The vector is added to the posting
    lists of the first ``listed`` of them. Two vectors in a list are compared if their signatures share at least
    ``min_shared`` pivots. Pivots are drawn from a sample of ``4 * sqrt(n)`` vectors, capped at ``max_pivots``, where
    ``n`` is the size of the largest scope. Lists longer than ``block`` are split into blocks, and block pairs are
    processed by separate tasks.
    """

    described: int = 24
    listed: int = 8
    min_shared: int = 6
    max_pivots: int = 8192
    block: int = 1024


@stores_result
def embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    index: PivotIndex | None = None,
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows into connected components of near-duplicates.

    Two vectors share an edge if their cosine similarity is at least ``threshold``. If ``within`` is set, only rows
    with the same non-null value in that column are compared. Returns ``vec_id``, ``n_links`` (number of direct
    neighbors), ``component_id`` (the smallest ID in the component) and ``kept`` (whether the vector has that ID).

    Every vector is indexed and every edge is verified in double precision, so there are no false positives, but the
    index may miss a few edges. Identical vectors are indexed once and always connected. Tasks count edges and
    contract them to star graphs, so the individual pairs of a large group are never emitted.

    For each dense cluster in the sample, vectors within half the threshold angle of its centroid form a *clique*.
    The triangle inequality guarantees all edges within a clique, so these are simply counted and members are only
    compared with non-members. The cost of a large group of near-duplicates is therefore linear, not quadratic.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no edges. Vectors of different
    dimensions never match. Rows are deduplicated by ``vec_id``, keeping the greatest vector; rows with a null ID and
    extra columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be a positive cosine.")
    index = index or PivotIndex()
    input_df = vectors.select(
        F.col("vec_id").cast("bigint"),
        (F.col(within) if within else F.lit(True)).alias("scope"),
        F.col("embedding").cast(_lossless_vector_type(vectors)).alias("vector"),
    )
    deduped_df, _ = deduplicate_by_key(input_df, "vec_id", ["vector", "scope"])
    valid_df = deduped_df.filter(
        F.col("scope").isNotNull() & _is_finite_nonzero(F.col("vector"))
    )
    distinct_vectors, count = materialize_with_count(
        valid_df.groupBy("scope", "vector").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    indexed_df = _assign_pivots_and_cliques(
        distinct_vectors, count, threshold, index
    ).withColumn("dimensions", F.size("vector"))
    edges = store(
        _find_cross_clique_edges(indexed_df, threshold, index).unionByName(
            _find_intra_clique_edges(indexed_df)
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("node", "root"))
    labeled_df = distinct_vectors.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    members = valid_df.join(labeled_df, ["scope", "vector"]).drop("scope", "vector")
    component_id = F.coalesce("component_id", "node", "vec_id")
    return deduped_df.join(members, "vec_id", "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def _lossless_vector_type(vectors: DataFrame) -> str:
    """Return the vector type. Floats stay single precision to halve shuffle size and are only upcast for comparison."""
    return (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _assign_pivots_and_cliques(
    distinct_vectors: DataFrame, count: int, threshold: float, index: PivotIndex
) -> DataFrame:
    """Add each vector's nearest ``pivots``, ordered by distance, and its ``clique`` ID."""
    max_scope_size = (
        distinct_vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    sample_size = min(index.max_pivots, 4 * math.isqrt(max_scope_size))
    sample = (
        bounded_sample(distinct_vectors, "node", count, sample_size)
        .select("vector")
        .toArrow()
    )
    normalized_sample = _l2_normalize(sample["vector"].combine_chunks())
    pivots = broadcast_model(
        distinct_vectors.sparkSession,
        _select_separated_pivots(normalized_sample, threshold),
    )
    centroids = broadcast_model(
        distinct_vectors.sparkSession,
        _find_cluster_centroids(normalized_sample, threshold),
    )

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch.slice(offset, _VECTOR_BATCH_SIZE)
                unit_vectors = _l2_normalize(chunk["vector"])
                nearest = _nearest_pivots(unit_vectors, pivots.value, index.described)
                chunk = chunk.append_column(
                    "pivots",
                    to_list_array(
                        nearest.ravel(), np.full(len(chunk), nearest.shape[1])
                    ),
                )
                yield chunk.append_column(
                    "clique",
                    pa.array(
                        _assign_cliques(unit_vectors, centroids.value, threshold),
                        pa.int32(),
                    ),
                )

    new_cols = {
        "pivots": F.lit(None).cast("array<int>"),
        "clique": F.lit(None).cast("int"),
    }
    return store(
        distinct_vectors.mapInArrow(
            index_partition, distinct_vectors.withColumns(new_cols).schema
        )
    )


def _find_cross_clique_edges(
    indexed_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return per-tile rows of ``node``, its edge count outside its clique (``links``) and its component ``root``."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold, index)

    tiles = _tiles(indexed_df, index).groupBy(*_POSTING_LIST_KEY, "low", "high")
    return tiles.applyInArrow(process_tile, "node bigint, links bigint, root bigint")


def _tiles(indexed_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Replicate each posting to every tile, a (``low``, ``high``) block pair of its list, in which it is compared.

    Each clique gets its own contiguous range of blocks, which are not paired with each other. Tiles are assigned
    using IDs only, and the vectors are joined back at the end.
    """
    postings = indexed_df.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, index.listed))
    )
    list_window = Window.partitionBy(_POSTING_LIST_KEY)
    num_blocks = F.col("blocks")
    skipped_blocks = F.when(F.col("clique") == _NO_CLIQUE, 0).otherwise(num_blocks)
    block_ranges = postings.groupBy(*_POSTING_LIST_KEY, "clique").agg(
        F.ceil(F.count("*") / index.block).alias("blocks")
    )
    block_ranges = block_ranges.withColumns(
        {
            "first": F.sum(num_blocks).over(list_window.orderBy("clique")) - num_blocks,
            "partners": F.sum(num_blocks).over(list_window) - skipped_blocks,
        }
    )
    tiled_df = postings.join(
        prepare_for_skew_join(block_ranges.filter("partners > 0")),
        [*_POSTING_LIST_KEY, "clique"],
    )
    tiled_df = tiled_df.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    block = F.col("first") + F.pmod(F.xxhash64("node"), num_blocks)
    other_block = F.col("turn") + F.when(
        F.col("turn") >= F.col("first"), skipped_blocks
    ).otherwise(0)
    tile_cols = [
        block.alias("block"),
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
    ]
    return tiled_df.select(*_POSTING_LIST_KEY, "node", *tile_cols).join(
        indexed_df.select("node", "copies", "vector", "pivots"), "node"
    )


def _find_intra_clique_edges(indexed_df: DataFrame) -> DataFrame:
    """Return each clique member's ``node``, in-clique edge count (``links``) and the clique's min node (``root``)."""
    members = indexed_df.filter(F.col("clique") != _NO_CLIQUE).select(
        *_CLIQUE_KEY, "node", "copies"
    )
    cliques = members.groupBy(_CLIQUE_KEY).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    degree = F.col("size") - F.col("copies")
    return members.join(prepare_for_skew_join(cliques), _CLIQUE_KEY).select(
        "node", degree.alias("links"), "root"
    )


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Zero-pad vectors to the same dimension and L2-normalize them, prescaling to avoid overflow and underflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_separated_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily select pivots from the sample that are at least twice the threshold angle apart.

    Otherwise a dense cluster would contribute many pivots, and noise would determine how its members rank them.
    """
    max_similarity = 2 * min(threshold, 0.99) ** 2 - 1
    pivots = np.empty_like(sample, np.float32)
    count = 0
    for candidate in sample.astype(np.float32):
        if not (pivots[:count] @ candidate > max_similarity).any():
            pivots[count] = candidate
            count += 1
    return pivots[:count]


def _find_cluster_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the dense clusters in the sample."""
    cluster_sums = []
    is_unassigned = np.ones(len(sample), bool)
    for i, candidate in enumerate(sample):
        if (
            is_unassigned[i]
            and (in_cluster := is_unassigned & (sample @ candidate >= threshold)).sum()
            >= _DENSE_CLUSTER_SIZE
        ):
            cluster_sums.append(sample[in_cluster].sum(axis=0))
            is_unassigned &= ~in_cluster
    centroids = np.reshape(cluster_sums, (-1, sample.shape[1]))
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _assign_cliques(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Assign each vector to its nearest centroid if within half the threshold angle, otherwise to ``_NO_CLIQUE``."""
    if not len(centroids):
        return np.full(len(unit_vectors), _NO_CLIQUE)
    dim = min(unit_vectors.shape[1], centroids.shape[1])
    cosines = unit_vectors[:, :dim] @ centroids[:, :dim].T
    return np.where(
        cosines.max(axis=1) >= math.sqrt((1 + threshold) / 2) + _MARGIN,
        cosines.argmax(axis=1),
        _NO_CLIQUE,
    )


def _nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    dim = min(unit_vectors.shape[1], pivots.shape[1])
    count = min(count, len(pivots))
    distances = -unit_vectors[:, :dim].astype(np.float32) @ pivots[:, :dim].T
    nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
    order = np.take_along_axis(distances, nearest, axis=1).argsort(
        axis=1, kind="stable"
    )
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _find_tile_edges(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Find the edges between two blocks of a posting list, or within a single block."""
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    tile_pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    pivots = tile["pivots"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    # To avoid double counting, a pair that shares several posting lists is only compared under the smallest pivot.
    indexed_pivots = pivots[:, : index.listed]
    candidates = (
        _count_shared_pivots(indexed_pivots, indexed_pivots < tile_pivot, left, right)
        == 0
    )
    candidates &= _count_shared_pivots(pivots, pivots >= 0, left, right) >= min(
        index.min_shared, pivots.shape[1]
    )
    if low == high:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    unit_vectors = _l2_normalize(tile["vector"].combine_chunks())
    src, dst = np.nonzero(
        candidates[np.ix_(row_mask, col_mask)]
        & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    src, dst = left[src], right[dst]
    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = nodes[label_components(src, dst, len(tile))]
    return pa.table(
        {"node": nodes, "links": degrees.astype(np.int64), "root": roots}
    ).filter(degrees > 0)


def _count_shared_pivots(
    pivots: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the pivots shared by each (``left``, ``right``) row pair, restricted by the boolean mask ``counts``."""
    codes = factorize(pivots.ravel()).reshape(pivots.shape)
    incidence = np.zeros((codes.max() + 1, len(right)), np.uint16)
    incidence[codes[right], np.arange(len(right))[:, None]] = counts[right]
    return sum(incidence[column] for column in codes[left].T)
