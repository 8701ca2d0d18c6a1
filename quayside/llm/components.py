"""Distributed connected components for graphs that may not fit on one machine."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.steps import (
    prepare_for_skew_join,
    store,
    materialize_with_count,
    materialize_with_metrics,
)

_EDGES_IN_MEMORY = 1 << 20


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the root (smallest node) of its component as ``component_id``.

    Tasks first contract the two-column ``edge_list`` into stars in bounded batches. Each iteration then reattaches
    every edge to the smallest known neighbours of its endpoints, halving path lengths, until the stars are disjoint.
    Duplicate edges, edges with a null endpoint and self-loops do not affect the result.
    """
    src, dst = (F.col(name).cast("bigint") for name in edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges, edge_count = materialize_with_count(edges)
    edges = store(
        edges.coalesce(max(1, math.ceil(edge_count / _EDGES_IN_MEMORY))).mapInArrow(
            _contract_partition, edges.schema
        )
    )
    unconverged_count = _count_non_star_nodes(edges)
    while unconverged_count:
        edges, metrics = materialize_with_metrics(
            _reparent_edges(edges), moved=F.count_if("moved")
        )
        unconverged_count = metrics["moved"]
    return edges.select("node", F.col("parent").alias("component_id"))


def label_components(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node in ``range(node_count)`` with the smallest node connected to it by ``src``-``dst`` edges."""
    root = np.arange(node_count)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_IN_MEMORY:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    parents = nodes[label_components(*endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def _count_non_star_nodes(edges: DataFrame) -> int:
    """Count nodes that have a parent and at least one other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    is_non_star = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_star.alias("misplaced"))
        .agg(F.count_if("misplaced"))
        .first()[0]
    )


def _reparent_edges(edges: DataFrame) -> DataFrame:
    min_parents = prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("own"))
    )
    joined_df = (
        edges.select("node", "parent")
        .join(min_parents, "node")
        .join(min_parents.toDF("parent", "next"), "parent", "left")
    )
    min_parent = F.col("own")
    grandparent = F.coalesce("next", "parent")
    reparented_df = joined_df.select(
        F.explode(F.array("node", F.greatest(min_parent, grandparent))).alias("node"),
        F.least(min_parent, grandparent).alias("parent"),
        (min_parent != grandparent).alias("moved"),
    )
    return (
        reparented_df.filter("node != parent")
        .groupBy("node", "parent")
        .agg(F.bool_or("moved").alias("moved"))
    )
