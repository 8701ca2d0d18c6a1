"""Tests for text and embedding near-duplicate detection and their connected-components step, against brute force."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import embedding_dedup
from quayside.llm.components import connected_components
from quayside.llm.embedding_dedup import PivotIndex, embedding_duplicate_groups
from quayside.llm.minhash import Banding, shingle_hashes, compute_signatures
from quayside.llm.near_dedup import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    replace_random_words,
    generate_text,
    texts_by_id,
    split_words,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def compute_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def extract_shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def expected_groups(rows, threshold_percent, shingle_size):
    shingles = {
        doc_id: extract_shingles(text, shingle_size)
        for doc_id, text in texts_by_id(rows).items()
    }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in compute_component_ids(shingles, edges).items()
    ]


def make_near_duplicate_corpus():
    """Build rows with chained edits, near-threshold variants, templated pages, duplicates, a tie and long texts."""
    edit_chain = [generate_text(1, 200)]
    for seed in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    near_threshold = [
        replace_random_words(generate_text(2, 150), seed, 1 + seed % 5)
        for seed in range(70)
    ]
    templated_pages = [
        f"{generate_text(3, 100)} {generate_text(100 + seed, 4 + seed)}"
        for seed in range(30)
    ]
    short_texts = [
        "Two words",
        "two\nWORDS",
        "two",
        "É",
        "é",
        generate_text(4, 19),
        generate_text(4, 22),
    ]
    texts = [
        *edit_chain,
        *near_threshold,
        *templated_pages,
        *short_texts,
        *[generate_text(5, 50)] * 40,
        generate_text(6, 40_000),
        generate_text(6, 39_000),
        generate_text(6, 20_000),
    ]
    return [
        *zip(random.Random(0).sample(range(-99, 999), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]


def test_finds_connected_components_across_partitions(frame, many_tasks, monkeypatch):
    monkeypatch.setattr("quayside.llm.components._EDGES_IN_MEMORY", 16)
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    rng.shuffle(edges)
    result_rows = connected_components(
        frame([*edges, (None, 1), (5, 5), edges[0]], "one bigint, other bigint")
    ).collect()
    assert sorted(result_rows) == [
        pair
        for pair in compute_component_ids(range(1000), edges).items()
        if pair[0] != pair[1]
    ]


@pytest.mark.parametrize(("percent", "length"), [(85, 3), (80, 5)])
def test_near_duplicate_groups_match_brute_force(table, percent, length):
    result_df = near_duplicate_groups(
        table(make_near_duplicate_corpus()), percent / 100, length
    )
    assert sorted(result_df.collect()) == expected_groups(
        make_near_duplicate_corpus(), percent, length
    )


def test_finds_all_duplicates_when_bucket_centres_are_dissimilar(table, monkeypatch):
    monkeypatch.setattr("quayside.llm.near_dedup.CENTRE_GROWTH", 4)
    monkeypatch.setattr(
        Banding,
        "buckets",
        lambda self, sets: np.zeros((sum(sets.lengths > 0), self.bands), np.int64),
    )
    rows = [
        (0, generate_text(99, 80)),
        *(
            (doc_id, replace_random_words(generate_text(doc_id % 8, 80), doc_id, 1))
            for doc_id in range(1, 17)
        ),
    ]
    assert sorted(
        near_duplicate_groups(table(rows), 0.8, 3).collect()
    ) == expected_groups(rows, 80, 3)


@pytest.mark.parametrize("words", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_similarity(words):
    paired_texts = [
        generate_text(seed, size)
        for seed in range(40)
        for size in (words, words * 3 // 4)
    ]
    signatures = compute_signatures(shingle_hashes(pa.array(paired_texts), 1), bins=256)
    assert (signatures != 0).all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.03)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_banding_meets_miss_probability_bound(threshold):
    banding = Banding.for_threshold(threshold, 1e-5)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-5


def make_clustered_vectors(num_clusters, cluster_size, noise):
    rng = np.random.default_rng(0)
    return np.repeat(
        rng.normal(size=(num_clusters, 64)), cluster_size, axis=0
    ) + noise * rng.normal(size=(num_clusters * cluster_size, 64))


def expected_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def test_high_recall_near_threshold_without_false_positives(table):
    vectors = make_clustered_vectors(1000, 3, noise=0.27)
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())]
    actual_degrees = np.array(
        [
            row.n_links
            for row in sorted(
                embedding_duplicate_groups(table(rows, VECTOR_SCHEMA)).collect()
            )
        ]
    )
    expected_degrees = expected_adjacency_matrix(vectors, np.zeros(len(rows))).sum(
        axis=1
    )
    assert 2000 < expected_degrees.sum() < 4000
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.98 * expected_degrees.sum()


def test_large_group_edges_are_counted_once_across_inverted_lists_and_blocks(table):
    vectors = make_clustered_vectors(3, 100, noise=0.26)
    vectors = np.vstack(
        (
            vectors,
            vectors[:40],
            vectors[:20],
            np.random.default_rng(1).normal(size=(200, 64)),
        )
    )
    labels = np.arange(len(vectors)) % 2
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True))
    result_df = embedding_duplicate_groups(
        table(rows, VECTOR_SCHEMA), within="label", index=PivotIndex(block=32)
    )
    adjacency = expected_adjacency_matrix(vectors, labels)
    component_ids = compute_component_ids(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]


@pytest.mark.parametrize("precision", ["float", "double"])
def test_edge_counts_are_exact_for_cliques_and_nearby_vectors(table, precision):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    nearby_centre = centre + 0.33 * rng.normal(size=64)
    cluster_params = [
        (centre, 0.05),
        (nearby_centre, 0.1),
        (centre, 0.19),
        (centre, 0.3),
        (0, 1),
    ]
    vectors = np.vstack(
        [mean + noise * rng.normal(size=(120, 64)) for mean, noise in cluster_params]
    )
    vectors = np.vstack((vectors, vectors[::9])).astype(np.float32).astype(float)
    labels = rng.integers(2, size=len(vectors))
    vectors_df = table(
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)),
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.withColumn(
        "embedding", vectors_df["embedding"].cast(f"array<{precision}>")
    )
    result_df = embedding_duplicate_groups(
        vectors_df, within="label", index=PivotIndex(block=32)
    )
    adjacency = expected_adjacency_matrix(vectors, labels)
    component_ids = compute_component_ids(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(table, monkeypatch):
    original_tiles = embedding_dedup._tiles
    tile_row_counts = []

    def spy_on_tiles(vectors_df, index):
        tile_row_counts.append(
            original_tiles(vectors_df, index).filter("node < 3000").count()
        )
        return original_tiles(vectors_df, index)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_on_tiles)
    vectors = np.vstack(
        (
            make_clustered_vectors(1, 3000, noise=0.05),
            np.random.default_rng(1).normal(size=(100, 64)),
        )
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    index = PivotIndex(block=100)
    result_rows = sorted(
        embedding_duplicate_groups(table(rows, VECTOR_SCHEMA), index=index).collect()
    )
    assert [row.n_links for row in result_rows] == [2999] * 3000 + [0] * 100
    assert tile_row_counts[0] <= 3000 * index.listed


def test_invalid_or_incomparable_vectors_have_no_edges(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    result_df = embedding_duplicate_groups(
        table([*rows, *duplicate_rows, (None, [1.0, 2.0], 1)], VECTOR_SCHEMA),
        within="label",
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    assert sorted(result_df.collect()) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_groups(table([])).collect() == []
    assert (
        embedding_duplicate_groups(table([], VECTOR_SCHEMA), within="label").collect()
        == []
    )
