"""Tests for source mixing: per-source targets, shard allocation and output rows."""

from collections import Counter

import numpy as np
import pytest

from quayside.llm.mixing import ShardAllocationTree, allocate_capped_shares, mix_sources
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, texts_by_id, split_words

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def corpus():
    """Build a skewed corpus: one source has most rows and a very long text, another is too small for its weight."""
    sources = ["hot"] * 150 + ["B"] * 5 + ["é"] * 40 + [None] * 40
    rows = [
        (doc_id, generate_text(doc_id, 10 + doc_id % 90), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (500, generate_text(500, 5000), "hot"),
        (501, "", "zero"),
        *((*row, "hot") for row in EDGE_CASE_ROWS),
    ]


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = np.array([5.0, 2.0, 1.0, 0.0])
    assert allocate_capped_shares(
        100, weights, np.array([10.0, 40.0, 99.0, 99.0])
    ).tolist() == [10, 40, 50, 0]
    assert allocate_capped_shares(
        100, weights, np.array([10.0, 0.0, 20.0, 99.0])
    ).tolist() == [10, 0, 20, 0]


def test_tree_assigns_each_block_once_to_balanced_shuffled_shards():
    quotas = np.array([6000, 0, 3000, 1, 1000])
    tree = ShardAllocationTree(quotas, shards=97, seed=3)
    shards = [tree.blocks_of(shard) for shard in range(97)]
    assigned_blocks = sorted(
        pair for sources, blocks in shards for pair in zip(sources, blocks, strict=True)
    )
    assert assigned_blocks == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert {len(sources) for sources, _ in shards} == {103, 104}
    assert np.var([(sources == 0).sum() for sources, _ in shards]) == pytest.approx(
        103 * 0.6 * 0.4, rel=0.4
    )
    assert all((np.diff(sources) < 0).any() for sources, _ in shards)


def test_each_source_meets_exact_target_word_count(table):
    mix = mix_sources(
        table(corpus(), SOURCE_DOCUMENT_SCHEMA),
        [5, 2, 1],
        block_words=64,
        shard_blocks=40,
    )
    report = mix.report().collect()
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in texts_by_id(corpus()).items()
    }
    assert sorted((row.doc_id, row.size) for row in report) == list(word_counts.items())

    small_source_words = sum(row.size for row in report if row.source == "B")
    remaining_words = sum(word_counts.values()) - 3 * small_source_words
    targets = {
        "B": 3 * small_source_words,
        "hot": remaining_words * 2 / 9,
        "zero": 0,
        "é": remaining_words * 5 / 9,
        None: remaining_words * 2 / 9,
    }
    capped_target = 3 * sum(row.size for row in report if row.source == "é")
    assert targets["é"] > capped_target
    targets |= {
        "é": capped_target,
        "hot": (remaining_words - capped_target) / 2,
        None: (remaining_words - capped_target) / 2,
    }
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in report if row.source == source) == round(target)
    assert all(row.taken <= 3 * row.size for row in report)

    output_word_counts = Counter()
    for row in mix.rows(table(corpus(), SOURCE_DOCUMENT_SCHEMA)).collect():
        output_word_counts[row.document.doc_id] += len(split_words(row.document.text))
    assert output_word_counts == {row.doc_id: row.taken for row in report if row.taken}


def test_whole_document_mix_depends_on_seed_but_not_row_order(table):
    def collect_sample(rows, seed):
        mix = mix_sources(
            table(rows, SOURCE_DOCUMENT_SCHEMA),
            {"é": 1, None: 1},
            0.3,
            whole_documents=True,
            block_words=64,
            seed=seed,
        )
        return sorted(mix.draws.collect())

    sampled_rows = collect_sample(corpus(), seed=1)
    assert (
        sampled_rows
        == collect_sample(corpus()[::-1], seed=1)
        != collect_sample(corpus(), seed=2)
    )
    assert all(
        row.words == row.size and 155 <= row.doc_id < 235 for row in sampled_rows
    )
    total_words = sum(len(split_words(text)) for text in texts_by_id(corpus()).values())
    assert sum(row.words for row in sampled_rows) == pytest.approx(
        0.3 * total_words, abs=100
    )


def test_empty_input_returns_empty_mix(table):
    assert mix_sources(table([], SOURCE_DOCUMENT_SCHEMA), [1]).report().collect() == []


def test_raises_when_max_sources_is_exceeded(table):
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(table(corpus(), SOURCE_DOCUMENT_SCHEMA), [1], max_sources=2)
