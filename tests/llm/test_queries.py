"""Tests for the predefined queries on a sample corpus against SQL or brute-force references."""

import hashlib

import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from tests.llm.corpora import texts_by_id, split_words
from tests.llm.test_repeats import brute_force_span_dedup
from tests.support import assert_matches_sql, assert_rows_equal, get_data_dir


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return texts_by_id([(doc["doc_id"], doc["text"]) for doc in docs])


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_HITS_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["benchmark_overlap", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    ctes = ", ".join(
        f"{name} AS (FROM '{folder}/{name}.parquet')"
        for name in ("documents", "benchmark")
    )
    assert_matches_sql(query(spark, folder), f"WITH {ctes} FROM ({sql})", folder)


def test_repeated_bytes_digests_match_brute_force(spark, folder, texts):
    reference = brute_force_span_dedup(
        {doc_id: text.encode() for doc_id, text in texts.items()}, 100, keep_first=True
    )
    expected = [
        (doc_id, *counts, len(spans), digest(bytes(kept_bytes)))
        for doc_id, (*counts, spans, kept_bytes) in reference.items()
    ]
    assert_rows_equal(queries.repeated_bytes(spark, folder), expected)


def test_repeated_passages_digests_match_brute_force(spark, folder, texts):
    reference = brute_force_span_dedup(
        {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()},
        35,
        keep_first=False,
    )
    expected = [
        (doc_id, *counts, digest(" ".join(kept_words).encode()))
        for doc_id, (*counts, _, kept_words) in reference.items()
    ]
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)
