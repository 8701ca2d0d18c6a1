"""Tests for the corpus pipeline stages."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from quayside.llm.token_files import read_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, replace_random_words, generate_text

FULL_DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(60)]
# Synthetic low-quality documents, duplicates and a leaked benchmark item.
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(100 + i, 80).upper().replace(" ", "!! ")) for i in range(8)
]
DUPLICATE_DOCS = [
    (200, generate_text(0, 200)),
    (201, replace_random_words(generate_text(1, 200), 0, 2)),
]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 100)} {generate_text(999, 12)}")]


def documents(rows):
    return [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], None)
        for doc_id, text in rows
    ]


@pytest.fixture
def data_dir(frame, tmp_path):
    frame([(1, generate_text(999, 30))], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_junk, {*dict(LOW_QUALITY_DOCS), 9001, 9002, 9003}),
        (corpus_pipeline.drop_near_duplicates, {*dict(DUPLICATE_DOCS), None}),
        (corpus_pipeline.drop_contaminated, {*dict(CONTAMINATED_DOCS), None}),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, table, data_dir, stage, dropped
):
    rows = documents(
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            *EDGE_CASE_ROWS,
        ]
    )
    result_df = stage(spark, table(rows, FULL_DOCUMENT_SCHEMA), data_dir)
    result_rows = result_df.collect()
    assert result_df.columns == DOCUMENT_COLUMNS
    assert {row[0] for row in rows} - {row.doc_id for row in result_rows} == dropped
    assert set(map(tuple, result_rows)) <= set(rows)


def test_mix_and_tokenize_handle_edge_case_rows(spark, table, data_dir):
    rows = documents([*CLEAN_DOCS, *EDGE_CASE_ROWS])
    mixed_row_counts = Counter(
        map(
            tuple,
            corpus_pipeline.mix(
                spark, table(rows, FULL_DOCUMENT_SCHEMA), data_dir
            ).collect(),
        )
    )
    assert set(mixed_row_counts) <= set(rows)
    assert 1 < max(mixed_row_counts.values()) <= 3
    assert corpus_pipeline.tokenize(
        spark, table(rows, FULL_DOCUMENT_SCHEMA), data_dir
    ).count() == len(rows)


@pytest.mark.parametrize("stage", dict(STAGES).values(), ids=dict(STAGES))
def test_empty_input_returns_no_rows(spark, table, data_dir, stage):
    assert stage(spark, table([], FULL_DOCUMENT_SCHEMA), data_dir).collect() == []


def test_pipeline_writes_only_clean_documents_mixed_by_source_weight(
    spark, frame, data_dir
):
    frame(
        documents(
            [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
        ),
        FULL_DOCUMENT_SCHEMA,
    ).write.parquet(f"{data_dir}/documents.parquet")
    result_rows = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.start
    )
    assert {row.doc_id for row in result_rows} <= set(dict(CLEAN_DOCS))
    assert Counter(row.doc_id % 3 for row in result_rows) == {1: 38, 2: 15, 0: 8}
    assert [row.start + row.n_tokens for row in result_rows] == list(
        accumulate(row.n_tokens for row in result_rows)
    )


def test_resumes_from_failed_stage_and_restarts_when_input_changes(
    spark, frame, data_dir, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'cut off') IS NULL")

    def run_with_stages(first_stage, second_stage):
        stages = [
            ("first", first_stage),
            ("second", second_stage),
            ("token_ids", corpus_pipeline.tokenize),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_resumable(spark, data_dir, f"{data_dir}/prepared")

    frame(
        documents([*CLEAN_DOCS, *LOW_QUALITY_DOCS, *CONTAMINATED_DOCS]),
        FULL_DOCUMENT_SCHEMA,
    ).write.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(PySparkException, match="cut off"):
        run_with_stages(corpus_pipeline.drop_junk, failing_stage)
    steps = run_with_stages(failing_stage, corpus_pipeline.drop_contaminated)
    assert [step.rows().count() for step in steps.values()] == [
        len(CLEAN_DOCS) + len(CONTAMINATED_DOCS),
        len(CLEAN_DOCS),
        len(CLEAN_DOCS),
    ]
    tokens_df = read_token_files(spark, (steps["token_ids"].folder / "tokens").uri)
    assert {row.doc_id for row in tokens_df.collect()} == set(dict(CLEAN_DOCS))
    assert run_with_stages(failing_stage, failing_stage) == steps

    frame(documents(DUPLICATE_DOCS), FULL_DOCUMENT_SCHEMA).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(PySparkException, match="cut off"):
        run_with_stages(failing_stage, corpus_pipeline.drop_contaminated)
