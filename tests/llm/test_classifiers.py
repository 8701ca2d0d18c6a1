"""Tests for the quality and toxicity classifiers: components against brute force, end to end on held-out labels."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.corpus import sample_within_budget
from quayside.llm.label_model import LabelModel
from quayside.llm.labellers import ABSTAIN, JUNK, PROSE
from quayside.llm.quality import fit_quality_classifier
from quayside.llm.queries import read_table, toxicity_scores
from quayside.llm.term_selection import MIN_LIFT, ClassCounts
from quayside.llm.toxicity import score_toxicity
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    texts_by_id,
)
from tests.support import get_data_dir

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def sample_corpus(spark):
    return read_table(spark, get_data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def classifier(sample_corpus):
    return fit_quality_classifier(sample_corpus.filter("doc_id % 2 = 0"))


def test_sample_respects_row_and_size_limits_and_ignores_row_order(frame):
    rows = [(doc_id, "x" * (10 + 5000 * (doc_id % 50 == 0))) for doc_id in range(2000)]

    def collect_sample(rows, max_rows):
        return sorted(
            sample_within_budget(
                frame(rows, DOCUMENT_SCHEMA),
                len(rows),
                max_rows,
                F.length("text"),
                1000,
            ).collect()
        )

    assert len(collect_sample(rows, 30)) == 30
    assert len(collect_sample(rows, 300)) == 100
    assert collect_sample(rows, 300) == collect_sample(rows[::-1], 300)


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_prose = rng.random((50_000, 1)) < 0.8
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_prose, PROSE, JUNK)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.priors == pytest.approx([0.2, 0.8], abs=0.02)


def test_quality_predictions_match_held_out_labels(spark, classifier, sample_corpus):
    labels_df = read_table(spark, get_data_dir("sf0.01"), "labels")
    scored_df = classifier.score(sample_corpus.filter("doc_id % 2 = 1")).join(
        labels_df, "doc_id"
    )
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99
    assert keep_rate_by_label[0] <= 0.05


def test_quality_classifier_scores_full_text_of_every_row(table, classifier):
    # Synthetic junk appended to a long stretch of prose.
    rows = [
        (1, generate_text(1, 5000)),
        (2, generate_text(1, 5000) + " BUY!! NOW!!" * 20_000),
        *EDGE_CASE_ROWS,
    ]
    scored = classifier.score(table(rows)).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.kept for row in scored[:2]] == [True, False]
    assert [row.score for row in scored[2:5]] == [0, 0, 0]
    expected = [
        row
        for row, prediction in zip(table(rows).collect(), scored, strict=True)
        if prediction.kept
    ]
    assert classifier.filter(table(rows)).collect() == expected


def test_quality_classifier_keeps_all_prose_in_clean_corpus(table):
    docs_df = table(
        [
            *((doc_id, generate_text(doc_id, 1 + doc_id)) for doc_id in range(200)),
            *EDGE_CASE_ROWS,
        ]
    )
    rejected_df = fit_quality_classifier(docs_df).score(docs_df).filter("NOT kept")
    assert [row.doc_id for row in rejected_df.collect()] == [9001, 9002, 9003]


def test_classifier_fitted_on_empty_corpus_returns_neutral_score(table):
    empty_classifier = fit_quality_classifier(table([]))
    assert empty_classifier.score(table([])).collect() == []
    assert empty_classifier.score(table([(1, "some words")])).collect() == [
        (1, 0.5, True)
    ]


def test_block_max_search_is_exact_and_breaks_ties_by_index():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (3000, 60)) * (
        rng.random((3000, 60)) < 1 / np.arange(2, 62)
    )
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], term_count=60)
    for query in matrix[:300]:
        cosines = (matrix @ query).round(12)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")[:7]
            if cosines[vec_id] > 0
        ]
        nearest_ids, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert nearest_ids.tolist() == expected_ids
        assert similarities == pytest.approx(cosines[expected_ids])


def test_toxicity_is_accurate_and_calibrated_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    scores, labels = np.array(
        scored_df.filter("held_out").select("score", "toxic").collect()
    ).T
    assert (scores[labels == 1] >= 0.5).mean() >= 0.85
    assert (scores[labels == 0] >= 0.5).mean() <= 0.01
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_toxicity_reports_terms_and_neighbours_and_handles_edge_cases(table):
    # Nonsense words stand in for toxic terms.
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60) + " Blorgface, snarfwit!" * (doc_id % 4 == 0),
        )
        for doc_id in range(120)
    ]
    rows += [
        (200, f"{generate_text(200, 40_000)} blorgfaces snarfwit"),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)),
        (4, 0),
        (101, None),
        (None, 1),
        (777, 1),
    ]
    scored = score_toxicity(
        table(rows), table([*labels, (9001, 0)], LABEL_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in scored) == list(texts_by_id(rows))
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.5} == {
        *range(0, 120, 4),
        200,
    }
    unlabelled_row = next(row for row in scored if row.doc_id == 116)
    assert set(unlabelled_row.terms) == {
        "blorgface",
        "blorgfa-",
        "blorg-",
        "blo-",
        "snarfwit",
        "snarfwi-",
        "snarf-",
        "sna-",
    }
    assert unlabelled_row.neighbours[0].doc_id in range(0, 100, 4)


def test_toxic_near_duplicates_do_not_make_benign_terms_toxic(table):
    # Nonsense words stand in for toxic terms.
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60) + " Blorgface, snarfwit!" * (doc_id % 4 == 0),
        )
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    near_duplicates = [
        (
            doc_id,
            f"{replace_random_words(generate_text(500, 400), doc_id, 1)} marmalade blorgface",
        )
        for doc_id in range(500, 520)
    ]
    docs_df = table(
        [*rows, *near_duplicates, (600, f"{generate_text(600, 60)} marmalade")]
    )
    scored_df = score_toxicity(
        docs_df,
        table([*labels, *((doc_id, 1) for doc_id, _ in near_duplicates)], LABEL_SCHEMA),
    )
    benign_row = scored_df.filter("doc_id = 600").first()
    assert benign_row.terms == []
    assert benign_row.score < 0.5


def test_expected_by_chance_equals_mean_over_all_label_permutations():
    class_counts = ClassCounts(4, 12)
    thresholds = np.array([0.0, 2.0, 5.0, 9.0, 15.0, 99.0])
    term_doc_matrix = (
        np.random.default_rng(0).random((300, 16))
        < np.linspace(0.05, 0.95, 300)[:, None]
    )
    term_doc_matrix = term_doc_matrix[term_doc_matrix.any(axis=1)]
    selected_term_counts = []
    for positive_ids in combinations(range(16), 4):
        positive_counts = term_doc_matrix[:, positive_ids].sum(axis=1)
        negative_counts = term_doc_matrix.sum(axis=1) - positive_counts
        evidence = class_counts.evidence(
            positive_counts,
            negative_counts,
            lambda counts: np.log(np.maximum(counts, 1)),
        )
        selected_term_counts.append(
            (
                evidence[12 * positive_counts >= MIN_LIFT * 4 * negative_counts]
                >= thresholds[:, None]
            ).sum(axis=1)
        )
    expected = class_counts.expected_by_chance(
        thresholds, *np.unique(term_doc_matrix.sum(axis=1), return_counts=True)
    )
    assert expected == pytest.approx(np.mean(selected_term_counts, axis=0))


def test_toxicity_learns_from_four_positive_examples(table):
    # Nonsense words stand in for toxic terms.
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40) + " Blorgface, snarfwit!" * (doc_id % 8 == 0),
        )
        for doc_id in range(64)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(32)]
    flagged_df = score_toxicity(table(rows), table(labels, LABEL_SCHEMA)).filter(
        "score >= 0.5"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(range(0, 64, 8))


def test_toxicity_returns_base_rate_when_no_term_predicts_labels(table):
    rows = [*((doc_id, generate_text(doc_id, 60)) for doc_id in range(200)), (201, "")]
    scored_df = score_toxicity(
        table(rows),
        table([(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows], LABEL_SCHEMA),
    )
    assert [(row.terms, round(row.score, 1)) for row in scored_df.collect()] == [
        ([], 0.2)
    ] * len(rows)


def test_toxicity_handles_empty_labels_or_corpus(table):
    assert score_toxicity(
        table([(1, "some words")]), table([], LABEL_SCHEMA)
    ).collect() == [(1, 0.0, [], [])]
    assert score_toxicity(table([]), table([(1, 1)], LABEL_SCHEMA)).collect() == []
