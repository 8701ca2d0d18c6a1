"""A weakly supervised text quality classifier that requires no labelled data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from quayside.llm.corpus import prepare_documents, sample_within_budget
from quayside.llm.label_model import LabelModel, logistic
from quayside.llm.labellers import LABELLERS, MIN_WORDS, Labeller, WordFeatures
from quayside.llm.tasks import broadcast_model, map_texts
from quayside.llm.texts import Bytes

FEATURE_BITS = 18
# Each labeller has three possible votes, so there are at most 3 ** MAX_LABELLERS distinct vote patterns.
MAX_LABELLERS = 13

_TRAINING_STEPS = 600
_BATCH_SIZE = 64
_LEARNING_RATE = 1.0
# Dampens the first AdaGrad updates for rare words so that the model does not overfit to individual documents.
_INITIAL_ACCUMULATOR = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over hashed word, word shape and repetition features, with estimated labeller ``accuracies``."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a quality ``score`` from 0 (junk) to 1 (prose), and a ``kept`` flag for each row.

        Each row is scored independently on its full text, so null and duplicate ids pass through. Null or blank
        texts score 0. The threshold is inclusive. Extra columns are ignored.
        """
        scored = self._scored(docs.select("doc_id", "text"), ["doc_id"])
        return scored.select(
            "row.*", "score", (F.col("score") >= threshold).alias("kept")
        )

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`score` keeps, preserving all columns regardless of name. Requires no shuffle."""
        return (
            self._scored(docs, ["*"])
            .filter(F.col("score") >= threshold)
            .select("row.*")
        )

    def _scored(self, docs: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        model = broadcast_model(docs.sparkSession, (self.weights, self.bias))
        input_df = docs.select(
            F.struct(*passthrough_cols).alias("row"), _sanitize_text()
        )
        schema = input_df.select("row", F.lit(0.0).alias("score")).schema
        return map_texts(
            input_df,
            lambda batch: {
                "row": batch["row"],
                "score": _scores(batch["text"], *model.value),
            },
            schema,
        )


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 20_000,
    max_example_bytes: int = 16 << 20,
) -> QualityClassifier:
    """Train a classifier that separates prose from junk, using the votes of heuristic ``labellers`` as weak labels.

    The labellers vote on every document. Expectation-maximisation over the vote pattern counts estimates each
    labeller's accuracy, which gives each document a posterior probability of being prose. These soft labels train a
    logistic regression on a sample of at most ``max_examples`` whole documents and ``max_example_bytes`` of text.

    Null or blank texts are excluded from training. Rows are deduplicated by id, keeping the maximum text value; rows
    with a null id and extra columns are ignored. A model fitted on empty input scores every non-blank text 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be 1 to {MAX_LABELLERS} labellers.")
    docs, num_docs = prepare_documents(docs)
    docs = docs.filter(F.col("text").rlike(r"\S")).select("doc_id", _sanitize_text())

    def apply_labellers(word_features: WordFeatures) -> np.ndarray:
        return np.column_stack(
            [labeller.votes(word_features) for labeller in labellers]
        ).astype(np.uint8)

    def compute_vote_patterns(batch: pa.RecordBatch) -> dict:
        votes = apply_labellers(WordFeatures(batch["text"]))
        return {
            "votes": to_binary_array(
                votes.tobytes(), np.full(len(batch), len(labellers))
            )
        }

    pattern_counts = (
        map_texts(docs, compute_vote_patterns, "votes binary")
        .groupBy("votes")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    votes = Bytes.of(pattern_counts["votes"].combine_chunks()).values.reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(votes, pattern_counts["count"].to_numpy())

    def build_examples(batch: pa.RecordBatch) -> dict:
        word_features = WordFeatures(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "label": label_model.posterior(apply_labellers(word_features)),
            **_build_sparse_features(word_features),
        }

    sample = sample_within_budget(
        docs, num_docs, max_examples, F.octet_length("text"), max_example_bytes
    )
    examples = map_texts(
        sample,
        build_examples,
        "doc_id bigint, label double, features array<int>, shares array<float>",
    )
    weights, bias = _fit_logistic_regression(examples.toArrow().sort_by("doc_id"))
    names = [labeller.name for labeller in labellers]
    return QualityClassifier(
        weights, bias, dict(zip(names, label_model.accuracies().tolist(), strict=True))
    )


def _sanitize_text() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def _hash_features(word_features: WordFeatures) -> np.ndarray:
    """Return a ``(3, num_words)`` array of hashed feature indices: word, word shape and repetition."""
    shape_parts = [
        word_features.kinds,
        word_features.last_kind,
        word_features.last_but_one_kind,
        word_features.is_short + 2 * word_features.is_shouted,
    ]
    shape_codes = np.column_stack(shape_parts).astype(np.uint8).view("<u4").ravel()
    repetition_codes = -1 - (
        word_features.is_stutter + 2 * word_features.ends_old_phrase
    )
    return (
        np.stack((word_features.hashes, mix64(shape_codes), mix64(repetition_codes)))
        >> (64 - FEATURE_BITS)
    ).view(np.int64)


def _build_sparse_features(word_features: WordFeatures) -> dict:
    """Build a sparse vector per text: feature indices (``features``) and length-normalised counts (``shares``)."""
    lengths = word_features.words.lengths
    flat_indices, counts = np.unique(
        word_features.owners << FEATURE_BITS | _hash_features(word_features),
        return_counts=True,
    )
    rows, features = np.divmod(flat_indices, 1 << FEATURE_BITS)
    frequencies = counts / np.maximum(lengths, MIN_WORDS)[rows]
    row_sizes = np.bincount(rows, minlength=len(lengths))
    return {
        "features": to_list_array(features.astype(np.int32), row_sizes),
        "shares": to_list_array(frequencies.astype("f4"), row_sizes),
    }


def _scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    word_features = WordFeatures(texts)
    scores = logistic(
        bias + word_features.shares(weights[_hash_features(word_features)].sum(axis=0))
    )
    return np.where(word_features.words.lengths > 0, scores, 0.0)


def _fit_logistic_regression(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels with AdaGrad. The bias is fixed at the labels' smoothed log-odds."""
    weights = np.zeros(1 << FEATURE_BITS)
    sum_squared_gradients = np.full(1 << FEATURE_BITS, _INITIAL_ACCUMULATOR)
    labels = examples["label"].to_numpy()
    features, frequencies = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "shares")
    )
    lengths = examples["features"].combine_chunks().value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS if len(labels) else 0):
        batch_rows = rng.integers(len(labels), size=_BATCH_SIZE)
        entry_indices = concat_ranges(offsets[batch_rows], lengths[batch_rows])
        segment_ids = lengths_to_segment_ids(lengths[batch_rows])
        feature_ids = features[entry_indices]
        values = frequencies[entry_indices]
        errors = (
            logistic(
                bias
                + np.bincount(
                    segment_ids, weights[feature_ids] * values, len(batch_rows)
                )
            )
            - labels[batch_rows]
        )
        gradient = np.bincount(feature_ids, errors[segment_ids] * values)[
            feature_ids
        ] / len(batch_rows)
        sum_squared_gradients[feature_ids] += gradient**2
        weights[feature_ids] -= (
            _LEARNING_RATE * gradient / np.sqrt(sum_squared_gradients[feature_ids])
        )
    return weights, bias
