"""k-nearest-neighbour (kNN) toxicity scoring, with the nearest labelled examples returned as evidence."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_offsets,
    distinct,
    to_list_array,
    lengths_to_segment_ids,
)
from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.corpus import (
    bounded_sample,
    prepare_documents,
    sample_within_budget,
    deduplicate_by_key,
)
from quayside.llm.label_model import logistic
from quayside.llm.minhash import shingle_hashes
from quayside.llm.steps import (
    store,
    materialize_with_count,
    materialize_with_metrics,
    stores_result,
)
from quayside.llm.tasks import broadcast_model, map_texts
from quayside.llm.term_selection import ClassCounts, select_discriminative_terms
from quayside.llm.texts import Words, normalize_alphanumeric
from quayside.session import get_shuffle_partitions

# Longer words are also counted under their prefixes of these lengths, so inflected forms share a term.
STEM_LENGTHS = (3, 5, 7)

# Placeholder for all out-of-vocabulary words. It cannot collide with a real word.
_OOV_TERM = " "
# Keeps the inverse-distance weight finite at distance 0.
_MIN_DISTANCE = 0.01
_COUNT_BATCH_BYTES = 4 << 20
_SHINGLE_WORDS = 5
_EVIDENCE_TYPE = pa.list_(
    pa.struct(
        {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic_share": pa.float64()}
    )
)


@stores_result
def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 9,
    max_examples: int = 200_000,
    max_terms: int = 4096,
    max_postings: int = 2_000_000,
    max_fdr: float = 0.05,
) -> DataFrame:
    """Score each document by a weighted vote of its nearest labelled examples under TF-IDF cosine similarity.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Returns ``doc_id``, ``score`` (the estimated probability of
    label 1) and, as evidence, the document's discriminative ``terms`` and its ``neighbours``. Identical texts get
    identical scores.

    Similarity over the full vocabulary would measure topic and language. The vectors therefore use up to
    ``max_terms`` words and stems that indicate toxicity, selected at a false discovery rate of ``max_fdr``, plus one
    out-of-vocabulary term. Term frequencies are log-scaled, and document frequencies are computed over all documents.
    Examples with identical term counts are merged into one neighbour that votes with their fraction of toxic labels.
    The search is exact. Votes are weighted by inverse distance and calibrated with Platt scaling, fitted on the
    examples' leave-one-out votes.

    The model is fitted on a sample of at most ``max_examples`` labelled documents. Exact duplicates and most
    near-duplicates are removed, as every rare word of a heavily duplicated toxic text would otherwise appear
    discriminative. The index is broadcast and holds as many examples as fit within ``max_postings``.

    Null texts and texts without words have no neighbours and are scored with a vote of 0. Texts are never truncated.
    Distance ties are broken by smallest id. Null labels and labels for unknown documents are ignored, and conflicting
    labels resolve to the maximum. Documents are deduplicated by id, keeping the maximum text; rows with a null id and
    other columns are ignored. All scores are 0 if there are no examples, and empty input produces empty output.
    """
    spark = docs.sparkSession
    docs, doc_count = prepare_documents(docs)
    docs = docs.withColumn("text", F.make_valid_utf8("text"))
    examples, class_counts = materialize_with_metrics(
        _sample_examples(docs, labels, max_examples),
        positives=F.count_if(F.col("toxic") == 1),
        negatives=F.count_if(F.col("toxic") == 0),
    )
    examples = F.broadcast(examples)
    selected_terms = select_discriminative_terms(
        _count_terms_by_label(docs.join(examples, "doc_id")),
        ClassCounts(**class_counts),
        max_terms,
        max_fdr,
    )
    vocabulary = pa.array([_OOV_TERM, *selected_terms])
    term_counts = store(_count_terms_by_document(docs, vocabulary))

    idf = np.ones(len(vocabulary))
    for term, doc_freq in (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        idf[term] += np.log((doc_count + 1) / (doc_freq + 1))
    labelled_df, labelled_count = materialize_with_count(
        term_counts.join(examples, "doc_id").filter(F.size("terms") > 0)
    )
    sampled_df = sample_within_budget(
        labelled_df, labelled_count, max_examples, F.size("terms"), max_postings
    )
    merged_df = sampled_df.groupBy("terms", "counts").agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("toxic").alias("toxic"),
        F.count("*").alias("total"),
    )
    knn_index = _KnnIndex(merged_df.toArrow().sort_by("doc_id"), idf, neighbours)
    broadcast_index = broadcast_model(spark, knn_index)

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = to_list_array(
                vocabulary.take(batch["terms"].flatten()),
                batch["terms"].value_lengths().to_numpy(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "terms": terms,
                    **broadcast_index.value.vote_on(batch),
                }
            )

    evidence_type = "array<struct<doc_id: bigint, cosine: double, toxic_share: double>>"
    votes_df = term_counts.repartition(
        get_shuffle_partitions(spark), "doc_id"
    ).mapInArrow(
        compute_votes,
        f"doc_id bigint, terms array<string>, vote double, neighbours {evidence_type}",
    )
    score = F.lit(0.0)
    if len(knn_index):
        slope, intercept = _fit_platt_scaling(
            spark.range(len(knn_index)), broadcast_index
        )
        score = 1 / (1 + F.exp(-slope * F.col("vote") - intercept))
    return votes_df.select(
        "doc_id",
        score.alias("score"),
        F.array_remove("terms", _OOV_TERM).alias("terms"),
        "neighbours",
    )


class _KnnIndex:
    """kNN index of labelled examples.

    Each example represents ``total`` documents with identical term counts, of which ``toxic`` are labelled toxic.
    """

    def __init__(self, examples: pa.Table, idf: np.ndarray, neighbours: int) -> None:
        self._idf, self._neighbours = idf, neighbours
        self._doc_ids, self._toxic, self._total = (
            examples[name].to_numpy() for name in ("doc_id", "toxic", "total")
        )
        self._terms, self._weights, self._bounds = self._vectors(
            examples["terms"].combine_chunks(), examples["counts"].combine_chunks()
        )
        self._index = BlockMaxIndex(
            lengths_to_segment_ids(np.diff(self._bounds)),
            self._terms,
            self._weights,
            len(idf),
        )

    def __len__(self) -> int:
        return len(self._doc_ids)

    def vote_on(self, docs: pa.RecordBatch) -> dict:
        """Return the ``vote`` and ``neighbours`` of each document. Identical vectors are searched only once."""
        terms, weights, offsets = self._vectors(docs["terms"], docs["counts"])
        query_cache: dict[bytes, int] = {}
        indices, votes, evidence = [], [], []
        for start, end in pairwise(offsets):
            indices.append(
                query_cache.setdefault(
                    terms[start:end].tobytes() + weights[start:end].tobytes(),
                    len(votes),
                )
            )
            if indices[-1] == len(votes):
                nearest, cosines = self._index.nearest(
                    terms[start:end], weights[start:end], self._neighbours
                )
                toxic_shares = self._toxic[nearest] / self._total[nearest]
                votes.append(_weighted_vote(cosines, toxic_shares))
                evidence.append(
                    list(
                        zip(self._doc_ids[nearest], cosines, toxic_shares, strict=True)
                    )
                )
        return {
            "vote": np.array(votes)[indices],
            "neighbours": pa.array(evidence, _EVIDENCE_TYPE).take(indices),
        }

    def votes_of_others(self, example_idx: int) -> Iterator[dict]:
        """Yield the leave-one-out vote for each label present among an example's documents."""
        span = slice(self._bounds[example_idx], self._bounds[example_idx + 1])
        nearest, cosines = self._index.nearest(
            self._terms[span], self._weights[span], self._neighbours + 1
        )
        totals = self._total[nearest] - (nearest == example_idx)
        top_k = np.flatnonzero(totals)[: self._neighbours]
        for label, count in enumerate(
            (
                self._total[example_idx] - self._toxic[example_idx],
                self._toxic[example_idx],
            )
        ):
            if count:
                toxic_shares = (
                    self._toxic[nearest] - label * (nearest == example_idx)
                )[top_k] / totals[top_k]
                yield {
                    "vote": _weighted_vote(cosines[top_k], toxic_shares),
                    "label": label,
                    "documents": int(count),
                }

    def _vectors(
        self, terms: pa.ListArray, counts: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build L2-normalized TF-IDF vectors and return their term ids, weights and row offsets."""
        lengths = terms.value_lengths().to_numpy()
        term_ids = terms.flatten().to_numpy()
        weights = (1 + np.log(counts.flatten().to_numpy())) * self._idf[term_ids]
        rows = lengths_to_segment_ids(lengths)
        return (
            term_ids,
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
            lengths_to_offsets(lengths),
        )


def _weighted_vote(cosines: np.ndarray, toxic_shares: np.ndarray) -> float:
    weights = 1 / (1 + _MIN_DISTANCE - cosines)
    return float(weights @ toxic_shares / weights.sum()) if len(cosines) else 0.0


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id`` and ``toxic``, deduplicated by MinHash and label."""

    def compute_minhash(batch: pa.RecordBatch) -> dict:
        shingles = shingle_hashes(batch["text"], _SHINGLE_WORDS)
        minhashes = np.zeros(len(batch), np.int64)
        minhashes[shingles.lengths > 0] = shingles.values.view(np.int64)[
            shingles.bounds[:-1][shingles.lengths > 0]
        ]
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "least": minhashes}

    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    valid_labels, label_count = deduplicate_by_key(valid_labels, "doc_id", ["toxic"])
    sampled_df = docs.join(
        F.broadcast(bounded_sample(valid_labels, "doc_id", label_count, max_examples)),
        "doc_id",
    )
    minhash_df = map_texts(
        sampled_df, compute_minhash, "doc_id bigint, toxic int, least bigint"
    )
    return (
        minhash_df.groupBy("least", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words and stems, plus the term index and row index of each occurrence."""
    words = Words.of(normalize_alphanumeric(pc.utf8_lower(texts)))
    encoded = pc.dictionary_encode(words.values)
    forms = [encoded.dictionary]
    word_lengths = pc.utf8_length(encoded.dictionary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            encoded.dictionary, length, np.iinfo(np.int32).max, "-"
        )
        forms.append(pc.if_else(pc.greater(word_lengths, length), stems, None))
    terms = pc.dictionary_encode(pa.concat_arrays(forms))
    codes = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
        .take(encoded.indices.to_numpy(), axis=1)
    )
    return (
        terms.dictionary,
        codes[codes >= 0],
        np.broadcast_to(words.owners(), codes.shape)[codes >= 0],
    )


def _count_terms_by_label(examples: DataFrame) -> DataFrame:
    """Count the toxic and non-toxic examples that contain each term. Returns partial counts per batch."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        terms, codes, rows = _extract_terms(batch["text"])
        rows, codes = np.divmod(distinct(rows << 32 | codes), 1 << 32)
        toxic_counts = np.bincount(codes, batch["toxic"].to_numpy()[rows]).astype(
            np.int64
        )
        return {
            "term": terms,
            "positive": toxic_counts,
            "negative": np.bincount(codes) - toxic_counts,
        }

    return map_texts(
        examples,
        count_batch,
        "term string, positive bigint, negative bigint",
        _COUNT_BATCH_BYTES,
    )


def _count_terms_by_document(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        terms, codes, rows = _extract_terms(batch["text"])
        row_term_keys = (
            rows << 32 | pc.index_in(terms, vocabulary).fill_null(0).to_numpy()[codes]
        )
        row_term_keys, counts = np.unique(row_term_keys, return_counts=True)
        rows, terms = np.divmod(row_term_keys, 1 << 32)
        sizes = np.bincount(rows, minlength=len(batch))
        # A single-term vector has the same direction regardless of its count.
        counts[sizes[rows] == 1] = 1
        return {
            "doc_id": batch["doc_id"],
            "terms": to_list_array(terms, sizes),
            "counts": to_list_array(counts, sizes),
        }

    return map_texts(
        docs, count_batch, "doc_id bigint, terms array<bigint>, counts array<bigint>"
    )


def _fit_platt_scaling(
    example_indices: DataFrame, broadcast_index: Broadcast
) -> tuple[float, float]:
    """Fit Platt scaling on the examples' leave-one-out votes and return the slope and intercept."""

    def compute_leave_one_out_votes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                vote
                for idx in batch["id"].to_pylist()
                for vote in broadcast_index.value.votes_of_others(idx)
            ]
            yield pa.RecordBatch.from_pylist(records)

    votes_df = example_indices.mapInArrow(
        compute_leave_one_out_votes, "vote double, label bigint, documents bigint"
    )
    histogram = (
        votes_df.groupBy(F.round("vote", 3), "label").agg(F.sum("documents")).collect()
    )
    votes, labels, doc_counts = np.array(sorted(histogram)).T
    n_positive = doc_counts @ labels
    n_negative = doc_counts @ (1 - labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack((votes, np.ones_like(votes)))
    coefs = np.zeros(2)
    # Use an upper bound on the Hessian of the loss so steps never overshoot, even if the classes are separable.
    inv_hessian_bound = np.linalg.pinv((features.T * doc_counts) @ features / 4)
    for _ in range(5000):
        coefs -= inv_hessian_bound @ (
            features.T @ (doc_counts * (logistic(features @ coefs) - targets))
        )
    if coefs[0] <= 0:
        # Leave-one-out biases an example's own group against its label, so a non-positive slope means the votes
        # carry no signal. Fall back to the base rate.
        return 0.0, float(np.log((doc_counts @ targets) / (doc_counts @ (1 - targets))))
    return float(coefs[0]), float(coefs[1])
