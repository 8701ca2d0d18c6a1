"""Near-duplicate document clustering based on the Jaccard similarity of word shingles."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import to_list_array
from quayside.llm.components import connected_components
from quayside.llm.corpus import prepare_documents
from quayside.llm.minhash import (
    Banding,
    compute_shingle_overlap,
    parity_bitmaps,
    shingle_hashes,
)
from quayside.llm.steps import (
    prepare_for_skew_join,
    store,
    materialize_with_count,
    materialize_with_metrics,
    stores_result,
)
from quayside.llm.tasks import map_texts

# Factor by which the number of centres per bucket grows on each iteration.
CENTRE_GROWTH = 64

_BITMAP_WORDS = 32
_MEMBERS_PER_SALT = 256


@dataclass(frozen=True)
class _SimilarityCriteria:
    shingle_words: int
    threshold: Fraction

    def holds(self, intersection_size: Column, union_size: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic so exact ties pass."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def allows(self, difference_size: Column, total_size: Column) -> Column:
        """Check whether two sets with this symmetric difference size and combined size meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference_size.cast("bigint") * (
            denominator + numerator
        ) <= total_size * (denominator - numerator)


@stores_result
def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``
    (whether the document has that id).

    Exact duplicates are collapsed first. MinHash LSH then generates candidates, with a false negative rate of about
    ``miss_probability`` at the threshold and a much lower one for more similar pairs. Each bucket is compared as a
    star graph centred on its smallest id, and every edge is verified on the full shingle sets. Only buckets that
    still span multiple components get additional centres, so no connection within a bucket is missed.

    Null, empty or blank texts have no shingles and form singleton components. Texts are never truncated. Rows are
    deduplicated by id, keeping the maximum text value; rows with a null id and extra columns are ignored. Empty
    input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words >= 1):
        raise ValueError(
            "The threshold and the miss probability are shares, and a shingle has at least one word."
        )
    docs, _ = prepare_documents(docs)
    criteria = _SimilarityCriteria(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    hashed_docs = store(
        _compute_lsh_buckets(
            docs, shingle_words, Banding.for_threshold(threshold, miss_probability)
        )
    )
    canonical_ids = store(
        hashed_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )

    unique_docs = hashed_docs.join(
        canonical_ids, F.col("doc_id") == F.col("original"), "left_semi"
    )
    components = _find_components(
        docs,
        unique_docs.select("doc_id", F.explode("buckets").alias("bucket")),
        criteria,
    )
    digest_components = canonical_ids.join(
        components.withColumnRenamed("node", "original"), "original", "left"
    )
    component_id = F.coalesce("component_id", "original", "doc_id")
    return hashed_docs.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def _compute_lsh_buckets(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = shingle_hashes(batch["text"], shingle_words)
        buckets = to_list_array(
            banding.buckets(shingle_sets).ravel(),
            (shingle_sets.lengths > 0) * banding.bands,
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_shingles": shingle_sets.lengths,
            "buckets": buckets,
        }

    with_digest = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    return map_texts(
        with_digest,
        hash_batch,
        "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>",
    )


def _find_components(
    docs: DataFrame, members: DataFrame, criteria: _SimilarityCriteria
) -> DataFrame:
    """Compute connected components from the verified near-duplicate pairs within each LSH bucket."""
    bucket_centres = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    candidates = store(
        members.join(prepare_for_skew_join(bucket_centres.drop("n")), "bucket").filter(
            "doc_id != centre"
        )
    )
    candidate_ids = candidates.select(
        F.explode(F.array("doc_id", "centre")).alias("doc_id")
    ).distinct()
    texts = store(docs.join(candidate_ids, "doc_id", "left_semi"))
    components = connected_components(
        _verify_candidate_pairs(candidates, texts, criteria)
    )

    # Drop each centre once it has been compared with its whole bucket.
    # A bucket is resolved when its remaining members all belong to one component.
    pending = candidates.drop("centre")
    num_centres = CENTRE_GROWTH
    shingle_stats = None
    while True:
        pending, metrics = materialize_with_metrics(
            _find_unresolved_members(pending, components, num_centres),
            most=F.max("outsiders"),
        )
        if metrics["most"] is None:
            return components
        if shingle_stats is None:
            shingle_stats = store(
                _filter_linkable_documents(
                    texts.join(pending.select("doc_id").distinct(), "doc_id"), criteria
                )
            )
        pending = pending.join(shingle_stats, "doc_id")
        edges, num_edges = materialize_with_count(
            _verify_candidate_pairs(
                _find_cross_component_candidates(pending, criteria), texts, criteria
            )
        )
        if num_edges:
            components = connected_components(components.union(edges))
        if metrics["most"] <= num_centres:
            return components
        pending = pending.filter("NOT is_centre").select("bucket", "doc_id")
        num_centres = num_centres * CENTRE_GROWTH


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, num_centres: int
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Members of a bucket's largest component do not need to be compared with each other, so about ``num_centres`` new
    centres are sampled from the members outside it (counted in ``outsiders``).
    """
    with_components = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_components = with_components.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    component_sizes = with_components.groupBy("bucket", "component_id").agg(
        F.count("*").alias("n")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component_id")).component_id.alias("largest"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.ceil(F.sum("n") / _MEMBERS_PER_SALT).alias("lanes"),
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", F.lit(num_centres)), "outsiders") < num_centres
    )
    is_centre = is_sampled & (F.col("component_id") != F.col("largest"))
    return with_components.join(
        prepare_for_skew_join(bucket_stats.filter("outsiders > 0")), "bucket"
    ).withColumn("is_centre", is_centre)


def _filter_linkable_documents(
    texts: DataFrame, criteria: _SimilarityCriteria
) -> DataFrame:
    """Keep documents whose fraction of shingles shared with others (``n_shared / n_shingles``) meets the threshold.

    Pages that only share boilerplate inflate buckets without being near-duplicates. This prunes them in linear time.
    The remaining documents get a parity ``bitmap`` used to bound their pairwise overlap.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = shingle_hashes(batch["text"], criteria.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.lengths,
            "bitmap": to_list_array(
                parity_bitmaps(shingle_sets, _BITMAP_WORDS).ravel(),
                np.full(len(batch), _BITMAP_WORDS),
            ),
            "shingles": to_list_array(
                shingle_sets.values.view(np.int64), shingle_sets.lengths
            ),
        }

    shingle_sets = map_texts(
        texts,
        shingle_batch,
        "doc_id bigint, n_shingles bigint, bitmap array<bigint>, shingles array<bigint>",
    )
    shingles = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    unshared_counts = (
        doc_frequencies.filter("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    shingle_stats = shingle_sets.drop("shingles").join(
        unshared_counts, "doc_id", "left"
    )
    shingle_stats = shingle_stats.withColumn(
        "n_shared", F.col("n_shingles") - F.zeroifnull("n_private")
    )
    return shingle_stats.filter(criteria.holds(F.col("n_shared"), F.col("n_shingles")))


def _find_cross_component_candidates(
    members: DataFrame, criteria: _SimilarityCriteria
) -> DataFrame:
    """Pair each centre with its bucket's members from other components, pruning pairs that cannot meet the threshold.

    Large buckets are salted, with their centres replicated to every salt value (``lane``). The pruning bounds are cheap
    bit operations evaluated inside the join, so documents just below the threshold emit no rows and shuffle no text.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    centres = members.filter("is_centre").select(
        "bucket", F.struct("*").alias("hub"), all_salts
    )
    salted = members.withColumn("lane", F.pmod(F.xxhash64("doc_id"), "lanes"))

    total_size = F.col("n_shingles") + F.col("hub.n_shingles")
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("hub.bitmap")[i]))
        for i in range(_BITMAP_WORDS)
    )
    candidates = salted.join(centres, ["bucket", "lane"]).filter(
        F.col("component_id") != F.col("hub.component_id")
    )
    candidates = candidates.filter(
        ~F.col("is_centre") | (F.col("doc_id") > F.col("hub.doc_id"))
    )
    for min_difference in (
        total_size - 2 * F.least("n_shared", "hub.n_shared"),
        hamming_distance,
    ):
        candidates = candidates.filter(criteria.allows(min_difference, total_size))
    return candidates.select("doc_id", F.col("hub.doc_id").alias("centre"))


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, criteria: _SimilarityCriteria
) -> DataFrame:
    """Return the (``doc_id``, ``centre``) pairs whose exact Jaccard similarity meets the threshold."""

    def compute_overlaps(pairs: pa.RecordBatch) -> dict:
        intersection_sizes, union_sizes = compute_shingle_overlap(
            pairs["text"], pairs["centre_text"], criteria.shingle_words
        )
        return {
            "doc_id": pairs["doc_id"],
            "centre": pairs["centre"],
            "n_common": intersection_sizes,
            "n_union": union_sizes,
        }

    pairs = candidates.select("doc_id", "centre").distinct()
    with_texts = pairs.join(texts, "doc_id").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    overlaps = map_texts(
        with_texts,
        compute_overlaps,
        "doc_id bigint, centre bigint, n_common bigint, n_union bigint",
    )
    return overlaps.filter(criteria.holds(F.col("n_common"), F.col("n_union"))).select(
        "doc_id", "centre"
    )
