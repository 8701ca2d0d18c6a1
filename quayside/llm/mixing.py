"""Weighted mixing of corpus sources into shuffled shards."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import lengths_to_segment_ids, concat_ranges
from quayside.llm.corpus import prepare_documents, deduplicate_by_key
from quayside.llm.steps import store
from quayside.llm.tasks import broadcast_model, map_texts
from quayside.llm.texts import Words
from quayside.session import get_shuffle_partitions
from quayside.sources.generated import literal_table

MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires fewer than a billion items, so larger mixes use larger blocks.
_MAX_BLOCKS = 900_000_000
_MAX_DOCUMENTS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class SourceMix:
    """The result of :func:`mix_sources`, as two DataFrames.

    ``documents`` has ``doc_id``, ``source``, and the word counts ``size``, ``source_size`` and ``target`` (per source).
    ``draws`` has one row per sampled copy of a document: ``doc_id``, ``size``, the zero-based ``epoch``, the number
    of ``words`` sampled, the ``shard``, and the shard's sort keys: block ``position`` and ``offset`` within the block.
    """

    documents: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return ``documents`` with the total words sampled, including repeats (``taken``), and the number of ``copies``."""
        totals = self.draws.groupBy("doc_id").agg(
            F.sum("words").alias("taken"), F.count("*").alias("copies")
        )
        return self.documents.join(totals, "doc_id", "left").fillna(
            0, ["taken", "copies"]
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: the ``shard`` and full ``document`` struct of each draw, sorted within each shard."""
        docs, _ = deduplicate_by_key(docs, "doc_id", ["text", "source"])
        sampled = docs.select("doc_id", F.struct("*").alias("document")).join(
            self.draws, "doc_id"
        )
        truncated_text = F.array_join(
            F.slice(F.split("document.text", r"(?<=\S)(?=\s)"), 1, F.col("words")), ""
        )
        text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
            F.col("document.text")
        )
        ordered = sampled.repartition("shard").sortWithinPartitions(
            "shard", "position", "offset"
        )
        return ordered.select(
            "shard", F.col("document").withField("text", text).alias("document")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    fraction: float = 1.0,
    max_epochs: float = 3,
    whole_documents: bool = False,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> SourceMix:
    """Sample ``fraction`` times the corpus word count, split across ``source`` values in proportion to ``weights``.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. A sequence is instead assigned cyclically
    to the sources in code point order, nulls last. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the other sources by weight. Words are delimited by ASCII whitespace.

    Each source's documents are shuffled, concatenated and repeated for each epoch until its target is reached. The
    last document is truncated to hit the target exactly or, with ``whole_documents``, included if at least half of
    it fits. This stream is split into blocks, and each document belongs to the block it starts in. A
    :class:`ShardAllocationTree` assigns about ``shard_blocks`` blocks to each shard. The result is deterministic for
    a given input and ``seed``, regardless of partitioning.

    The plan has one row per source, so exceeding ``max_sources`` raises ``ValueError``. Null counts as its own source.
    Null or blank texts have size 0 and are never sampled; long texts span multiple blocks. Rows are deduplicated by
    id, keeping the maximum text value; rows with a null id and extra columns are ignored. Empty input produces empty
    DataFrames.
    """
    spark = docs.sparkSession
    docs, num_docs = prepare_documents(
        docs.withColumn("source", F.col("source").cast("string")), "source"
    )
    doc_sizes = store(
        map_texts(
            docs, _count_document_words, "doc_id bigint, source string, size bigint"
        )
    )
    source_stats = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        .take(max_sources + 1)
    )
    if len(source_stats) > max_sources:
        raise ValueError(f"There are more than max_sources={max_sources} sources.")
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    if not isinstance(weights, Mapping):
        weights = {
            row.source: weight for row, weight in zip(source_stats, cycle(weights))
        }

    source_sizes = np.array([row.size for row in source_stats], float)
    source_weights = np.array(
        [weights.get(row.source, 0) for row in source_stats], float
    )
    targets = allocate_capped_shares(
        fraction * source_sizes.sum(), source_weights, max_epochs * source_sizes
    )
    rounded_targets = np.rint(targets).astype(np.int64)
    block_words = max(block_words, math.ceil(rounded_targets.sum() / _MAX_BLOCKS))
    block_quotas = -(-rounded_targets // block_words)
    tree = ShardAllocationTree(
        block_quotas, math.ceil(block_quotas.sum() / shard_blocks), seed
    )

    docs_per_bucket = min(
        _MAX_DOCUMENTS_PER_BUCKET, num_docs // (8 * get_shuffle_partitions(spark)) + 1
    )
    plan_rows = [
        (
            row.source,
            source_id,
            row.size,
            targets[source_id],
            rounded_targets[source_id],
            math.ceil(row.n / docs_per_bucket),
        )
        for source_id, row in enumerate(source_stats)
    ]
    plan_schema = "name string, number bigint, source_size bigint, target double, goal bigint, lanes bigint"
    documents = doc_sizes.join(
        F.broadcast(literal_table(spark, plan_rows, plan_schema)),
        F.expr("source <=> name"),
    )

    broadcast_tree = broadcast_model(spark, tree)
    shards = spark.range(
        tree.shards,
        numPartitions=max(1, min(tree.shards, get_shuffle_partitions(spark))),
    )
    block_assignments = shards.mapInArrow(
        lambda batches: broadcast_tree.value.deal(batches),
        "number bigint, block bigint, shard bigint, position bigint",
    )
    draws = _build_document_copies(documents, whole_documents, block_words, seed).join(
        block_assignments.hint("merge"), ["number", "block"]
    )
    return SourceMix(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        draws.select("doc_id", "size", "epoch", "words", "shard", "position", "offset"),
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess to uncapped entries until no share exceeds its cap."""
    if total < 0 or not np.isfinite(weights).all() or (weights < 0).any():
        raise ValueError(
            "Weights and the share of the corpus must be finite and not negative."
        )
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exceeds_cap := shares > caps).any():
            break
        shares[exceeds_cap], is_active[exceeds_cap] = caps[exceeds_cap], False
    return shares


class ShardAllocationTree:
    """Assigns ``quotas[s]`` blocks from each source ``s`` to equal-sized shards, emulating a global shuffle.

    Each node of a binary tree over the shards splits its blocks between its children with a multivariate
    hypergeometric draw seeded by the node. A task can therefore compute its shard's blocks independently of other
    tasks, by following a single root-to-leaf path.
    """

    def __init__(self, quotas: np.ndarray, shards: int, seed: int) -> None:
        self.shards = shards
        self._quotas, self._seed = quotas, seed
        rng = np.random.default_rng([seed])
        self._shifts = rng.integers(np.maximum(quotas, 1))
        self._strides = rng.integers(np.maximum(quotas, 1)) + 1
        while (not_coprime := np.gcd(self._strides, quotas) > 1).any():
            self._strides[not_coprime] += 1

    def blocks_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source id and block index at each position in a shard."""
        total_blocks = int(self._quotas.sum())
        low = 0
        high = self.shards
        starts = np.zeros_like(self._quotas)
        counts = self._quotas
        while high - low > 1:
            middle = (low + high) // 2
            left_size = (
                total_blocks * middle // self.shards - total_blocks * low // self.shards
            )
            left_counts = self._random(low, high).multivariate_hypergeometric(
                counts, left_size
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                starts = starts + left_counts
                counts = counts - left_counts
        order = self._random(low, high).permutation(counts.sum())
        source_ids = lengths_to_segment_ids(counts)[order]
        slots = concat_ranges(starts, counts)[order]
        # Slots are disjoint across shards, and a stride coprime with the quota makes this mapping a permutation.
        return (
            source_ids,
            (slots * self._strides[source_ids] + self._shifts[source_ids])
            % self._quotas[source_ids],
        )

    def deal(self, shards: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the block assignments for each input shard id, one row per block."""
        for shard in (
            shard_id for batch in shards for shard_id in batch["id"].to_pylist()
        ):
            source_ids, blocks = self.blocks_of(shard)
            placement_columns = {
                "shard": np.full(len(blocks), shard),
                "position": np.arange(len(blocks)),
            }
            yield pa.record_batch(
                {"number": source_ids, "block": blocks, **placement_columns}
            )

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self._seed, low, high])


def _count_document_words(batch: pa.RecordBatch) -> dict:
    return {
        "doc_id": batch["doc_id"],
        "source": batch["source"],
        "size": Words.of(batch["text"]).lengths,
    }


def _build_document_copies(
    documents: DataFrame, whole_documents: bool, block_words: int, seed: int
) -> DataFrame:
    """Return one row per document copy, with its block and offset in the source's stream.

    Cumulative sums are computed per hash bucket (``lane``) so that a large source is not processed by a single task.
    """
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    size = F.col("size")
    bucketed = documents.filter(size > 0).withColumn("lane", F.pmod(doc_hash, "lanes"))
    bucket_sizes = bucketed.groupBy("number", "lane").agg(F.sum(size).alias("size"))
    bucket_start = F.sum(size).over(Window.partitionBy("number").orderBy("lane")) - size
    offset_in_bucket = (
        F.sum(size).over(
            Window.partitionBy("number", "lane").orderBy(doc_hash, "doc_id")
        )
        - size
    )
    with_offsets = bucketed.join(
        bucket_sizes.select("number", "lane", bucket_start.alias("lane_start")),
        ["number", "lane"],
    )
    with_offsets = with_offsets.withColumn(
        "first_start", F.col("lane_start") + offset_in_bucket
    )

    with_epochs = with_offsets.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("goal DIV source_size")))
    )
    copies = with_epochs.withColumn(
        "start", F.col("epoch") * F.col("source_size") + F.col("first_start")
    )
    remaining_words = F.col("goal") - F.col("start")
    return copies.filter(
        2 * remaining_words >= size if whole_documents else remaining_words > 0
    ).select(
        "doc_id",
        "size",
        "epoch",
        (size if whole_documents else F.least(size, remaining_words)).alias("words"),
        "number",
        F.expr(f"start DIV {block_words}").alias("block"),
        (F.col("start") % block_words).alias("offset"),
    )
