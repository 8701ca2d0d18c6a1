"""Document deduplication and bounded sampling for model fitting."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the greatest row by ``order_by`` for each non-null ``key``, and the resulting row count.

    If there are no duplicates, only the key column is shuffled.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    key_count, max_rows_per_key = (
        keyed_df.groupBy(key)
        .agg(F.count("*").alias("n"))
        .agg(F.count("*"), F.max("n"))
        .first()
    )
    if key_count == 0 or max_rows_per_key == 1:
        return keyed_df, key_count
    greatest_row = F.max_by(F.struct("*"), F.struct(*order_by)).alias("greatest")
    return keyed_df.groupBy(key).agg(greatest_row).select("greatest.*"), key_count


def prepare_documents(docs: DataFrame, *extra_cols: str) -> tuple[DataFrame, int]:
    """Return the ``doc_id``, ``text`` and ``extra_cols`` of each document, and the document count.

    Null text becomes an empty string. Rows are deduplicated by ``doc_id``, keeping the greatest text, and rows
    with a null ID are dropped.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), text, *extra_cols),
        "doc_id",
        ["text", *extra_cols],
    )


def bounded_sample(df: DataFrame, key: str, row_count: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``row_count`` input rows, ordered by a hash of their unique ``key``.

    The sample is deterministic. Prefiltering on the hash keeps the sort small.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    cutoff = min(_HASH_RANGE, _HASH_RANGE * (2 * max_rows + 100) // max(row_count, 1))
    return df.filter(key_hash < cutoff).orderBy(key_hash, key).limit(max_rows)


def sample_within_budget(
    docs: DataFrame, row_count: int, max_rows: int, size: Column, max_size: int
) -> DataFrame:
    """Return a :func:`bounded_sample` of documents whose total ``size`` is at most ``max_size``.

    Documents larger than a quarter of ``max_size`` are skipped.
    """
    doc_sizes = docs.select("doc_id", size.alias("size")).filter(
        F.col("size") <= max_size // 4
    )
    sample = bounded_sample(doc_sizes, "doc_id", row_count, max_rows).toArrow()
    sampled_ids = sample.filter(
        np.cumsum(sample["size"].to_numpy(), dtype=np.int64) <= max_size
    ).select(["doc_id"])
    return docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(sampled_ids)),
        "doc_id",
        "left_semi",
    )
