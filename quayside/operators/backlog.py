"""Split a backlog into batches for incremental loading."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(df: DataFrame, order_col: str, runs: int = 2) -> list[DataFrame]:
    """Split ``df`` by ranges of ``order_col`` into ``runs`` batches of roughly equal size, to be loaded in order.

    Each row is in exactly one batch, rows with equal values share a batch, and nulls come first. Batches may be empty.
    """
    if runs < 2:
        return [df]
    key = F.col(order_col)
    quantiles = [run / runs for run in range(1, runs)]
    bounds = df.agg(F.percentile_approx(key, quantiles, 100)).toArrow()[0][0].as_py()
    if bounds is None:
        return [df, *[df.filter(F.lit(False))] * (runs - 1)]
    inner_ranges = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(condition)
        for condition in [
            key.isNull() | (key <= bounds[0]),
            *inner_ranges,
            key > bounds[-1],
        ]
    ]
