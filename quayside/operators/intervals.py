"""Assign intervals of any length to buckets so that point-in-time queries can prune partitions.

Time is divided into numbered periods. An interval within period ``p`` goes to bucket ``2p``. A longer one goes to
bucket ``2b - 1``, where ``b`` is the period divisible by the greatest power of two among those whose start boundary
the interval crosses. This is the relational interval tree of Kriegel, Pötke and Seidl (2000).
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough bits for any period index, even with one-microsecond periods.
_LEVELS = 61


def interval_bucket(start_period: Column, end_period: Column) -> Column:
    """Return the bucket of an interval that starts in ``start_period`` and ends in ``end_period``."""
    level = F.length(F.bin(start_period.bitwiseXOR(end_period))) - 1
    fork_node = F.call_function(
        "shiftleft", F.call_function("shiftright", end_period, level), level
    )
    return 2 * fork_node - (start_period != end_period).cast("bigint")


def overlapping_buckets(periods: Iterable[int]) -> set[int]:
    """Return the buckets that may contain an interval overlapping any of ``periods``.

    Each period contributes its own bucket and two boundary buckets per tree level.
    """
    buckets = set()
    for period in periods:
        buckets.add(2 * period)
        buckets.update(
            2 * (((period >> level) + side) << level) - 1
            for level in range(_LEVELS)
            for side in (0, 1)
        )
    return buckets
