"""Word-level substring deduplication with a count-min sketch prefilter."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import to_binary_array, factorize
from quayside.llm.count_min import COUNTERS_PER_KEY
from quayside.llm.repeats import MAX_GROUP_PIECES, RepeatRemovalPolicy, remove_repeats
from quayside.llm.texts import Words


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    keep_first: bool = False,
    counters_per_key: float = COUNTERS_PER_KEY,
    max_group_pieces: int = MAX_GROUP_PIECES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    With ``keep_first``, the earliest occurrence is retained. Words are split on ASCII whitespace and not normalized.
    Windows may overlap, never cross document boundaries, and are all evaluated against the original input.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` spans of word indices (zero-based
    ``start``, exclusive ``end``) and the ``kept`` words joined by single spaces.

    The first pass merges per-partition count-min sketches (:mod:`quayside.llm.count_min`). The second groups only
    the candidate repeats, by exact content. The sketch never underestimates, so the result is exact, and lowering
    ``counters_per_key`` only adds work to the second pass.

    Null texts are treated as empty, and texts with fewer than ``window`` words keep them all. Long texts are
    processed in blocks. Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null
    id and extra columns are ignored. Empty input produces empty output.
    """
    policy = RepeatRemovalPolicy(
        Words,
        window,
        keep_first,
        _classify_by_words,
        max_group_pieces,
        counters_per_key,
    )
    cleaned = remove_repeats(docs, policy).withColumnRenamed("n_units", "n_words")
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def _classify_by_words(groups: Words, starts: np.ndarray, length: int) -> np.ndarray:
    windows = sliding_window_view(factorize(groups.values).astype(np.int32), length)[
        starts
    ]
    return factorize(
        to_binary_array(
            windows.tobytes(), np.full(len(starts), length * windows.itemsize)
        )
    )
