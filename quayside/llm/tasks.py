"""Helpers for passing record batches and models to Python workers."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.arrays import lengths_to_offsets, run_start_mask

SLICE_BYTES = 1 << 20


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges. A range may exceed ``target_size`` by less than its last item."""
    return pairwise(
        [
            *np.flatnonzero(
                run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
            ),
            len(sizes),
        ]
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``slice_bytes`` bytes of ``text`` each, to bound task memory usage."""
    for batch in batches:
        for start, end in slice_bounds(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each slice of rows."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, slice_bytes):
            yield pa.record_batch(func(batch))

    return df.mapInArrow(map_batches, schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, including its code, once to every Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """A cloudpickle wrapper that unpickles as the wrapped object. A plain broadcast pickles classes by reference."""

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
