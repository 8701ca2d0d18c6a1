"""Read and write a tokenized corpus as binary shards for model training.

A folder contains the shards and a ``manifest``, a Parquet table that lists them in order. Each shard has two files:

* ``<name>.bin``: the concatenated token ids of its documents, as 2- or 4-byte little-endian integers. It has no
  header, so it can be memory-mapped.
* ``<name>.idx``: a header followed by two Elias-Fano sequences: document offsets and document ids. Together they
  take about two bytes per document, compared with sixteen for plain 64-bit arrays.

Each task attempt writes to unique file names, and only the successful attempt's files are added to the manifest. A
lost executor can therefore leave orphaned files, but the manifest never references a partially written one.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.filesystem import Folder
from quayside.llm.arrays import to_binary_array, lengths_to_offsets
from quayside.llm.elias_fano import EliasFano, encode
from quayside.llm.tasks import broadcast_model, slice_bounds, text_slices
from quayside.llm.tokenization import TextEncoder
from quayside.session import get_shuffle_partitions

SHARD_TOKENS = 1 << 28
SHARD_DOCUMENTS = 1 << 16

# Magic bytes, bytes per token id, number of leading documents with a null doc_id, and minimum doc_id.
_HEADER_FORMAT = "<8sBIq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"QSTOKEN1"
_MANIFEST_SCHEMA = (
    "task bigint, sequence bigint, name string, n_documents bigint, n_tokens bigint"
)
_ENCODE_BATCH_BYTES = 4 << 20
_READ_BATCH_TOKENS = 1 << 21

# Document ids, concatenated token ids, and token count per document.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must not exist yet, and must be on storage that all executors share and PyArrow supports. A shard is
    closed once it reaches ``shard_tokens`` tokens or :data:`SHARD_DOCUMENTS` documents. Documents are never split
    across shards.

    Rows are not deduplicated, so a data mix may repeat documents. Null ids sort first, and rows with the same id are
    ordered by text hash. Null or empty text produces only the EOS token, and invalid UTF-8 is replaced with U+FFFD.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("The end id must fit an unsigned 32-bit integer.")
    if target.exists():
        raise FileExistsError(f"{folder} exists already.")
    target.create()
    uri = target.qualified_uri()
    broadcast_encoder = broadcast_model(spark, encoder)
    token_dtype = "<u2" if max(encoder.greatest_id, eos_id) < 1 << 16 else "<u4"

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        for batch in text_slices(batches, min(_ENCODE_BATCH_BYTES, shard_tokens)):
            token_ids, lengths = broadcast_encoder.value.encode(batch["text"])
            yield batch["doc_id"], np.insert(
                token_ids.astype(token_dtype), np.cumsum(lengths), eos_id
            ), lengths + 1

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = encode_batches(batches)
        for sequence, first_batch in enumerate(encoded_batches):
            name = f"shard-{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{uri}/{name}", chain([first_batch], encoded_batches), shard_tokens
            )
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "sequence": sequence, "name": name, **counts}]
            )

    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    df = docs.select(
        F.col("doc_id").cast("bigint"),
        text.alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    # Include the input partition id in the range key so heavily duplicated rows can span multiple tasks.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    sorted_df.mapInArrow(write_shards, _MANIFEST_SCHEMA).write.parquet(
        (target / "manifest").uri
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a folder written by :func:`write_token_files`.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers, as bytes) and ``shard`` (a URI that :class:`TokenShard` can open).
    """
    source = Folder(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((source / "manifest").uri)
    # An unpartitioned window is safe here because there is only one row per shard.
    base = F.sum("n_tokens").over(Window.orderBy("task", "sequence")) - F.col(
        "n_tokens"
    )
    shards = manifest.select(
        F.concat(F.lit(f"{source.qualified_uri()}/"), "name").alias("shard"),
        base.alias("base"),
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary, shard string"
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(
        _read_shards, schema
    )


class TokenShard:
    """Random-access reader for one shard, given its URI without the file extension."""

    def __init__(self, uri: str) -> None:
        self._storage, self._path = _resolve_filesystem(uri)
        with self._storage.open_input_file(f"{self._path}.idx") as file:
            index = memoryview(file.read())
        magic, self._id_bytes, self._unnamed, self._least_id = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is no shard of token ids.")
        self._offsets = EliasFano(index[_HEADER_BYTES:])
        self._doc_ids = EliasFano(index[_HEADER_BYTES + self._offsets.size :])

    def __len__(self) -> int:
        return self._offsets.count - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in this shard."""
        return self.tokens(*self.offsets(np.array([position, position + 1])))

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the start offsets of the documents at ``positions``. Position ``len(self)`` gives the end offset."""
        return self._offsets.take(positions).astype(np.int64)

    def doc_ids(self) -> pa.Array:
        """Return the document ids in shard order."""
        non_null_ids = (
            self._doc_ids.take(np.arange(self._doc_ids.count)).view(np.int64)
            + self._least_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``. Raises ``ValueError`` if the file is too short."""
        with self._storage.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at((end - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", end - start)


def _write_shard(
    uri: str, batches: Iterator[_EncodedBatch], max_tokens: int
) -> dict[str, int]:
    """Write from ``batches`` until the shard is full or the input ends. Return the document and token counts."""
    fs, path = _resolve_filesystem(uri)
    doc_ids = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    with fs.open_output_stream(f"{path}.bin") as file:
        for batch_doc_ids, token_ids, batch_lengths in batches:
            file.write(token_ids.tobytes())
            doc_ids.extend(batch_doc_ids.drop_null().to_pylist())
            lengths.append(batch_lengths)
            n_documents, n_tokens = n_documents + len(batch_lengths), n_tokens + len(
                token_ids
            )
            if n_tokens >= max_tokens or n_documents >= SHARD_DOCUMENTS:
                break
    min_doc_id = min(doc_ids, default=0)
    with fs.open_output_stream(f"{path}.idx") as file:
        file.write(
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                token_ids.itemsize,
                n_documents - len(doc_ids),
                min_doc_id,
            )
        )
        file.write(encode(lengths_to_offsets(np.concatenate(lengths))))
        file.write(encode(np.array(doc_ids, np.int64) - min_doc_id))
    return {"n_documents": n_documents, "n_tokens": n_tokens}


def _read_shards(
    manifest_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest_batches):
        shard = TokenShard(entry["shard"])
        doc_ids = shard.doc_ids()
        offsets = shard.offsets(np.arange(len(shard) + 1))
        lengths = np.diff(offsets)
        for start, end in slice_bounds(lengths, _READ_BATCH_TOKENS):
            token_ids = shard.tokens(offsets[start], offsets[end]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": entry["base"] + offsets[start:end],
                    "n_tokens": lengths[start:end],
                    "ids": to_binary_array(
                        token_ids.view(np.uint8),
                        token_ids.itemsize * lengths[start:end],
                    ),
                    "shard": pa.repeat(entry["shard"], end - start),
                }
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
