"""Explicit lists of Avro files that are loaded together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import Folder
from quayside.operators.csv_records import merge_schemas
from quayside.operators.sizing import collect_observed_metrics
from quayside.session import batched_listing
from quayside.sinks.tables import SchemaMismatchError
from quayside.sources.files import AVRO_FORMAT
from quayside.sources.generated import literal_table

# An Avro file starts with these magic bytes. Its header ends at a zero byte and stores the schema as JSON after a
# key and a variable-length size prefix.
_AVRO_MAGIC = b"Obj\x01"
_SCHEMA_ENTRY_PATTERN = r"(?s)avro\.schema[\x80-\xff]*[\x00-\x7f](.*)"


@dataclass(frozen=True)
class Manifest:
    """A list of Avro paths. Partition directories like ``file_id=7`` under ``base_path`` become columns.

    Spark's partition discovery is single-threaded and slow for many directories. If the only partition column is an
    integer, set it as ``id_column`` so that the tasks parse it from each file's path instead.
    """

    paths: Sequence[str]
    base_path: str | None = None
    id_column: str | None = None

    @classmethod
    def of_uploads(cls, landing_dir: str, uploads_df: DataFrame) -> Manifest:
        """Build a manifest of the ``<landing_dir>/file_id=<id>`` directories for the given uploads.

        This collects one ID per file to the driver, less than Spark itself holds per file when planning a scan.
        """
        file_ids = sorted(row.file_id for row in uploads_df.select("file_id").collect())
        return cls(
            [f"{landing_dir}/file_id={file_id}" for file_id in file_ids],
            landing_dir,
            "file_id",
        )

    def read(self, spark: SparkSession, schema_if_empty: str) -> DataFrame:
        """Read only the listed files, merging their schemas by field name.

        Raises if a field has conflicting types across files. Also raises if a listed path does not exist, since
        treating it as empty could erase a day's data.
        """
        if not self.paths:
            return literal_table(spark, [], schema_if_empty)
        options = {"basePath": self.base_path} if self.base_path else {}
        if self.id_column:
            options = {"recursiveFileLookup": "true"}
        with batched_listing(spark):
            schema = merge_schemas(self._schemas(spark)) or schema_if_empty
            df = spark.read.load(
                sorted(set(self.paths)), AVRO_FORMAT, schema, **options
            )
        return (
            df.withColumn(self.id_column, self._id_in_path(spark))
            if self.id_column
            else df
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a short hash of the files' paths, sizes and modification times."""
        return compute_fingerprint(spark, self.paths)

    def _id_in_path(self, spark: SparkSession) -> Column:
        """Extract the ID from the first matching partition directory under ``base_path``."""
        delimiter = f"/{self.id_column}="
        base_path_matches = (
            Folder(spark, self.base_path).qualified_uri().count(delimiter)
            if self.base_path
            else 0
        )
        path_prefix = F.substring_index(
            "_metadata.file_path", delimiter, base_path_matches + 2
        )
        return F.substring_index(
            F.substring_index(path_prefix, delimiter, -1), "/", 1
        ).cast("bigint")

    def _schemas(self, spark: SparkSession) -> list[StructType]:
        """Return the files' distinct schemas. Spark's Avro reader would infer the schema from one arbitrary file."""
        chunks = spark.read.text(
            sorted(set(self.paths)), lineSep="\0", recursiveFileLookup=True
        )
        chunk = F.col("value").cast("binary")
        headers = chunks.filter(
            (F.col("_metadata.file_block_start") == 0)
            & F.startswith(chunk, F.lit(_AVRO_MAGIC))
        )
        entry = F.encode(
            F.regexp_extract(F.decode(chunk, "ISO-8859-1"), _SCHEMA_ENTRY_PATTERN, 1),
            "ISO-8859-1",
        )
        schemas = {
            row[0]
            for row in headers.select(F.get_json_object(entry.cast("string"), "$"))
            .distinct()
            .collect()
        }
        if None in schemas or not (schemas or chunks.isEmpty()):
            raise SchemaMismatchError("A listed file has no readable Avro schema.")
        return [
            spark.read.load([], AVRO_FORMAT, avroSchema=schema_json).schema
            for schema_json in sorted(schemas)
        ]


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of files of any format under ``paths``, without opening them."""
    if not paths:
        return "none"
    with batched_listing(spark):
        files_df = spark.read.load(
            sorted(set(paths)), "binaryFile", recursiveFileLookup=True
        )
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return (
        collect_observed_metrics(files_df.drop("content"), digest=digest)["digest"]
        or "none"
    )
