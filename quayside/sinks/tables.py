"""Parquet tables in the Spark catalog, with appends and overwrites that are safe to interrupt.

``INSERT OVERWRITE`` deletes before it writes, so a failed job loses the old rows. Here new rows are first
*staged* in a new directory under the table and then *published* by pointing the table or its partitions at
that directory with ``ALTER TABLE``. Each partition is swapped atomically. Readers must go through the
catalog: the table's root directory still contains the data from before any overwrite.

A write with a load ID is idempotent. Retrying it completes any remaining steps and is otherwise a no-op,
which lets a stream replay a micro-batch without changing the result.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import Folder

LOAD_ID = "load_id"

STAGING_FOLDER = "_staged"
_STAGED_MARKER = "_STAGED"
_PUBLISHED_MARKER = "_PUBLISHED"
_DROPPED_MARKER = "_DROPPED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = date | int | None


class MissingTableError(LookupError):
    """Raised when a table does not exist and the job is not allowed to create it."""


class SchemaMismatchError(ValueError):
    """Raised when data does not match the schema or partitioning of the target table."""


def new_load_id() -> str:
    """Generate a unique ID for a load that is not a retry of an earlier one."""
    return uuid.uuid4().hex


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database whose tables are stored under ``location``."""
    spark.sql(f"CREATE DATABASE {name} LOCATION {_quote_literal(location)}")


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table that may not exist yet. Concurrent writers are not supported."""

    spark: SparkSession
    name: str

    @property
    def short_name(self) -> str:
        """The unqualified table name, without catalog or database."""
        return self.name.rpartition(".")[2]

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def require(self) -> None:
        """Raise :class:`MissingTableError` unless the table exists."""
        if not self.exists():
            raise MissingTableError(
                f"Table {self.name} does not exist, and this job does not create it."
            )

    def require_partitioning(self, columns: Sequence[str]) -> None:
        """Raise :class:`SchemaMismatchError` unless the table is partitioned by exactly these columns."""
        if (actual := self._partition_columns()) != list(columns):
            raise SchemaMismatchError(
                f"{self.name} is partitioned by {actual}, not {list(columns)}."
            )

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_load(self, load_id: str) -> DataFrame:
        """Return the rows that :meth:`append_once` wrote for ``load_id``."""
        return self.read().filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)

    def create(
        self,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        location: str | None = None,
    ) -> Table:
        """Create an empty table if it does not exist. An existing table must have the requested partitioning.

        After :meth:`drop`, the table gets a new directory next to its old one. Any other files in its default
        location raise an error, since they may belong to a table whose catalog entry was lost.
        """
        if self.exists():
            self.require_partitioning(partition_by)
            return self
        schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        try:
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet {partition_clause} {location_clause}"
            )
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS" or not (
                folder := self._folder_after_drop()
            ):
                raise
            return self.create(schema, partition_by, folder.uri)
        return self

    def drop(self) -> Folder:
        """Drop the table from the catalog without deleting its files, and return the directory containing them."""
        root_dir = self.home()
        if not root_dir.has_file(_DROPPED_MARKER):
            root_dir.write_file(_DROPPED_MARKER)
        # Spark deletes the data at a dropped table's location, so point it at an empty directory first.
        empty_dir = root_dir / STAGING_FOLDER / new_load_id()
        empty_dir.create()
        partitions = self.partitions() if self._partition_columns() else []
        for spec in [*map(_partition_spec, partitions), ""]:
            self._relocate(empty_dir, spec)
        self.spark.sql(f"DROP TABLE {self.name}")
        return root_dir

    def create_for_loads(
        self, schema_ddl: str, partition_by: Sequence[str] = ()
    ) -> Table:
        """Create an empty table for :meth:`append_once`, so that it can be read before the first load."""
        return self.create(f"{schema_ddl}, {LOAD_ID} string", [*partition_by, LOAD_ID])

    def home(self) -> Folder:
        """Return the table's original root directory, which holds all its files regardless of its current location."""
        return Folder(
            self.spark, self._describe()["location"].partition(f"/{STAGING_FOLDER}/")[0]
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return self._describe().get("table_properties", {})

    def get_property(self, key: str) -> str | None:
        """Return a table property, or ``None`` if it is not set."""
        return self.properties().get(key)

    def partitions(self) -> list[dict[str, str | None]]:
        """Return each partition's values as strings. Queries the catalog without reading any files."""
        return [
            _parse_partition_values(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def set_property(self, key: str, value: str) -> None:
        """Set a table property in the catalog."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_quote_literal(key)} = {_quote_literal(value)})"
        )

    def add_columns(self, schema: StructType) -> None:
        """Add missing columns to the table; they are null in existing rows. Type changes are rejected."""
        current_types = {
            field.name.lower(): field.dataType for field in self.read().schema
        }
        for field in schema:
            if current_types.get(field.name.lower(), field.dataType) != field.dataType:
                new_type = field.dataType.simpleString()
                raise SchemaMismatchError(
                    f"Column {field.name} of {self.name} cannot become {new_type}."
                )
        new_columns = StructType(
            [field for field in schema if field.name.lower() not in current_types]
        )
        if new_columns.fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
            )

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append by column name, creating the table from the DataFrame's schema if it does not exist."""
        self.create(df.schema, partition_by).append_existing(df)

    def append_existing(self, df: DataFrame) -> None:
        """Append by column name using the table's schema. Raises if the table does not exist."""
        self.require()
        self._aligned(df).write.insertInto(self.name)

    def append_once(
        self, df: DataFrame, load_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append all rows in one step. Idempotent: a load that is already in the table is skipped.

        The table gets ``load_id`` as its last partition column.
        """
        self.replace(
            df.withColumn(LOAD_ID, F.lit(load_id)),
            [*partition_by, LOAD_ID],
            load_id=load_id,
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        partitions: Iterable[PartitionValue] = (),
        load_id: str | None = None,
    ) -> None:
        """Overwrite an unpartitioned table, or the partitions present in ``df``, creating the table if needed.

        ``partitions`` lists values of the table's single partition column to overwrite even if they get no rows.
        ``df`` may be derived from the table itself.
        """
        self.create(df.schema, partition_by)
        self.publish(self.stage(df, partitions, load_id))

    def stage(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue] = (),
        load_id: str | None = None,
    ) -> StagedRows:
        """Write ``df`` to a staging directory hidden from readers, or reuse the output if already staged."""
        if load_id is not None and not re.fullmatch(
            r"[A-Za-z0-9][A-Za-z0-9_-]*", load_id
        ):
            raise ValueError(
                f"A load id is made of letters, digits, '_' and '-', unlike {load_id!r}."
            )
        partition_columns = self._partition_columns()
        load_dir = self.home() / STAGING_FOLDER / (load_id or new_load_id())
        for attempt_dir in load_dir.subfolders():
            if attempt_dir.has_file(_STAGED_MARKER):
                return StagedRows(attempt_dir, partition_columns, is_new=False)
        staging_dir = load_dir / uuid.uuid4().hex
        self._aligned(df).write.partitionBy(*partition_columns).parquet(staging_dir.uri)
        for value in partitions:
            (
                staging_dir
                / f"{partition_columns[0]}={_NULL_PARTITION if value is None else value}"
            ).create()
        staging_dir.write_file(_STAGED_MARKER)
        return StagedRows(staging_dir, partition_columns, is_new=True)

    def publish(self, staged: StagedRows) -> None:
        """Point the table, or each staged partition in order, at the staged files. Nothing is moved or deleted."""
        if staged.folder.has_file(_PUBLISHED_MARKER):
            return
        if staged.partition_columns:
            self._publish_partitions(staged)
        else:
            self._relocate(staged.folder)
        staged.folder.write_file(_PUBLISHED_MARKER)

    def _folder_after_drop(self) -> Folder | None:
        """Create a new table directory if all earlier tables of this name were dropped; otherwise return ``None``."""
        catalog = self.spark.catalog
        name = self.short_name.lower()
        database = catalog.getDatabase(
            self.name.rpartition(".")[0] or catalog.currentDatabase()
        )
        candidates = (
            Folder(self.spark, database.locationUri) / (f"{name}-{n}" if n else name)
            for n in count()
        )
        folder = next(
            folder for folder in candidates if not folder.has_file(_DROPPED_MARKER)
        )
        if folder.exists():
            return None
        folder.create()
        return folder

    def _publish_partitions(self, staged: StagedRows) -> None:
        folders = {
            _partition_spec(_parse_partition_values(path)): folder
            for path, folder in staged.leaves().items()
        }
        # Load ID partitions are never relocated, so long-running streams can skip the partition listing.
        existing = (
            set()
            if staged.partition_columns[-1] == LOAD_ID
            else set(map(_partition_spec, self.partitions()))
        )
        clauses = [
            f"{spec} LOCATION {_quote_literal(folders[spec].uri)}"
            for spec in sorted(folders.keys() - existing)
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        for spec in sorted(folders.keys() & existing):
            self._relocate(folders[spec], spec)

    def _relocate(self, folder: Folder, partition_spec: str = "") -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {partition_spec} SET LOCATION {_quote_literal(folder.uri)}"
        )

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table's column order and types. Missing columns are null; unknown ones are rejected."""
        schema = self.spark.table(self.name).schema
        table_columns = {name.lower() for name in schema.names}
        if unknown_columns := [
            name for name in df.columns if name.lower() not in table_columns
        ]:
            raise SchemaMismatchError(
                f"Table {self.name} has no columns {unknown_columns}."
            )
        return df.to(schema)

    def _describe(self) -> dict:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").collect()[0][
                0
            ]
        )
        if metadata.get("provider", "").lower() != "parquet":
            raise SchemaMismatchError(
                f"{self.name} was not created with USING parquet."
            )
        return metadata

    def _partition_columns(self) -> list[str]:
        return self._describe().get("partition_columns", [])


@dataclass(frozen=True)
class StagedRows:
    """Fully written data that is ready to publish. ``is_new`` is false if a previous attempt wrote it."""

    folder: Folder
    partition_columns: Sequence[str]
    is_new: bool

    def leaves(self) -> dict[str, Folder]:
        """The folders that hold the data files, by partition path such as ``partition_day=2018-11-25``."""
        folders = [self.folder]
        for _ in self.partition_columns:
            folders = [
                child
                for folder in folders
                for child in folder.subfolders()
                if "=" in child.name
            ]
        return {
            folder.uri.removeprefix(self.folder.uri).lstrip("/"): folder
            for folder in folders
        }


def _parse_partition_values(path: str) -> dict[str, str | None]:
    parts = (part.partition("=") for part in path.split("/"))
    return {
        column: None if value == _NULL_PARTITION else unquote(value)
        for column, _, value in parts
    }


def _partition_spec(values: dict[str, str | None]) -> str:
    assignments = (
        f"{column} = {'NULL' if value is None else _quote_literal(value)}"
        for column, value in values.items()
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
