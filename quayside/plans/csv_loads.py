"""Batch loads of CSV uploads, given as rows of ``file_id``, ``line_no`` and the raw ``line``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.csv_records import OK, merge_schemas, parse_lines
from quayside.operators.sizing import repartition_if_small
from quayside.operators.stamping import EVENT_SCHEMA
from quayside.operators.uploads import join_to_uploads
from quayside.sinks.fanout import fan_out
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table
from quayside.sources.schema_files import get_schema_names

_LINEAGE_COLUMNS = ["file_id", "line_no", "schema_name"]


def load_with_quarantine(
    lines: DataFrame,
    uploads: DataFrame,
    schemas: Mapping[str, StructType],
    table: Table,
    quarantine: Quarantine,
    target_schema: StructType | None = None,
) -> None:
    """Parse lines with each upload's schema, append valid rows and quarantine invalid ones with their verdict.

    Output rows have the ``target_schema`` columns (by default, the event schema) plus the lineage columns.
    """
    target_schema = target_schema or StructType.fromDDL(EVENT_SCHEMA)
    parsed = parse_lines(
        join_to_uploads(repartition_if_small(lines), uploads, "schema_name"),
        schemas,
        target_schema,
    )
    is_valid = F.col("verdict") == OK
    fan_out(
        parsed.withColumn("line", F.when(~is_valid, F.col("line"))),
        lambda df: quarantine.put(
            df.filter(~is_valid).select(*_LINEAGE_COLUMNS, "line", "verdict")
        ),
        lambda df: table.append(
            df.filter(is_valid).select(*_LINEAGE_COLUMNS, "record.*")
        ),
    )


def read_validation_results(table: Table, quarantine: Quarantine) -> DataFrame:
    """Return each line's verdict from :func:`load_with_quarantine`, with its parsed fields if it was loaded."""
    loaded = table.read().drop("schema_name").withColumn("verdict", F.lit(OK))
    rejected = quarantine.table.read().select("file_id", "line_no", "verdict")
    return rejected.unionByName(loaded, allowMissingColumns=True)


def load_with_schema_evolution(
    lines: DataFrame,
    uploads: DataFrame,
    schemas: Mapping[str, StructType],
    table: Table,
    quarantine: Quarantine,
) -> None:
    """Add any new columns from the uploads' schemas to the table, then run :func:`load_with_quarantine`.

    A schema that would change a column's type is rejected before anything is written.
    """
    upload_schemas = {
        name: schemas[name]
        for name in sorted(get_schema_names(uploads))
        if name in schemas
    }
    merged_schema = merge_schemas(
        [StructType.fromDDL(EVENT_SCHEMA), *upload_schemas.values()]
    )
    table.create(
        f"file_id bigint, line_no bigint, schema_name string, {EVENT_SCHEMA}"
    ).add_columns(merged_schema)
    load_with_quarantine(
        lines, uploads, upload_schemas, table, quarantine, merged_schema
    )
