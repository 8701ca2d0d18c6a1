"""Sync a staging table of raw CSV lines with a landing folder where files can be re-uploaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import utc_date
from quayside.operators.joins import lookup_join
from quayside.operators.uploads import join_to_uploads
from quayside.scratch import materialize
from quayside.sinks.days import (
    PARTITION_DAY,
    in_partitions,
    get_partition_values,
    overwrite_day_partitions,
)
from quayside.sinks.ledger import PendingLoad, UploadLedger
from quayside.sinks.tables import Table


def stage_uploads(
    lines: DataFrame, uploads: DataFrame, table: Table, ledger: UploadLedger
) -> None:
    """Keep only the raw lines of the latest upload per ``uri``. Uploads may arrive out of order or be replayed.

    The table is partitioned by landing date, so a run rewrites only the partitions where an upload is added
    or removed.
    """

    def upsert_uploads(pending: PendingLoad) -> None:
        changes = materialize(
            _find_replaced_uploads(ledger.table.read(), pending.uploads)
        )
        # An interrupted run may have written lines for any pending upload, so rewrite all of their partitions.
        days = get_partition_values(
            changes.select(f"old.{PARTITION_DAY}")
            .dropna()
            .union(pending.uploads.select(PARTITION_DAY))
        )
        unchanged_lines = lookup_join(
            table.read().filter(in_partitions(PARTITION_DAY, days)),
            changes.select("uri"),
            ["uri"],
            "left_anti",
        )
        new_lines = join_to_uploads(
            lines, changes.select("uri", "new.*"), "uri", PARTITION_DAY
        )
        overwrite_day_partitions(table, unchanged_lines.unionByName(new_lines), days)

    table.create(
        f"uri string, line_no bigint, file_id bigint, line string, {PARTITION_DAY} date",
        [PARTITION_DAY],
    )
    ledger.load_new(
        uploads.select(
            "file_id",
            "uri",
            "landed_ts",
            utc_date(F.col("landed_ts")).alias(PARTITION_DAY),
        ),
        upsert_uploads,
    )


def read_staged_lines(table: Table, ledger: UploadLedger) -> DataFrame:
    """Return the lines staged by :func:`stage_uploads`, each with the ``upload_count`` of its URI."""
    counts = ledger.table.read().groupBy("uri").agg(F.count("*").alias("upload_count"))
    return lookup_join(table.read().drop(PARTITION_DAY), counts, ["uri"])


def _find_replaced_uploads(loaded: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` latest upload for each URI whose latest upload is pending."""
    upload = F.struct("landed_ts", "file_id", PARTITION_DAY)
    all_uploads = loaded.withColumn("old", upload).unionByName(
        pending, allowMissingColumns=True
    )
    latest_uploads = all_uploads.groupBy("uri").agg(
        F.max("old").alias("old"), F.max(upload).alias("new")
    )
    return latest_uploads.filter(~F.col("old").eqNullSafe(F.col("new")))
