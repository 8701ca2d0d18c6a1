"""Find orphan files left by table overwrites and failed writes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sinks.tables import STAGING_FOLDER, Table


def find_superseded_files(table: Table, written_before: datetime) -> DataFrame:
    """Return the ``file_path`` and ``length`` of data files under the table root that hold no current rows.

    Jobs never delete the output of earlier runs, so this list is intended for storage-level cleanup.
    Set ``written_before`` earlier than the start of any running or resumable load, because its staged
    files are not yet referenced by the table and would also be listed.
    """
    table_root = table.home()
    # A recursive listing skips the staging folder, because its name starts with an underscore.
    folders = [table_root, *(table_root / STAGING_FOLDER).subfolders()]
    all_files = table.spark.read.load(
        [folder.uri for folder in folders], "binaryFile", recursiveFileLookup=True
    )
    old_files = all_files.filter(F.col("modificationTime") < written_before).select(
        "_metadata.file_path", "length"
    )
    return old_files.join(
        table.read().select("_metadata.file_path").distinct(), "file_path", "left_anti"
    )
