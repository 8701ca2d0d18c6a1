"""Query the upload registry, which has one row per file received in the landing folder, keyed by ``file_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join


def select_uploads(
    landed_files: DataFrame, file_kind: str, write_mode: str | None = None
) -> DataFrame:
    """Filter uploads by file format (``avro``, ``csv``) and, optionally, write mode (``append``, ``truncate``)."""
    uploads = landed_files.filter(F.col("file_kind") == file_kind)
    return (
        uploads
        if write_mode is None
        else uploads.filter(F.col("write_mode") == write_mode)
    )


def join_to_uploads(
    df: DataFrame, uploads: DataFrame, *upload_columns: str
) -> DataFrame:
    """Inner-join records or lines to ``uploads`` on ``file_id``, adding ``upload_columns``."""
    return lookup_join(
        df, uploads.select("file_id", *upload_columns), ["file_id"], "inner"
    )
