"""Writers for plain files. They fail if the output directory already exists."""

from pyspark.sql import Column, DataFrame

from quayside.functions.text import escape_leading_bom
from quayside.session import sql_setting


def write_lines(df: DataFrame, line: Column, output_dir: str) -> None:
    """Write one line per row to sharded UTF-8 text files, in no particular order."""
    df.select(escape_leading_bom(line)).write.text(output_dir)


def write_parquet_files(df: DataFrame, output_dir: str) -> None:
    """Write Parquet files with standard microsecond timestamps (``TIMESTAMP_MICROS``)."""
    with sql_setting(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        df.write.parquet(output_dir)
