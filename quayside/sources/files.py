"""Batch readers for text, Avro, Parquet, CSV and JSON. A path may be a file, a directory or a glob."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.joins import lookup_join
from quayside.scratch import materialize

# The class name also works where the short name "avro" is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

Paths = str | Sequence[str]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read UTF-8 text files with one unmodified ``line`` per row. Only CR and LF are line terminators."""
    return spark.read.text(_as_list(paths)).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like :func:`read_lines`, adding ``file_path`` and a 1-based ``line_no`` within each file."""
    return with_line_numbers(materialize(read_lines_with_positions(spark, paths)))


def read_lines_with_positions(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like :func:`read_lines`, adding the position columns required by :func:`with_line_numbers`."""
    return read_lines(spark, paths).select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Convert position columns to ``file_path`` and ``line_no``. Every source line must have at least one row.

    Large files stay split across tasks: a line's number is its position within its split plus the line count of
    the file's earlier splits. ``df`` must be materialized, since a second scan might produce different splits.
    """
    split_stats_df = df.groupBy("file_path", "split_start").agg(
        F.min("place").alias("first_place"),
        (F.max("place") - F.min("place") + 1).alias("line_count"),
    )
    cumulative_line_count = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offset = cumulative_line_count - F.col("line_count") - F.col("first_place") + 1
    offsets_df = split_stats_df.select(
        "file_path", "split_start", offset.alias("shift")
    )
    data_columns = df.drop("file_path", "split_start", "place").columns
    return lookup_join(df, offsets_df, ["file_path", "split_start"]).select(
        "file_path", (F.col("place") + F.col("shift")).alias("line_no"), *data_columns
    )


def read_avro(spark: SparkSession, paths: Paths, reader_schema: str) -> DataFrame:
    """Read Avro files, resolving each file's writer schema against ``reader_schema`` (Avro JSON)."""
    return (
        spark.read.format(AVRO_FORMAT)
        .option("avroSchema", reader_schema)
        .load(_as_list(paths))
    )


def read_parquet(
    spark: SparkSession, paths: Paths, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet files using ``schema``, or the schema stored in the files if none is given."""
    return spark.read.load(_as_list(paths), format="parquet", schema=schema)


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | None = None,
    header: bool = False,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read trusted CSV files using ``schema``, or infer the schema if none is given.

    A malformed record, or a null in a non-nullable field, fails the read. With ``quoted_line_breaks``, values may
    span lines. An initial scan finds the files with multiline values, since only those cannot be split across tasks.
    """

    def read(read_schema: StructType | None, whole_files: bool) -> DataFrame:
        options = {
            "header": header,
            "multiLine": whole_files,
            "escape": '"',
            "mode": "FAILFAST",
        }
        return spark.read.csv(
            _as_list(paths),
            schema=read_schema,
            inferSchema=read_schema is None,
            **options,
        )

    unsplittable_files = (
        _find_files_with_unclosed_quotes(spark, paths) if quoted_line_breaks else []
    )
    df = read(schema, whole_files=bool(unsplittable_files))
    if unsplittable_files:
        is_unsplittable = F.col("_metadata.file_path").isin(unsplittable_files)
        splittable_df = read(df.schema, whole_files=False).filter(~is_unsplittable)
        df = df.filter(is_unsplittable).union(splittable_df)
    return df.withColumns(
        {
            field.name: _require_non_null(field.name)
            for field in schema or []
            if not field.nullable
        }
    )


def read_json_lines(
    spark: SparkSession, paths: Paths, schema: StructType | str
) -> DataFrame:
    """Read one JSON document per line using ``schema``. A malformed line fails the read."""
    return spark.read.json(
        _as_list(paths), schema=schema, mode="FAILFAST", allowSingleQuotes=False
    )


def _find_files_with_unclosed_quotes(spark: SparkSession, paths: Paths) -> list[str]:
    has_unclosed_quote = F.regexp_count("line", F.lit('"')) % 2 == 1
    files_df = (
        read_lines(spark, paths)
        .filter(has_unclosed_quote)
        .select("_metadata.file_path")
        .distinct()
    )
    return [row.file_path for row in files_df.collect()]


def _require_non_null(name: str) -> Column:
    return F.coalesce(name, F.raise_error(F.lit(f"The required field {name} is null.")))


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
