"""Queries on ``text_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import printed_pair
from quayside.operators.words import count_words, line_measures, tokenize, top_words
from quayside.plans.text_files import COUNT_SEPARATOR
from quayside.sinks.files import write_lines
from quayside.sources.datasets import read_dataset
from quayside.sources.files import read_lines
from quayside.workspace import Workspace

WORD_OCCURRENCES_SQL = r"""
SELECT line_id, file_name, unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines
"""


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its line ID and file name."""
    return tokenize(read_dataset(spark, data_dir, "text_lines"), "line_id", "file_name")


WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS word_count FROM ({WORD_OCCURRENCES_SQL}) GROUP BY word"
)


def count_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct word."""
    return count_words(read_dataset(spark, data_dir, "text_lines"))


FORMATTED_LINE_COUNTS_SQL = (
    "SELECT file_name || ': ' || count(*) AS printed FROM text_lines GROUP BY file_name"
)


def format_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each file's line count as ``<file>: <count>``."""
    line_counts_df = (
        read_dataset(spark, data_dir, "text_lines").groupBy("file_name").count()
    )
    return line_counts_df.select(
        printed_pair(F.col("file_name"), COUNT_SEPARATOR, F.col("count")).alias(
            "printed"
        )
    )


TOP_WORDS_SQL = f"""
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word)::INT AS word_rank,
       word,
       count(*) AS word_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS word_share
FROM ({WORD_OCCURRENCES_SQL})
GROUP BY file_name, word
QUALIFY word_rank <= 10
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file."""
    return top_words(
        read_dataset(spark, data_dir, "text_lines"), per="file_name", limit=10
    )


LINE_METRICS_SQL = r"""
SELECT count(*) AS line_count,
       count(*) FILTER (regexp_full_match(line, '[\x00-\x20]*')) AS empty_lines,
       coalesce(sum(length(line)), 0)::BIGINT AS total_length,
       min(length(line))::INT AS min_length,
       max(length(line))::INT AS max_length,
       avg(length(line)) AS mean_length
FROM text_lines
"""


def line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empty line count and line length statistics across all files."""
    return read_dataset(spark, data_dir, "text_lines").agg(*line_measures())


EMPTY_LINES_PER_FILE_SQL = r"""
SELECT file_name, count(*) FILTER (regexp_full_match(line, '[\x00-\x20]*')) AS empty_lines
FROM text_lines GROUP BY file_name
"""


def count_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty lines in each file."""
    return _compute_metrics_per_file(spark, data_dir).select("file_name", "empty_lines")


LINE_LENGTHS_PER_FILE_SQL = """
SELECT file_name, count(*) AS line_count, sum(length(line))::BIGINT AS total_length,
       min(length(line))::INT AS min_length, max(length(line))::INT AS max_length,
       avg(length(line)) AS mean_length
FROM text_lines GROUP BY file_name
"""


def line_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line length statistics for each file."""
    return _compute_metrics_per_file(spark, data_dir).drop("empty_lines")


ALL_LINES_SQL = "SELECT line FROM text_lines"


def write_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lines to sharded text files and read them back."""
    output_dir = Workspace(spark).path("lines")
    write_lines(read_dataset(spark, data_dir, "text_lines"), F.col("line"), output_dir)
    return read_lines(spark, output_dir)


def _compute_metrics_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_dataset(spark, data_dir, "text_lines")
        .groupBy("file_name")
        .agg(*line_measures())
    )
