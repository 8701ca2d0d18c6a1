"""Jobs that read and write text files."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import WORD_PATTERN, printed_pair
from quayside.operators.words import count_words, line_measures
from quayside.sinks.files import write_lines
from quayside.sources.files import Paths, read_lines

logger = logging.getLogger(__name__)

COUNT_SEPARATOR = ": "


def copy_lines(spark: SparkSession, source: Paths, output: str) -> None:
    """Copy every line of the source files, unchanged, into a new folder of sharded text files."""
    write_lines(read_lines(spark, source), F.col("line"), output)


def write_word_counts(
    spark: SparkSession, source: Paths, output: str, pattern: str = WORD_PATTERN
) -> dict[str, float | None]:
    """Write one line like ``the: 2`` per distinct word to a new folder of sharded text files.

    Returns and logs the empty-line count and line-length metrics, which are collected in the same pass.
    """
    observation = Observation()
    lines = read_lines(spark, source).observe(observation, *line_measures())
    output_line = printed_pair(F.col("word"), COUNT_SEPARATOR, F.col("word_count"))
    write_lines(count_words(lines, pattern=pattern), output_line, output)
    # If the input has no words, Spark prunes the observed stage along with its metrics.
    if read_lines(spark, output).isEmpty():
        metrics = read_lines(spark, source).agg(*line_measures()).first().asDict()
    else:
        metrics = observation.get
    logger.info("Counted the words of %s: %s", source, metrics)
    return metrics


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the output of :func:`write_word_counts` into words and counts, keeping the raw line as ``printed``."""
    line_pattern = rf"(?s)\A(.*){COUNT_SEPARATOR}(\d+)\z"
    return read_lines(spark, folder).select(
        F.regexp_extract("line", line_pattern, 1).alias("word"),
        F.regexp_extract("line", line_pattern, 2).cast("bigint").alias("word_count"),
        F.col("line").alias("printed"),
    )
