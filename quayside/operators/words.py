"""Word and line statistics for DataFrames with a ``line`` text column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import WORD_PATTERN, is_blank, words


def tokenize(
    lines: DataFrame, *passthrough_cols: str, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return one row per ``word`` occurrence, keeping ``passthrough_cols``."""
    return lines.select(
        *passthrough_cols, F.explode(words(F.col("line"), pattern)).alias("word")
    )


def count_words(lines: DataFrame, *per: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return the ``word_count`` of each distinct word, optionally grouped by the ``per`` columns."""
    return (
        tokenize(lines, *per, pattern=pattern)
        .groupBy(*per, "word")
        .agg(F.count("*").alias("word_count"))
    )


def merge_word_counts(counts: DataFrame) -> DataFrame:
    """Merge partial word counts."""
    return counts.groupBy("word").agg(F.sum("word_count").alias("word_count"))


def top_words(lines: DataFrame, per: str, limit: int = 10) -> DataFrame:
    """Return each group's most frequent words and their share of its total, breaking ties by ascending word.

    Spark applies the rank limit in every task before the shuffle, and the totals come from an aggregation
    rather than a window, so a large group's vocabulary is never shuffled to a single task.
    """
    counts = count_words(lines, per)
    rank_window = Window.partitionBy(per).orderBy(F.desc("word_count"), "word")
    ranked = counts.withColumn("word_rank", F.row_number().over(rank_window))
    top_ranked = ranked.filter(F.col("word_rank") <= limit)
    totals = counts.groupBy(F.col(per).alias("group")).agg(
        F.sum("word_count").alias("total")
    )
    return top_ranked.join(totals, F.col(per).eqNullSafe(F.col("group"))).select(
        per,
        "word_rank",
        "word",
        "word_count",
        (F.col("word_count") / F.col("total")).alias("word_share"),
    )


def line_measures() -> list[Column]:
    """Return ``agg`` or ``observe`` expressions for total and blank line counts and length stats in code points."""
    length = F.length("line")
    return [
        F.count("*").alias("line_count"),
        F.count_if(is_blank(F.col("line"))).alias("empty_lines"),
        F.coalesce(F.sum(length), F.lit(0)).alias("total_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.avg(length).alias("mean_length"),
    ]


def line_length_quantiles(lines: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Return the ``line_length`` quantile for each ``permille``, along with the total ``line_count``.

    Line lengths have low cardinality, so a histogram is both exact and smaller than a quantile sketch. It stays
    small because k distinct lengths require at least k * (k - 1) / 2 characters of text.
    """
    histogram = lines.groupBy(F.length("line").alias("line_length")).count()
    window = Window.orderBy("line_length")
    cumulative_counts = histogram.select(
        "line_length",
        F.sum("count").over(window).alias("last_rank"),
        F.sum("count")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("total"),
    )
    return (
        cumulative_counts.withColumn("permille", F.explode(F.lit(list(permilles))))
        .filter(F.col("last_rank") * 1000 >= F.col("total") * F.col("permille"))
        .groupBy("permille")
        .agg(
            F.min("line_length").alias("line_length"),
            F.max("total").alias("line_count"),
        )
    )
