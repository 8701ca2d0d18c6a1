"""Tests for word counts, line statistics and text file jobs."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from quayside.operators.words import count_words, line_measures, top_words
from quayside.plans.text_files import copy_lines, read_word_counts, write_word_counts
from quayside.session import sql_setting
from quayside.sinks.files import write_lines
from quayside.sources.files import read_lines, read_numbered_lines
from tests.support import assert_rows_equal, get_physical_plan

LINES = ["the cat, the hat", "", " \t", "It's The café_2"]
EXPECTED_WORD_COUNTS = Counter(["the", "cat", "the", "hat", "It", "s", "The", "café"])


def test_words_are_tokenized_as_unicode_letter_sequences(frame):
    lines_df = frame([("𐐯𐐬 ゆね9ゆね",), ("e\u0301e 🚲",), (None,)], "line string")
    assert_rows_equal(count_words(lines_df), [("𐐯𐐬", 1), ("ゆね", 2), ("e", 2)])


def test_only_ascii_spaces_and_control_characters_count_as_empty(frame):
    lines_df = frame(
        [("",), ("\t \x01",), ("\u00a0",), ("\u2028",), ("🚲",)], "line string"
    )
    assert_rows_equal(lines_df.agg(*line_measures()), [(5, 2, 6, 0, 3, 1.2)])
    assert_rows_equal(
        lines_df.limit(0).agg(*line_measures()), [(0, 0, 0, None, None, None)]
    )


def test_top_words_breaks_ties_by_word_and_limits_before_shuffle(frame):
    lines_df = frame(
        [("a", "z y y x Z"), ("b", "42"), (None, "w")], "file_name string, line string"
    )
    top_words_df = top_words(lines_df, "file_name", limit=2)
    assert_rows_equal(
        top_words_df,
        [("a", 1, "y", 2, 0.4), ("a", 2, "Z", 1, 0.2), (None, 1, "w", 1, 1.0)],
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_words_df)


def test_word_count_job_writes_counts_and_returns_line_metrics(spark, tmp_path):
    (tmp_path / "book.txt").write_text("\n".join(LINES), encoding="utf-8")
    metrics = write_word_counts(spark, f"{tmp_path}/*.txt", f"{tmp_path}/counts")
    assert_rows_equal(
        read_word_counts(spark, f"{tmp_path}/counts"),
        [(w, n, f"{w}: {n}") for w, n in EXPECTED_WORD_COUNTS.items()],
    )
    assert list(metrics.values()) == [4, 2, 33, 0, 16, 8.25]


def test_line_metrics_include_lines_without_words(spark, tmp_path):
    (tmp_path / "numbers.txt").write_text("12\n\n")
    metrics = write_word_counts(spark, f"{tmp_path}/numbers.txt", f"{tmp_path}/counts")
    assert (metrics["line_count"], metrics["empty_lines"]) == (2, 1)


def test_copy_lines_preserves_content_and_fails_if_output_exists(spark, tmp_path):
    lines = [' "padded" ', "", "a\u2028b\x85c", "", "x" * 100_000]
    (tmp_path / "in.txt").write_bytes("\r\n".join(lines).encode())
    copy_lines(spark, f"{tmp_path}/in.txt", f"{tmp_path}/out")
    assert_rows_equal(read_lines(spark, f"{tmp_path}/out"), [(line,) for line in lines])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        copy_lines(spark, f"{tmp_path}/in.txt", f"{tmp_path}/out")


def test_leading_byte_order_mark_is_preserved_on_every_line(spark, frame, tmp_path):
    lines_df = frame([("\ufeffmarked",)] * 6, "line string").coalesce(2)
    write_lines(lines_df, lines_df.line, f"{tmp_path}/out")
    assert_rows_equal(read_lines(spark, f"{tmp_path}/out"), lines_df)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    line_counts = {"long.txt": 3000, "short.txt": 3}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {number}\n" for number in range(1, line_count + 1))
        )
    with sql_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    expected = [
        (number, f"{name} {number}")
        for name, line_count in line_counts.items()
        for number in range(1, line_count + 1)
    ]
    assert_rows_equal(numbered_df.drop("file_path"), expected)
