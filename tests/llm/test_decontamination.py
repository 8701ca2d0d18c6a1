"""Tests for benchmark decontamination against a brute-force reference."""

import re

import pytest

from quayside.llm.decontamination import find_contamination
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, generate_text, texts_by_id

ITEM_SCHEMA = "item_id bigint, text string"
BENCHMARK = [
    *((item_id, generate_text(item_id, 40)) for item_id in range(1, 13)),
    (100, generate_text(2, 15)),
    (7, "Short Item, é!"),
    (7, "Short Item, é!"),
    (13, None),
    (14, "?!"),
    (None, "the greater"),
]


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def brute_force_contamination(text, window_size):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = tokenize_words(item_text)
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("max_automaton_bytes", [1 << 20, 1500])
def test_contamination_matches_brute_force_regardless_of_automaton_count(
    table, max_automaton_bytes
):
    texts = [
        f"{generate_text(50, 30)} {generate_text(2, 40)} {generate_text(51, 5)} {generate_text(10, 12)} {generate_text(3, 10)}",
        generate_text(4, 9),
        generate_text(4, 40).removeprefix(generate_text(4, 35)),
        generate_text(5, 20).replace(" ", " --\n").replace("a", "A"),
        f"x{generate_text(6, 10)}",
        "short item é short_ITEM é shorter item é",
        f"{generate_text(52, 60_000)} {generate_text(1, 11)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_contamination(
        table(rows),
        table(BENCHMARK, ITEM_SCHEMA),
        max_automaton_bytes=max_automaton_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, 10))
        for doc_id, text in texts_by_id(rows).items()
    ]
    assert sorted(map(tuple, result_df.drop("spans").collect())) == expected


def test_spans_index_original_text_for_all_item_columns(table):
    text = "😀 Größe?  WHAT is... two\tplus two? Ñ: it's Four!"
    benchmark_df = table(
        [(1, "What is two plus two", "It's four")],
        "item_id int, question string, answer string",
    )
    result = find_contamination(
        table([(1, text)]), benchmark_df, item_columns=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT is... two\tplus two",
        "it's Four",
    ]


def test_item_split_across_automata_matches_exactly_its_ngrams(table):
    words = generate_text(70, 400).split()
    rows = [(start, " ".join(words[start : start + 10])) for start in range(391)]
    rows += [(1000 + start, " ".join(words[start : start + 9])) for start in range(400)]
    item_text = " ".join(words)
    result_df = find_contamination(
        table([*rows, (2000, item_text)]),
        table([(1, item_text)], ITEM_SCHEMA),
        max_automaton_bytes=1500,
    )
    hits = {
        row.doc_id: (row.n_hit, row.items, len(row.spans))
        for row in result_df.filter("contaminated").collect()
    }
    assert hits == {**dict.fromkeys(range(391), (10, ["1"], 1)), 2000: (400, ["1"], 1)}


def test_benchmark_without_words_flags_no_documents(table):
    result_df = find_contamination(
        table([(1, "two words")]), table([(1, ""), (2, "?!"), (3, None)], ITEM_SCHEMA)
    )
    assert result_df.collect() == [(1, 2, 0, [], [], False)]


def test_handles_empty_benchmark_or_corpus(table):
    assert find_contamination(
        table([(1, "two words")]), table([], ITEM_SCHEMA)
    ).collect() == [(1, 2, 0, [], [], False)]
    assert find_contamination(table([]), table(BENCHMARK, ITEM_SCHEMA)).collect() == []


def test_raises_when_item_exceeds_broadcast_size_limit(table):
    with pytest.raises(ValueError, match="max_automaton_bytes"):
        find_contamination(
            table([]), table(BENCHMARK[:1], ITEM_SCHEMA), max_automaton_bytes=50
        )
