"""Tests for license scanning against a brute-force reference."""

import re

import pytest

from quayside.llm.license_templates import TEMPLATES
from quayside.llm.licenses import WindowLshConfig, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    texts_by_id,
)
from tests.support import get_physical_plan


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def brute_force_license_matches(text):
    """Return (license, best containment, start word offset) for the top-scoring licenses in each family."""
    shingles, candidates = extract_shingles(text), []
    for template in TEMPLATES:
        template_shingles, window_size = (
            set(extract_shingles(template.text)),
            len(extract_shingles(template.text)) * 5 // 4,
        )
        for start in (
            start
            for start, shingle in enumerate(shingles)
            if shingle in template_shingles
        ):
            if 5 * (
                overlap := len(
                    template_shingles.intersection(
                        shingles[start : start + window_size]
                    )
                )
            ) >= 4 * len(template_shingles):
                candidates.append((overlap / len(template_shingles), -start, template))
    best_by_family = {
        template.family: containment for containment, _, template in sorted(candidates)
    }
    best_by_license = {
        template.license: (containment, -neg_start)
        for containment, neg_start, template in sorted(candidates)
        if containment == best_by_family[template.family]
    }
    return sorted((license_id, *match) for license_id, match in best_by_license.items())


@pytest.mark.parametrize("max_indexed_characters", [50_000, 2_000])
def test_scan_matches_brute_force(table, max_indexed_characters):
    notices = [template.text for template in TEMPLATES]
    notices += [
        replace_random_words(notice, seed, 1 + seed % 2)
        for seed, notice in enumerate(notices * 2)
    ]
    texts = [
        f"{generate_text(seed, seed % 23)}\n{notice}. {generate_text(seed, seed % 3)}"
        for seed, notice in enumerate(notices)
    ]
    texts += [
        f"{generate_text(1, 30_000)} ALL  rights\nreserved",
        " and ".join(notices[:9]),
        "all of the rights are reserved",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_rows = scan_licenses(
        table(rows), max_indexed_characters=max_indexed_characters
    ).collect()
    matches = sorted(
        (row.doc_id, [match[:3] for match in row.matches]) for row in result_rows
    )
    assert matches == [
        (doc_id, brute_force_license_matches(text))
        for doc_id, text in texts_by_id(rows).items()
    ]
    licenses = {row.doc_id: row.licenses for row in result_rows}
    assert [licenses[doc_id] for doc_id in range(len(TEMPLATES))] == [
        [template.license] for template in TEMPLATES
    ]


@pytest.mark.parametrize(
    "banding",
    [WindowLshConfig(), WindowLshConfig(window=12, stride=4, miss_probability=1e-6)],
)
def test_collision_probability_meets_bound_for_every_run_length(banding):
    run_lengths = range(1, banding.longest_run + 1)
    assert (
        min(map(banding.collision_probability, run_lengths))
        >= 1 - banding.miss_probability
    )
    assert banding.rows(banding.longest_run) > 1


def test_scan_plan_has_no_python_udfs_or_cross_joins(table):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        get_physical_plan(scan_licenses(table(EDGE_CASE_ROWS))),
    )


def test_handles_empty_corpus_or_template_list(table):
    assert scan_licenses(table([])).collect() == []
    assert scan_licenses(
        table([(1, "All rights reserved")]), templates=[]
    ).collect() == [(1, [], [])]
