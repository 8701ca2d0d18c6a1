"""Small synthetic corpora for the tests."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Edge cases every operator must handle: null or blank text, null ID, duplicate rows, an ID with two texts, extreme IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (9004, "one row that comes twice"),
    (9004, "one row that comes twice"),
    (9005, "an id with two texts"),
    (9005, "the greater of the two texts"),
    (-(2**63), "Größe naïve 😀 \x00 字"),
    (2**63 - 1, "x"),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have no long passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null document ID to its lexicographically greatest text, ordered by ID. Null text becomes empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def split_words(text: str) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
