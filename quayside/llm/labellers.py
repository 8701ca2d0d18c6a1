"""Overlapping heuristic labelling functions for text quality, and the word features they use."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import factorize, mix64, rolling_hashes
from quayside.llm.texts import Bytes, Words

JUNK, ABSTAIN, PROSE = range(3)

# Minimum denominator for word fractions, so that one unusual word does not mark a short text as junk.
MIN_WORDS = 10

_LETTER, _CAPITAL, _DIGIT, _FULL_STOP, _PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(6)
)


def _classify_byte(byte: int) -> int:
    char = chr(byte)
    if byte > 127 or char.islower():
        return _LETTER
    if char.isalnum():
        return _CAPITAL if char.isupper() else _DIGIT
    return (
        _FULL_STOP
        if char in ".!?"
        else _PUNCTUATION if char in ",;:'\"()-" else _SYMBOL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class WordFeatures:
    """Language-agnostic word features for a batch of texts. Each array has one entry per word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts)
        self.owners = self.words.owners()
        self.hashes = self.words.hashes()
        word_bytes = Bytes.of(self.words.values)
        byte_classes = np.frombuffer(
            word_bytes.values.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        self.kinds = np.bitwise_or.reduceat(byte_classes, word_bytes.bounds[:-1])
        self.last_kind = byte_classes[word_bytes.bounds[1:] - 1]
        self.last_but_one_kind = np.where(
            word_bytes.lengths > 1, byte_classes[word_bytes.bounds[1:] - 2], 0
        )
        self.is_short = pc.utf8_length(self.words.values).to_numpy() <= 3
        self.is_shouted = pc.utf8_is_upper(self.words.values).to_numpy(
            zero_copy_only=False
        )
        self.is_plain = (self.kinds <= _LETTER | _CAPITAL) & ~self.is_shouted
        self._in_text = self.hashes ^ mix64(self.owners)

    @cached_property
    def is_stutter(self) -> np.ndarray:
        """Whether the word repeats the previous word."""
        return np.diff(self._in_text, prepend=np.uint64(0)) == 0

    @cached_property
    def ends_old_phrase(self) -> np.ndarray:
        """Whether the word ends a trigram that occurred earlier in the same text."""
        trigram_ids = factorize(
            rolling_hashes(np.concatenate((np.zeros(2, np.uint64), self._in_text)), 3)
        )
        return np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0

    @cached_property
    def is_overused(self) -> np.ndarray:
        """Whether the word occurs more than three times and makes up more than an eighth of its text."""
        codes = factorize(self._in_text)
        return (
            np.bincount(codes)[codes]
            > np.maximum(self.words.lengths / 8, 3)[self.owners]
        )

    def shares(self, values: np.ndarray) -> np.ndarray:
        """Average per-word ``values`` over each text, using a denominator of at least ``MIN_WORDS``."""
        word_counts = self.words.lengths
        return np.bincount(self.owners, values, len(word_counts)) / np.maximum(
            word_counts, MIN_WORDS
        )


@dataclass(frozen=True)
class Labeller:
    """Labelling function that votes on the fraction of ``suspect`` words and abstains between its two thresholds."""

    name: str
    suspect: Callable[[WordFeatures], np.ndarray]
    prose_below: float
    junk_above: float

    def votes(self, features: WordFeatures) -> np.ndarray:
        """Return a vote for each text, abstaining on texts with no words."""
        fraction = features.shares(self.suspect(features))
        conditions = [
            features.words.lengths == 0,
            fraction > self.junk_above,
            fraction < self.prose_below,
        ]
        return np.select(conditions, [ABSTAIN, JUNK, PROSE], ABSTAIN)


LABELLERS = (
    Labeller("symbols", lambda words: words.kinds & _SYMBOL > 0, 0.05, 0.25),
    Labeller(
        "no_letters", lambda words: words.kinds & (_LETTER | _CAPITAL) == 0, 0.1, 0.3
    ),
    Labeller(
        "piled_marks",
        lambda words: np.minimum(words.last_kind, words.last_but_one_kind) > _DIGIT,
        0.05,
        0.3,
    ),
    Labeller("shouting", lambda words: words.is_shouted, 0.15, 0.4),
    Labeller("fragments", lambda words: words.last_kind == _FULL_STOP, 0.25, 0.6),
    Labeller("few_plain_words", lambda words: ~words.is_plain, 0.3, 0.55),
    Labeller(
        "no_function_words",
        lambda words: ~(words.is_plain & words.is_short),
        0.88,
        0.95,
    ),
    Labeller("stutter", lambda words: words.is_stutter, 0.08, 0.3),
    Labeller("repeated_phrases", lambda words: words.ends_old_phrase, 0.15, 0.5),
    Labeller(
        "overused_words", lambda words: words.is_overused | words.is_stutter, 0.15, 0.35
    ),
)
