"""Text tokenization within a Spark task."""

import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.arrays import to_binary_array, to_list_array
from quayside.llm.tasks import slice_bounds
from quayside.llm.texts import Bytes, Words

MAX_MEMO_BYTES = 96 << 20

_ENCODE_CHUNK_BYTES = 8 << 10
_JOINED_BYTES = 4 << 10
# Synthetic text with varied whitespace, used to detect tokenizers that use context across word boundaries.
_PROBE_TEXT = " It's a  test,\tof 12 words;\n\nhere  .\r\nÉnd "


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer with special tokens, padding and truncation disabled.

    The tokenizer file is read once, at construction. Set ``by_word`` only if the tokenizer discards whitespace and
    encodes each word independently. Each worker then caches up to :data:`MAX_MEMO_BYTES` of words and their token
    ids, which produces the same output several times faster.
    """

    def __init__(self, tokenizer_file: str, by_word: bool = False) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        tokenizer = self._load()
        self.greatest_id = max(tokenizer.get_vocab().values())
        text_ids, *word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
        )
        if by_word and text_ids != list(chain.from_iterable(word_ids)):
            raise ValueError(
                "This tokenizer's ids depend on white space, so it cannot encode word by word."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        words = Words.of(self._with_marks_apart(texts))
        dict_encoded = pc.dictionary_encode(words.values)
        ids = self._recalled(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), words.totals(ids.value_lengths().to_numpy())

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and word-ending punctuation, so ``word,`` reuses the cached ``word``."""
        text = Bytes.of(texts)
        punct_idx = (
            np.flatnonzero(
                np.frombuffer(
                    text.values[1:].tobytes().translate(self._word_ending_marks), bool
                )
            )
            + 1
        )
        split_idx = punct_idx[(text.values[punct_idx - 1] | 0x20) - ord("a") < 26]
        lengths = np.diff(text.bounds + split_idx.searchsorted(text.bounds))
        return to_binary_array(np.insert(text.values, split_idx, ord(" ")), lengths)

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        input_idx = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        is_alphabetic = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_idx, other_idx = (
            np.flatnonzero((cache_idx < 0) & mask)
            for mask in (is_alphabetic, ~is_alphabetic)
        )
        miss_idx = np.concatenate((alpha_idx, other_idx))
        cache_idx[miss_idx] = len(self._known_words) + np.arange(len(miss_idx))
        self._known_words = pa.concat_arrays([self._known_words, words.take(miss_idx)])
        new_ids = [
            *self._encode_together(words.take(alpha_idx)),
            self._encode_each(words.take(other_idx)),
        ]
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = self._known_ids.take(cache_idx)
        if self._known_words.nbytes + self._known_ids.nbytes > MAX_MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            keep_count = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:keep_count],
                self._known_ids[:keep_count],
            )
        return ids

    def _encode_together(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode alphabetic words in space-joined chunks for speed.

        Falls back to per-word encoding unless a chunk yields exactly one end-of-word token per word.
        """
        for start, end in slice_bounds(
            pc.binary_length(words).to_numpy(), _JOINED_BYTES
        ):
            joined = " ".join(words[start:end].to_numpy(zero_copy_only=False))
            ids = np.array(
                self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
            lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
            yield (
                to_list_array(ids, lengths)
                if len(lengths) == end - start
                else self._encode_each(words[start:end])
            )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = [to_list_array(np.empty(0, np.uint32), np.empty(0, np.int64))]
        for start, end in slice_bounds(
            pc.binary_length(texts).to_numpy(), _ENCODE_CHUNK_BYTES
        ):
            chunk = texts[start:end].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            parts.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.concat_arrays(parts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Mask of the token ids that have the end-of-word suffix. All false if the model defines no suffix."""
        is_word_end = np.zeros(self.greatest_id + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            is_word_end[
                [
                    idx
                    for token, idx in self._tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        return is_word_end

    @cached_property
    def _word_ending_marks(self) -> bytes:
        """Byte lookup table of the ASCII punctuation that acts as a word boundary after any ASCII letter."""
        reserved_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

        def is_word_boundary(char: str) -> bool:
            probes = [
                " ".join(f"a{letter}{sep}{char}s" for letter in string.ascii_letters)
                for sep in ("", " ")
            ]
            unspaced, spaced = self._tokenizer.encode_batch_fast(
                probes, add_special_tokens=False
            )
            return (
                bool(self._ends_word[unspaced.ids].any()) and unspaced.ids == spaced.ids
            )

        candidates = set(string.punctuation) - set(reserved_chars)
        return bytes(
            chr(byte) in candidates and is_word_boundary(chr(byte))
            for byte in range(256)
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer
