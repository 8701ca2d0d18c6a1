"""Round-trip tests that check token files exactly match the tokenizer's output."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.elias_fano import EliasFano, encode
from quayside.llm.token_files import TokenShard, read_token_files, write_token_files
from quayside.llm.tokenization import TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

# Synthetic edge cases that could break per-word encoding.
TRICKY_TEXTS = [
    "it 's it's ΟΔΟΣ İ",
    "e ́ é a b\x1cc\x85d",
    "<|endoftext|> a<|startoftext|>b",
    "12 3.4 !? !",
]
FRAGMENTS = [*"aSé1 \n.,'!=<|", "re", "ll", "\u0301", "\u0338", "<|endoftext|>"]


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@given(
    st.lists(
        st.one_of(st.integers(0, 40), st.integers(0, 2**64 - 1)), max_size=600
    ).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano(encode(np.array(values, np.uint64)) + b"more")
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_encoded_offsets_use_near_minimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    encoded = EliasFano(encode(offsets))
    assert 8 * encoded.size / len(offsets) < np.log2(offsets[-1] / len(offsets)) + 2.5
    assert (encoded.take(np.arange(len(offsets))) == offsets).all()


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k.json", True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, table, many_tasks, tmp_path, name, by_word, end_id
):
    texts = [
        *(generate_text(seed, 5 * seed) for seed in range(60)),
        *TRICKY_TEXTS,
        generate_text(99, 30_000),
    ]
    rows = [*((37 * i % 101, text) for i, text in enumerate(texts)), *EDGE_CASE_ROWS]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        table(rows),
        output_dir,
        TextEncoder(get_vocabulary_path(name), by_word),
        end_id,
        shard_tokens=1000,
    )

    result_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in result_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in result_rows] == list(
        accumulate(len(token_ids) for _, token_ids in actual)
    )

    shards = [
        TokenShard(uri) for uri in dict.fromkeys(row.shard for row in result_rows)
    ]
    assert len(shards) > 8
    assert [shard[i].tolist() for shard in shards for i in range(len(shard))] == [
        token_ids for _, token_ids in actual
    ]


@pytest.fixture(scope="module")
def both_encoders():
    return [
        TextEncoder(get_vocabulary_path("word_bpe_49k.json"), by_word)
        for by_word in (True, False)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    assert all(
        map(
            np.array_equal,
            *(encoder.encode(pa.array(texts)) for encoder in both_encoders),
        )
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("quayside.llm.tokenization.MAX_MEMO_BYTES", 2000)
    word_encoder, full_text_encoder = (
        TextEncoder(get_vocabulary_path("word_bpe_49k.json"), by_word)
        for by_word in (True, False)
    )
    for seed in (1, 2, 1, 3, 2):
        texts = pa.array([generate_text(seed, 200), ""])
        assert all(
            map(
                np.array_equal,
                word_encoder.encode(texts),
                full_text_encoder.encode(texts),
            )
        )


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(get_vocabulary_path("byte_bpe_50k.json"), by_word=True)


def test_empty_input_writes_empty_manifest_and_unlisted_files_are_ignored(
    spark, table, tmp_path
):
    output_dir = tmp_path / "tokens"
    encoder = TextEncoder(get_vocabulary_path("word_bpe_49k.json"))
    write_token_files(table([]), str(output_dir), encoder, 2)
    (output_dir / "shard-of-a-lost-task.bin").write_bytes(b"\x01\x00")
    assert read_token_files(spark, str(output_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(table([]), str(output_dir), encoder, 2)
