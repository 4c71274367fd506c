"""Token counts and the BPE codec against the tokenizer library on whole texts."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.llm import bpe_codec, pieces, token_counts
from orderlens.llm.lexicon import Lexicon, compile_lexicon


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def test_counts_equal_the_library(documents, tokenizer, tokenizer_path, odd_texts):
    rows = token_counts.count_tokens(documents(enumerate(odd_texts)), tokenizer_path).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        tokens = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 1024)


def test_pieces_are_safe_boundaries(tokenizer):
    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from("ab'st19.! \n\t\u00a0\x1c\u2028é中"), max_size=30))
    def check(text):
        parts = pieces.split_pieces(text)
        assert "".join(parts) == text
        joined = [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids]
        assert joined == tokenizer.encode(text, add_special_tokens=False).ids

    check()


def test_codec_round_trip(documents, tokenizer, tokenizer_path, odd_texts):
    docs = documents(enumerate(odd_texts))
    name = bpe_codec.build_lexicon(docs, tokenizer_path, size=20)
    encoded = bpe_codec.encode_texts(docs, tokenizer_path, name)
    assert encoded.columns == [*docs.columns, "token_ids"]
    rows = bpe_codec.decode_tokens(encoded, tokenizer_path).collect()
    assert rows == bpe_codec.encode_texts(docs, tokenizer_path, name, decoded="decoded").collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_frequent_words_are_whole_classes_within_the_bound(spark):
    counts = [("the", 890), ("of", 880), ("rare", 2), ("seldom", 2), ("once", 1), ("x" * 50, 5000)]
    table = spark.createDataFrame(counts, "word string, count long")
    assert sorted(bpe_codec.frequent_words(table, 4)) == ["of", "rare", "seldom", "the"]
    assert sorted(bpe_codec.frequent_words(table, 3)) == ["of", "the"]
    assert bpe_codec.frequent_words(table, 1) == []


def test_codec_on_an_empty_table(documents, tokenizer_path):
    docs = documents([])
    name = bpe_codec.build_lexicon(docs, tokenizer_path)
    assert bpe_codec.encode_texts(docs, tokenizer_path, name).count() == 0
    assert token_counts.count_tokens(docs, tokenizer_path).count() == 0


def test_lexicon_holds_exactly_its_words():
    words = ["a", "ab", "abc", "xbc", "xb", "é", "walking", "talking", "talk"]
    entries = {w: np.arange(i, 2 * i + 1, dtype="<u4").tobytes() for i, w in enumerate(words)}
    flat = compile_lexicon(entries)
    others = ["", "b", "abcd", "walk", "talki", "\x00", "z" * 100]
    assert Lexicon(flat).ids_of(words + others) == [*entries.values(), *[None] * len(others)]
    assert Lexicon(compile_lexicon({})).ids_of(["a"]) == [None]
    # "walking" and "talking" share all states but the first.
    assert int(flat[2]) < len({w[:k] for w in words for k in range(len(w) + 1)})
