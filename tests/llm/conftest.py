"""Helpers for small tables of texts."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) pairs."""

    def make(rows):
        full = [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts with unusual white space, scripts, special strings and lengths."""
    return [
        None, "", " ", "\n\n", "a", "  lead", "trail  ", "it's they'll 12ab--?!", "a\u00a0 b\u2003c\u3000d", "x\x1cy\x1d z\x85w",
        "<|endoftext|>", "one <|endoftext|> two<|endoftext|>", "日本語のテキスト です", "naïve 😀👩‍👩‍👧 emoji", "tab\tand\r\nline\x0b\x0c end ",
        "word " * 3000, "x" * 5000, "9" * 3000 + " \n " * 50, "a", "  lead", "\u0e01\u0e33\u0301 é e\u0301",
    ]
