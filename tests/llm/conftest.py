"""Shared fixtures for the operator tests: tokenizer files and edge-case documents."""

import pytest

from tests.helpers import get_required_path
from tests.llm.corpus import generate_prose


@pytest.fixture(scope="session")
def byte_tokenizer():
    return get_required_path("TOKENIZER_DIR", "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return get_required_path("TOKENIZER_DIR", "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Synthetic edge-case texts: null, blank, repetitive, very long, and in many Unicode scripts."""
    return [
        None,
        "",
        " \t\r\n\v\f ",
        "word",
        "WORD ",
        "a" * 101,
        "b" * 5000,
        "spam " * 900,
        "It's  they'll\n\n  we've   x　y   \u0085z  ",
        "Größe ÉCOLE İstanbul ΟΔΥΣΣΕΥΣ é ́x ﬁn ½ 12345",
        "日本語のテキストです。" * 40,
        "👩‍👩‍👧 🙂🙂 \x00\x1c\x7f",
        "before<|endoftext|> <|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
        generate_prose(99, 220_000),
    ]
