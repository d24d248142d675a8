"""Fixtures for the vocabulary, the reference tokenizer and non-broadcast joins."""

import os

import pytest
from tokenizers import Tokenizer

from quayside.llm import joins
from quayside.llm.vocabulary import DEFAULT_VOCAB_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
    )


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    """Force the code paths used when corpus aggregates are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
