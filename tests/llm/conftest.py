"""Fixtures for the corpus operator tests."""

import os

import pytest

from wardtally.session import BROADCAST_BYTES_CONF, SLICE_ROWS_CONF, default_settings


@pytest.fixture
def as_if_large(spark):
    """Force the code paths that handle skewed keys and tables too large to broadcast."""
    with default_settings(spark, {BROADCAST_BYTES_CONF: "0", SLICE_ROWS_CONF: "40"}):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
