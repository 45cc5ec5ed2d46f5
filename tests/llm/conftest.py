"""Session-scoped fixture for the public vocabulary."""

import pytest

from tallyhouse.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
