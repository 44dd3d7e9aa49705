import pytest
from hypothesis import settings

from facetry.llm.bpe import Vocabulary

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def vocabulary(session):
    return Vocabulary.load(session)
