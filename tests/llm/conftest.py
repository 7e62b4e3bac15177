import pytest
from tokenizers import Tokenizer

from ebbline.llm import recipes
from ebbline.operators import joins


@pytest.fixture(scope="session")
def vocabulary():
    return recipes.vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Disable size-based broadcasting so that joins take the large-table code path."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
