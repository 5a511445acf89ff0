import pytest
from tokenizers import Tokenizer

from clausemill.llm.jobs import BPE_FILE
from clausemill.llm.vocabularies import read_bpe, vocabulary_path


@pytest.fixture(scope="session")
def vocabulary(spark):
    return read_bpe(spark, vocabulary_path(BPE_FILE))


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(BPE_FILE))


@pytest.fixture(scope="session")
def true_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
