import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from thumbcast.llm.tokenizer import TokenizerFile


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls in every column, empty and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a reference function that encodes a full text to token ids with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
