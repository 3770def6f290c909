"""Shared corpus and tokenizer fixtures for the LLM operator tests."""

import pytest

from lakemill.llm.tokenizing import TokenizerConfig
from tests.helpers import table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in table(sample_dir, "documents")
    ]


@pytest.fixture(params=[EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def odd_documents(request):
    return request.param


@pytest.fixture(scope="session")
def tokenization(spark):
    return TokenizerConfig.load(spark)
