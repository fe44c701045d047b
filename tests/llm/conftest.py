import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus(frame):
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return lambda *texts: frame(DOCUMENTS_SCHEMA, *enumerate(texts))


@pytest.fixture(scope="session")
def odd_documents(frame):
    """Edge cases: nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    return frame(DOCUMENTS_SCHEMA, *EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("the caller's"))
    )
