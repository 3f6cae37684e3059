"""Shared corpus fixtures."""

import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Create edge-case documents in three partitions, with extra columns to test name conflicts."""
    extra_columns = dict.fromkeys(corpus.CONFLICTING_COLUMN_NAMES, lit("extra"))
    return (
        corpus.create_docs_df(spark, corpus.make_edge_case_rows())
        .coalesce(3)
        .withColumns(extra_columns)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.create_docs_df(spark, [])
