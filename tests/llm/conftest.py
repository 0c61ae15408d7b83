from __future__ import annotations

import pytest


@pytest.fixture
def rows(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, lang, source) tuples."""

    def make(values, schema="doc_id long, text string"):
        return spark.createDataFrame(values, schema)

    return make
