from __future__ import annotations

import pytest

from linkloom.plans.rows import create_small_df


@pytest.fixture
def docs_of(spark):
    """Return a factory that builds documents from texts (numbered from 0) or (id, text) pairs."""

    def create_docs_df(texts):
        records = [
            text if isinstance(text, tuple) else (i, text)
            for i, text in enumerate(texts)
        ]
        return create_small_df(spark, records, "doc_id long, text string").coalesce(2)

    return create_docs_df
