"""Small document tables with odd rows; all texts and personal data in these tests are made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def as_documents(spark):
    """Builds a table from texts, or from (doc_id, text) pairs."""

    def build(texts, lang="en", source="web"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, source) for i, t in rows], DOCUMENTS).repartition(3)

    return build
