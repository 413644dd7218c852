from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``
    rows, with an extra column whose name could clash."""
    def make(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "web")), None if r[1] is None else len(r[1])) for r in rows]
        df = spark.createDataFrame(full, DOCUMENTS)
        return df.selectExpr("*", "'extra' as size", "1 as node", "2 as component", "3 as score")
    return make
