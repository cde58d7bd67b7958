import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows or rows with all columns."""

    def make(rows):
        full = [(*r, "en", f"site{(r[0] or 0) % 7}", len(r[1] or "")) if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make
