import pytest


@pytest.fixture()
def documents(spark):
    """Builds a small documents table from texts, with ids in order and an extra column."""
    def build(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        names = "".join(f", {name} string" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{names}")

    return build
