import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) rows, with columns that operators may use inside."""

    def build(rows):
        named = [(i, text, "en", "made-up", len(text or ""), "x", 1.0) for i, text in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, key string, score double"
        return spark.createDataFrame(named, schema).repartition(3)

    return build
