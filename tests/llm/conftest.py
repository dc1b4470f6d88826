import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, empty texts, a repeated row, a very long text and a clashing column."""
    rows = [(1, "The quick brown fox jumps.\nA line that two texts share.", "en", 0), (2, None, None, 0), (3, "", "en", 0),
            (4, "a line that two texts share.\nÇa va? 4111 1111 1111 1111", "fr", 0), (5, "word " * 30_000, "en", 0),
            (5, "word " * 30_000, "en", 0), (None, "No id here, mail me@site.example.org", "en", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines long")
