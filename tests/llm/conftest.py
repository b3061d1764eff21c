import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table of (id, text) or (id, text, lang, source) rows, with extra columns
    whose names occur inside the operators."""
    def make(rows):
        rows = [(*row, "en", "web")[:4] if len(row) == 2 else tuple(row) for row in rows]
        table = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], DOCUMENTS)
        return table.selectExpr("*", "1 as count", "'x' as key", "2 as rank", "3L as id")
    return make


@pytest.fixture(scope="session")
def words():
    """Makes invented text of so many words, the same for the same seed."""
    import random

    def make(count, seed, vocabulary=3000):
        return " ".join(f"w{n}" for n in random.Random(seed).choices(range(vocabulary), k=count))
    return make
