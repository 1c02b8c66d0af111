import pytest

SCHEMA = "doc_id long, text string, score double, row string, key string"
# Made-up texts: null, empty, blank, one word, copies, and a long one.
ODD = [None, "", " \n\t ", "word", "a b\na b", "a b\na b", "x" * 5000, "lorem ipsum " * 20_000]


@pytest.fixture
def frame(spark):
    """Documents of the given texts, with extra columns whose names operators also use."""
    def make(texts, ids=None):
        ids = range(1, len(texts) + 1) if ids is None else ids
        return spark.createDataFrame([(i, t, 0.5, "r", None) for i, t in zip(ids, texts)], SCHEMA)
    return make


@pytest.fixture
def odd(frame):
    """Odd texts, with a repeated row and a row without an id."""
    return frame([*ODD, "word", "word"], [*range(1, len(ODD) + 1), 4, None])
