import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, copy string"


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, repeated rows,
    shared ids and an extra column whose name an operator also uses."""
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    rows = [
        (1, "The quick brown fox jumps over the lazy dog again and again.", "en", "a", 60, "x"),
        (1, "The quick brown fox jumps over the lazy dog again and again.", "en", "a", 60, "x"),
        (2, "Mail ann@mail.example.com or call +1 (555) 010-1234 now", "en", "a", 1, None),
        (2, "A second text under the same id, about nothing in particular", "en", None, 1, "y"),
        (3, None, None, None, None, None),
        (None, "An id is missing here but the text is as good as any other", "en", "b", 5, None),
        (None, None, "en", "b", 5, None),
        (4, "", "en", "b", 0, "z"),
        (5, long, "en", "c", len(long), "z"),
        (6, "  \n\t", "xx", "c", 4, "z"),
        (7, "x" * 70_000, "xx", "c", 70_000, "z"),
        (8, "😀 naïve <|endoftext|> café 中文 end", "xx", "c", 4, "z"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
