import pytest

DOCS = "doc_id long, text string, source string, component_id string, n_lines int, size string, copies int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns named like those that the jobs return."""
    def make(texts, sources=None):
        rows = [(i, text, sources[i] if sources else f"s{i % 3}", "x", -1, "y", 9) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty, blank and very long texts, repeated rows
    and repeated ids."""
    long = "never ending story of words " * 20_000
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, long, "b"), (5, "same text here", "b"),
            (5, "same text here", "b"), (6, "same text here", None), (None, "no id", "a"), (7, "x" * 100_000, "c"),
            (8, "émigré ÀÉ \U0001f600 été", "c"), (9, "<|endoftext|> mark", "c"), (5, "other text, same id", "a")]
    return spark.createDataFrame([(*r, "x", None, "y", None) for r in rows], DOCS)
