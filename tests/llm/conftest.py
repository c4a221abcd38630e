import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: missing, empty, repeated, very long and unusual ones."""
    long = "word " * 40_000 + "end."
    return [None, "", " ", "\n\n \t", "one", "one", "a b c d e f g h i j", "a b c d e f g h i j", long, "x" * 150_000,
            "Ünïcode 世界 😀 text with  two  spaces \n and\x00zero " * 9, "1.2.3.4." * 2000, "1 " * 3000, "<|endoftext|> tail"]


@pytest.fixture
def table(spark):
    """Make a documents table from texts, with sources and ids that may be missing."""
    def make(texts, sources=("s1", None, "s0")):
        rows = [(k, text, "en", sources[k % len(sources)], None) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make
