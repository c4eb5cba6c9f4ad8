import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """The folder with public vocabulary files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Builds a documents table; the extra columns clash with names that operators use."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows],
                                     "doc_id long, text string, key string, id int, component string")
    return build
