import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def rows_to_docs(spark):
    """Documents from (id, text) pairs, with columns whose names the operators use inside."""
    def build(rows):
        schema = "doc_id long, text string, source string, id string, count long, size double"
        return spark.createDataFrame([(i, t, "s", "x", 7, 0.5) for i, t in rows], schema)
    return build
