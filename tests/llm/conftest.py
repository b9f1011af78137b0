import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts, or from (text, source) pairs."""

    def build(texts, first_id=0):
        rows = []
        for i, text in enumerate(texts, first_id):
            text, source = text if isinstance(text, tuple) else (text, "one")
            rows.append((i, text, "en", source, None if text is None else len(text)))
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
