import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and repeated rows, ties, a long text and clashing columns."""
    long = " ".join(f"word{i % 977} and{i % 13}" for i in range(6000))
    rows = [
        (1, "The cat sat on the mat and looked at the dog for a while", "en", "a", 7),
        (1, "The cat sat on the mat and looked at the dog for a while", "en", "a", 7),
        (2, "", "en", "a", None),
        (3, None, None, None, None),
        (None, "der Hund und die Katze sind im Garten und schlafen", "de", "b", 1),
        (4, "   \n\t ", None, "b", 2),
        (5, long, "en", "b", 3),
        (6, "漢字 and ünïcode 🙂  two  spaces", "en", "b", 3),
    ]
    schema = "doc_id long, text string, lang string, score string, spans int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
