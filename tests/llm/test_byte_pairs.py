"""Byte-level BPE against the library that defines the rank files, on made-up texts."""

import base64
import random

import pytest
import tiktoken

from reportforge.llm import byte_pairs


@pytest.fixture(scope="module")
def library():
    with open(byte_pairs.default_ranks(), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.load()


def _check(spark, vocabulary, library, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_pairs.decode(byte_pairs.encode(df, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_ids_equal_the_library(spark, vocabulary, library, odd_docs):
    rng = random.Random(9)
    signs = ["a", "b", "the", "é", "漢字", "🙂", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "7", "½", "'s", "!", "\0", "\x01", "́"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(400)]
    texts += ["", None, " ", "<|endoftext|>", "a\0\x01 b\0 \x01\x01 c", *(r["text"] for r in odd_docs.collect())]
    _check(spark, vocabulary, library, texts)


def test_every_character(spark, vocabulary, library):
    signs = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    _check(spark, vocabulary, library, ["".join(f"a{c}1{c} {c}b" for c in signs[i : i + 256]) for i in range(0, len(signs), 256)])


def test_words_of_any_length(spark, vocabulary, library):
    rng = random.Random(10)
    texts = ["".join(rng.choices("acgt", k=n)) for n in (*range(1, 70), 127, 128, 5000)]
    _check(spark, vocabulary, library, [*texts, "a" * 30_000, " ".join(texts)])


def test_null_ids_give_no_bytes(spark, vocabulary):
    df = spark.createDataFrame([(None,), ([],), ([0, None],)], "ids array<int>").limit(2)
    assert {bytes(r["decoded"]) for r in byte_pairs.decode(df, vocabulary).collect()} == {b""}


def test_no_documents(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(none, vocabulary), vocabulary).count() == 0
