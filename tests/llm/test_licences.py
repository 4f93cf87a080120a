"""Licence paragraphs over several lines, of unseen families and in odd tables."""

import random

import pytest

from reportforge.llm import licences

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    words = [f"{a}{b}{c}" for a in "kal" for b in "aeiou" for c in ("the", "nor", "son", "vik")]
    docs = [(i, "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(5))) for i in range(100)]
    return licences.train(spark.createDataFrame(docs, SCHEMA))


def test_a_wrapped_notice_is_one_paragraph(spark, model):
    mit = (
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "# of this software and associated documentation files, to deal in the Software\n"
        "# without restriction"
    )
    two = "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."
    df = spark.createDataFrame([(1, f"kathe\n{mit}\n\nlanor"), (2, two), (2, two)], SCHEMA)
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licences.scan(df, model).collect())
    assert found == [(1, 1, "mit"), *[(2, 0, "mit")] * 2, *[(2, 1, "apache-2.0")] * 2]


def test_an_unseen_licence_is_unknown(spark, model):
    text = "This work is licensed under the terms of the Zorblax Shared Software License, version 9, and no other License."
    found = licences.scan(spark.createDataFrame([(1, text)], SCHEMA), model).collect()
    assert [r["family"] for r in found] == ["unknown"]


def test_tables_without_ordinary_text(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert licences.scan(none, licences.train(none)).count() == 0
    only = spark.createDataFrame([(1, "Released under the MIT License.")], SCHEMA)
    assert [r["family"] for r in licences.scan(only, licences.train(only)).collect()] == ["mit"]
