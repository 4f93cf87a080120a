"""Licence paragraphs by a trained classifier, confirmed against known notices.

A sparse logistic regression over single words and word pairs tells licence families from
ordinary paragraphs.  Only n-grams of the notices that are rare in ordinary paragraphs are
features, so a line without any of their words needs no scoring.  A paragraph that looks like
a licence is "unknown" when no family stands out, or when it matches no notice of its family
well enough.  How far a family must stand out is learned from families that a model has not seen.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Family and wording of common licence notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 2.1 or later."),
    ("agpl", "Licensed under the GNU Affero General Public License, version 3."),
    ("bsd", "Released under the BSD 3-Clause License."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc0", "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "Copyright. All rights reserved. No part of this work may be reproduced without permission."),
]
ORDINARY, UNKNOWN = "none", "unknown"


@dataclass
class LicenceModel:
    """The trained classifier with its classes, features and confidence limit."""

    regression: LogisticRegressionModel
    counter: CountVectorizerModel
    families: list[str]
    ngrams: list[str]  # those with a weight
    least: float  # probability of being a licence at all
    sure: float  # share of that probability which the best family needs


def paragraph_words(paragraph: Column) -> Column:
    return F.filter(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_ngrams(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def _examples(docs: DataFrame, text: str, variants: int, ordinary: int) -> DataFrame:
    """Notices with words left out at random, and a bounded sample of the corpus' paragraphs."""
    spark = docs.sparkSession
    drop = lambda w, i: F.pmod(F.xxhash64("variant", w, i), F.lit(10)) >= F.pmod(F.col("variant"), F.lit(4))
    notices = (
        # An empty paragraph is ordinary, whatever the corpus holds.
        spark.createDataFrame([*NOTICES, (ORDINARY, "")], "family string, notice string")
        .select("family", paragraph_words(F.col("notice")).alias("words"))
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))))
        .select("family", F.filter("words", drop).alias("words"), "variant")
    )
    lines = docs.select(F.explode(F.split(text, "\n")).alias("line"))
    sample = (
        lines.where(~F.lower("line").rlike("licen[cs]e|copyright|copyleft|public domain") & (F.length("line") > 20))
        .withColumn("order", F.xxhash64("line"))
        .withColumn("rank", F.row_number().over(Window.partitionBy(F.pmod("order", F.lit(100))).orderBy("order", "line")))
        .where(F.col("rank") <= math.ceil(ordinary / 100))
        .select(F.lit(ORDINARY).alias("family"), paragraph_words(F.substring("line", 1, 2000)).alias("words"), "order")
    )
    return notices.unionByName(sample.withColumnRenamed("order", "variant")).withColumn(
        "ngrams", word_ngrams(F.col("words"))
    )


def _best_share(chances: Column, families: list[str]) -> Column:
    """The best family's share of the probability that a paragraph is a licence."""
    none = families.index(ORDINARY)
    best = F.greatest(*[F.get(chances, i) for i in range(len(families)) if i != none])
    return best / (1 - F.get(chances, none))


def _least_share(rows: DataFrame, aside: Column, fit: Callable[[DataFrame], LogisticRegressionModel], families: list[str]) -> float:
    """The share that tells known families from others best.

    Three models in turn do without a third of the families, whose notices are unknown to them.
    """
    shares: dict[bool, list[float]] = {True: [], False: []}
    notices = rows.where(F.col("family") != ORDINARY)
    for turn in range(3):
        hidden = F.col("family").isin([f for i, f in enumerate(f for f in families if f != ORDINARY) if i % 3 == turn])
        scored = fit(rows.where(~hidden & ~aside)).transform(notices.where(hidden | aside))
        # Bounded by the notices and their variants.
        for r in scored.select(hidden.alias("hidden"), _best_share(vector_to_array("probability"), families).alias("share")).collect():
            shares[r["hidden"]].append(r["share"])
    known, unknown = np.sort(shares[False]), np.sort(shares[True])
    limits = np.concatenate([[0.0], unknown])
    lost = np.searchsorted(known, limits, "right") / max(1, len(known))
    rejected = np.searchsorted(unknown, limits, "right") / max(1, len(unknown))
    # A family that is known must hardly ever be lost.
    return float(limits[np.argmax(rejected - 5 * lost)])


def train(docs: DataFrame, text: str = "text", variants: int = 40, ordinary: int = 4000) -> LicenceModel:
    """Fit the classifier on ``variants`` of each notice and ``ordinary`` paragraphs.

    A quarter of the examples is set aside; the confidence limit is the least that hardly any
    ordinary paragraph among them reaches.  A corpus without ordinary paragraphs, or without any,
    will do.
    """
    # A few thousand rows: more partitions would only slow the many passes over them.
    examples = _examples(docs, text, variants, ordinary).repartition(4).cache()
    found = examples.select("family", F.explode(F.array_distinct("ngrams")).alias("ngram"))
    common = found.where(F.col("family") == ORDINARY).groupBy("ngram").count().where(F.col("count") > ordinary / 500)
    # Bounded by the notices above.
    features = found.where(F.col("family") != ORDINARY).select("ngram").distinct().join(common, "ngram", "left_anti")
    vocabulary = sorted(r["ngram"] for r in features.collect())
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "features")
    counter.setBinary(True)
    indexer = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(examples)
    rows = indexer.transform(counter.transform(examples))
    aside = F.pmod(F.xxhash64("words", "variant"), F.lit(4)) == 0
    fit = LogisticRegression(
        family="multinomial", elasticNetParam=1.0, regParam=0.0005, maxIter=60, featuresCol="features", labelCol="label"
    ).fit
    regression = fit(rows.where(~aside))
    families = list(indexer.labels)
    weights = regression.coefficientMatrix.toArray()
    ngrams = [ngram for i, ngram in enumerate(vocabulary) if weights[:, i].any()]
    none = F.get(vector_to_array("probability"), families.index(ORDINARY))
    held = regression.transform(rows.where(aside & (F.col("family") == ORDINARY)))
    highest = held.agg(F.percentile(1 - none, 0.999)).first()[0] or 0.0
    sure = _least_share(rows, aside, fit, families)
    examples.unpersist()
    return LicenceModel(regression, counter, families, ngrams, max(0.5, min(0.95, highest)), sure)


def _paragraphs(docs: DataFrame, text: str, doc_id: str, ngrams: list[str]) -> DataFrame:
    """Runs of lines that hold any of the n-grams: ``doc_id``, ``paragraph``, ``words``.

    A line that does not end a sentence goes on in the next one.  Lines without a weighted n-gram
    say nothing for a licence and are dropped before the others are gathered.
    """
    single = sorted({w for ngram in ngrams for w in ngram.split(" ")})
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    lines = keyed.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    likely = lines.select(
        "doc_id", "row", "line", paragraph_words(F.col("value")).alias("words"), F.col("value").rlike(r"[.!?]\W*$").alias("ends")
    )
    likely = likely.where(F.arrays_overlap("words", F.lit(single))).where(
        F.arrays_overlap(word_ngrams(F.col("words")), F.lit(ngrams))
    )
    order = Window.partitionBy("row").orderBy("line")
    goes_on = F.coalesce((F.lag("line").over(order) == F.col("line") - 1) & ~F.lag("ends").over(order), F.lit(False))
    first = F.last(F.when(~F.col("goes_on"), F.col("line")), ignorenulls=True).over(order)
    return (
        likely.withColumn("goes_on", goes_on)
        .withColumn("paragraph", first)
        .groupBy("row", "paragraph")
        .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("line", "words"))).alias("lines"))
        .select("doc_id", "paragraph", F.flatten("lines.words").alias("words"))
    )


def scan(docs: DataFrame, model: LicenceModel, text: str = "text", doc_id: str = "doc_id", alike: float = 0.6) -> DataFrame:
    """One row per licence paragraph of any document.

    Columns: ``doc_id``, ``paragraph`` (the number of its first line, from 0), ``family``, ``probability``
    (that it is a licence), ``similarity`` (share of its n-grams and a notice's that both have)
    and ``words``.  ``family`` is "unknown" where no family stands out or no notice of
    the best one is ``alike`` enough.  A notice that runs over several lines is one paragraph.  Null and empty texts, and those without licences, have no rows; repeated
    paragraphs and documents have a row each.
    """
    likely = _paragraphs(docs, text, doc_id, model.ngrams).withColumn("ngrams", word_ngrams(F.col("words")))
    chances = vector_to_array("probability")
    scored = model.regression.transform(model.counter.transform(likely)).withColumn("chances", chances)
    none = model.families.index(ORDINARY)
    families = F.array(*[F.struct(F.get("chances", i).alias("p"), F.lit(f).alias("family")) for i, f in enumerate(model.families) if i != none])
    notices = docs.sparkSession.createDataFrame(NOTICES, "best string, notice string").select(
        "best", F.array_distinct(word_ngrams(paragraph_words(F.col("notice")))).alias("notice")
    )
    notices = notices.groupBy("best").agg(F.collect_list("notice").alias("notices"))
    own = F.array_distinct("ngrams")
    overlap = lambda n: F.size(F.array_intersect(n, "own")) / F.least(F.size(n), F.size("own"))
    return (
        scored.withColumn("probability", 1 - F.get("chances", none))
        .where(F.col("probability") >= model.least)
        .withColumns({"best": F.array_max(families)["family"], "own": own, "share": _best_share(F.col("chances"), model.families)})
        .join(F.broadcast(notices), "best")
        .withColumn("similarity", F.array_max(F.transform("notices", overlap)))
        .select(
            "doc_id",
            "paragraph",
            F.when((F.col("similarity") >= alike) & (F.col("share") > model.sure), F.col("best"))
            .otherwise(UNKNOWN)
            .alias("family"),
            "probability",
            "similarity",
            F.array_join("words", " ").alias("words"),
        )
    )
