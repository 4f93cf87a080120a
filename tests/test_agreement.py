"""Agreement of two judges, on made-up values and on the models of the tables."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reportforge.operators.agreement import agreement
from reportforge.operators.evidence import CHECKED_FIELDS
from reportforge.plans import pet, records


def _expected(pairs):
    n, equal = len(pairs), sum(a == b for a, b in pairs)
    first, second = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    if not n:
        return 0, 0, None, None
    chance = sum(first[v] * second[v] for v in first) / n**2
    return n, equal, equal / n, None if chance == 1 else (equal / n - chance) / (1 - chance)


def _check(found, want):
    rows = {r["field"]: tuple(r)[1:] for r in found.collect()}
    assert rows.keys() == want.keys()
    for field, pairs in want.items():
        assert rows[field] == pytest.approx(_expected(pairs), nan_ok=False), field


def test_agreement_and_kappa(spark):
    rng = random.Random(5)
    want = {
        "mixed": [(rng.choice(("x", "X", None)), rng.choice(("x", None, "y"))) for _ in range(200)],
        "always the same": [("x", "x")] * 3,
        "always missing": [(None, None)] * 3,
        "one each": [("x", None)] * 3,
        "no cases": [],
    }
    rows = [(field, *pair) for field, pairs in want.items() for pair in pairs]
    df = spark.createDataFrame(rows, "field string, first string, second string")
    _check(agreement(df, list(want)), want)
    _check(agreement(df.limit(0), list(want)), dict.fromkeys(want, []))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_models_are_compared_on_common_reports(spark, data_root, tmp_path, folder):
    tables = os.path.join(data_root, folder)
    answers, pets = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("model_answers", "pet_reports"))
    # The models share few reports, so the second also gets the first one's answers at every other report.
    shared = answers.where("model = 'model-a' and request_id % 2 = 0").withColumns(
        {"model": F.lit("model-b"), "answer_id": F.col("answer_id") + 1_000_000, "response": F.replace("response", F.lit("높음"), F.lit("낮음"))}
    )
    answers.unionByName(shared).write.parquet(f"{tmp_path}/model_answers.parquet")
    pets.write.parquet(f"{tmp_path}/pet_reports.parquet")

    votes, ratings = [], []
    for model in ("model-a", "model-b"):
        own = spark.read.parquet(f"{tmp_path}/model_answers.parquet").where(F.col("model") == model)
        alone = tmp_path / model
        own.write.parquet(f"{alone}/model_answers.parquet")
        pets.write.parquet(f"{alone}/pet_reports.parquet")
        votes.append({r["patho_number"]: r for r in records.consensus_records(spark, str(alone)).collect()})
        labels = pet.label_answers(spark, str(alone)).collect()
        ratings.append({r["pet_row_id"]: r["label"] for r in labels if r["label"] in ("높음", "낮음", "불명확")})
    common = votes[0].keys() & votes[1].keys()
    want = {f: [(votes[0][k][f], votes[1][k][f]) for k in common] for f in CHECKED_FIELDS}
    want["distant_metastasis"] = [(ratings[0][k], ratings[1][k]) for k in ratings[0].keys() & ratings[1].keys()]
    assert common and want["distant_metastasis"]
    _check(records.compare_models(spark, str(tmp_path)), want)
    _check(records.compare_models(spark, str(tmp_path), "model-b", "model-a"), want)
    _check(records.compare_models(spark, str(tmp_path), "model-a", "absent"), dict.fromkeys(want, []))
