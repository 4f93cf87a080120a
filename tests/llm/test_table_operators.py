"""Corpus operators that relate documents or vectors to each other, on made-up rows."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from reportforge.llm import language_model, licences, near_duplicates, neighbours, queries, sharding
from reportforge.llm.components import connected_components


def _near(a, b, size=5):
    def sets(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    a, b = sets(a), sets(b)
    return bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)


def _brute_force_groups(docs):
    group = {i: i for i, _ in docs}
    for i, a in docs:
        for j, b in docs:
            if _near(a, b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    docs = []
    for _ in range(12):
        text = rng.choices(words, k=rng.choice((3, 40, 150)))
        for _ in range(rng.choice((1, 2, 12))):
            docs.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    docs = list(enumerate([*docs, "", None, " \n", "Two words", "two WORDS"]))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_duplicates.near_duplicates(df).collect()
    want = _brute_force_groups(docs)
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert {r["doc_id"] for r in found if r["representative"]} == set(want.values())
    assert {r["doc_id"] for r in near_duplicates.keep_representatives(df).collect()} == set(want.values())


def test_near_duplicates_hidden_in_a_family_just_under_the_threshold(spark):
    # All texts share 458 of their 500 shingles (84.5 %); the two of a pair share 460 (85.2 %).
    shared = [f"w{i}" for i in range(462)]
    docs = [(i, " ".join(shared + [f"x{i}.{k}" for k in range(42)])) for i in range(600)]
    for i in range(0, 600, 60):
        docs[i + 1] = (i + 1, " ".join(shared + [f"x{i}.0", f"x{i}.1"] + [f"y{i}.{k}" for k in range(40)]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    joined = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] != r["component_id"]}
    assert joined == {i + 1: i for i in range(0, 600, 60)}


def test_common_counts_match_set_intersections():
    rng = np.random.default_rng(12)
    sets = [np.unique(np.concatenate([np.arange(n % 40), rng.integers(0, 5000, n)])) for n in rng.integers(0, 200, 90)]
    counts = near_duplicates.common_counts(sets[:50], sets[30:])
    assert counts.tolist() == [[len(np.intersect1d(a, b)) for b in sets[30:]] for a in sets[:50]]


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    def text(changed):  # of 100 shingles, as many differ as words at the end
        return " ".join([f"w{i}" for i in range(104 - changed)] + [f"x{changed}.{i}" for i in range(changed)])

    docs = spark.createDataFrame([(0, text(0)), (1, text(10)), (2, text(13))], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    kept = near_duplicates.keep_representatives(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count() - 1  # one row repeats
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (7, 7), (60, 61), (60, 61)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 98: 98, 99: 98, 100: 98, 60: 60, 61: 60}


def test_neighbour_search_memory_does_not_grow_with_queries():
    rng = np.random.default_rng(3)
    rows, ids = rng.standard_normal((4000, 8)), np.arange(4000)
    forest = neighbours.Forest(rows, 4, 64, rng)

    def peak(n):
        tracemalloc.start()
        found = neighbours.search(rows, ids, rows[:n], ids[:n], 20, forest, 5000)
        assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(4000) < 2 * peak(500)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((3000, 16)) + 2 * rng.standard_normal((10, 16)).repeat(300, 0)
    vectors = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [math.nan] * 16), (5003, [None] * 16), (None, [1.0] * 16), (5004, [1.0])]
    df = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=10, leaf_rows=100, shard_rows=1500, query_rows=40)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert abs(r["score"] - rows[r["query_id"]] @ rows[r["vec_id"]]) < 1e-9
    scores = rows[::50] @ rows.T
    scores[np.arange(60), np.arange(0, 3000, 50)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert set(got) == set(range(0, 3000, 50)) and {len(v) for v in got.values()} == {10}
    assert np.mean([len(set(got[50 * i]) & set(b.tolist())) / 10 for i, b in enumerate(best)]) >= 0.9


def test_equal_vectors_go_by_id(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(700)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, df.where("vec_id = 3"), k=5, leaf_rows=50, search_share=4.0).orderBy("rank")
    assert [r["vec_id"] for r in found.collect()] == [0, 1, 2, 4, 5]


def _backoff(docs, order, min_count=2, factor=0.4):
    counts = Counter(tuple(d[i : i + n]) for d in docs for n in range(1, order + 1) for i in range(len(d) - n + 1))
    total, result = sum(map(len, docs)), []
    for d in docs:
        score = 0.0
        for i in range(len(d)):
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(d[i - n + 1 : i + 1])
                if n == 1 or counts[gram] >= min_count:
                    score += math.log(counts[gram] / (counts[gram[:-1]] if n > 1 else total))
                    break
                score += math.log(factor)
        result.append(score)
    return result


def test_backoff_scores_match_direct_counts(spark, odd_docs):
    rng = random.Random(8)
    docs = [[rng.choice("abcdefgh") for _ in range(n)] for n in (0, 1, 2, 30, 80, 200)]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    for order in (1, 2, 3, 4):
        rows = language_model.score(df, order=order, block_bytes=100).collect()
        got = {r["doc_id"]: r["log_prob"] for r in rows}
        assert all(abs(got[i] - want) < 1e-6 for i, want in enumerate(_backoff(docs, order)))
    assert language_model.score(odd_docs).count() == odd_docs.count()
    assert language_model.score(odd_docs.limit(0)).count() == 0


def test_shards_are_exact_and_gapless(spark, odd_docs):
    df = spark.range(1003).repartition(5).withColumn("slot", F.lit("replaced"))
    rows = sharding.shuffle_into_shards(df, shards=4, bin_rows=50).collect()
    assert sorted(r["id"] for r in rows) == list(range(1003))
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert [len(v) for v in slots.values()] == [251, 251, 251, 250]
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sharding.shuffle_into_shards(odd_docs).count() == odd_docs.count()
    assert sharding.shuffle_into_shards(odd_docs.limit(0)).count() == 0


def test_drawn_counts_follow_the_hypergeometric_law():
    rng = random.Random(9)
    drawn = Counter(sharding.draw_hypergeometric(7, 12, 6, rng) for _ in range(50_000))
    for k in range(7):
        want = math.comb(7, k) * math.comb(12, 6 - k) / math.comb(19, 6)
        assert abs(drawn[k] / 50_000 - want) < 5 * math.sqrt(want / 50_000)
    matrix = sharding.draw_counts([5, 0, 9], [7, 7], rng)
    assert [sum(r) for r in matrix] == [5, 0, 9] and [sum(c) for c in zip(*matrix, strict=True)] == [7, 7]


def test_licences_are_found_and_confirmed(spark, odd_docs):
    rng = random.Random(10)
    words = [f"{a}{b}{c}" for a in "kal" for b in "aeiou" for c in ("the", "nor", "son", "vik")]
    line = lambda: " ".join(rng.choices(words, k=12))
    docs = [(i, "\n".join(line() for _ in range(5))) for i in range(100)]
    notices = {
        1: ("mit", "Released under the MIT license"),
        2: ("apache-2.0", "LICENSED under the Apache License, version 2.0!"),
        3: ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    }
    docs = [(i, f"{t}\n{notices[i][1]}\n{line()}" if i in notices else t) for i, t in docs]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    model = licences.train(df)
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in licences.scan(df, model).collect()}
    assert found == {(i, 5): family for i, (family, _) in notices.items()}
    assert licences.scan(odd_docs, model).count() == 0


def test_bins_of_long_texts_stay_gapless(spark):
    df = spark.range(90).select("id", F.repeat(F.lit("é"), 500).alias("text"), F.lit(None).cast("binary").alias("data"))
    cut = sharding.shuffle_into_shards(df, shards=2, bin_bytes=4_000)  # twelve bins in each shard
    assert cut.columns == ["id", "text", "data", "shard", "slot"]
    rows = cut.collect()
    assert sorted(r["id"] for r in rows) == list(range(90))
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(2) for i in range(45)]


def test_whole_documents_are_sharded(spark, scratch_dir, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(40)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    seen = []
    shuffle = sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda df: seen.append(shuffle(df)) or seen[0])
    rows = queries.shard_documents(spark, scratch_dir).collect()
    assert seen[0].columns == ["doc_id", "text", "lang", "shard", "slot"]
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {
        (i, len(f"text {i}") + 1, zlib.crc32(f"text {i}".encode())) for i in range(40)
    }
