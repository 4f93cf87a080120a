"""Corpus operators that work document by document, on made-up text."""

import itertools
import random

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reportforge.llm import decontamination, language, packing, pieces, toxicity
from reportforge.llm.corpus import add_columns


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def _brute_force_hits(doc, items, window=13):
    words, hit = doc.split(), set()
    for item in items:
        own = item.split()
        size = min(window, len(own))
        for i, j in itertools.product(range(len(words)), range(len(own) - size + 1 if size else 0)):
            if words[i : i + size] == own[j : j + size]:
                hit.update(range(i, i + size))
    return len(hit)


def test_passages_match_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [text(n) for n in (1, 3, 13, 14, 20, 9)] + ["", None]
    docs = [text(n) for n in (0, 1, 5, 40, 300)] + [f"{text(9)} {items[4]} {text(9)}"]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = dict(_rows(decontamination.find_passages(df, tests), "doc_id", "n_hit"))
    assert got == {i: _brute_force_hits(d, [x for x in items if x]) for i, d in enumerate(docs)}
    # Without items of one word there is more to skip.
    longer = tests.where("length(text) > 20")
    got = dict(_rows(decontamination.find_passages(df, longer), "doc_id", "n_hit"))
    assert got == {i: _brute_force_hits(d, [x for x in items if x and len(x) > 20]) for i, d in enumerate(docs)}


def test_odd_documents_share_nothing(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_passages(odd_docs, none)
    assert found.count() == odd_docs.count()
    assert {r["n_hit"] for r in found.collect()} == {0}


def test_encoding_equals_the_library(spark, odd_docs, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    # Small chunks send most texts through the parallel scan.
    for giant, chunk in ((10**9, 1), (20, 17), (20, 5000)):
        docs = odd_docs if chunk > 100 or giant > 100 else odd_docs.where("doc_id != 5 or doc_id is null")
        encoded = pieces.encode(docs, model_file, giant_chars=giant, chunk_chars=chunk)
        rows = encoded.collect()
        assert len(rows) == docs.count()
        assert all(list(r["ids"]) == library.encode(r["text"] or "") for r in rows)
        assert all(r["decoded"] == (r["text"] or "") for r in pieces.decode(encoded, model_file).collect())


def test_batches_are_worked_on_in_parts(spark, model_file):
    sizes = lambda: lambda ids: [pa.array([len(ids)] * len(ids), pa.int64())]
    rows = add_columns(spark.range(0, 5, 1, 1), "id", "n long", sizes, rows=2).collect()
    assert [tuple(r) for r in rows] == [(0, 2), (1, 2), (2, 2), (3, 2), (4, 1)]

    # Made-up words: more of them, and more texts, than are worked on at once.
    texts = [f"word{i} and {i * 7919} more\nof{i}" for i in range(2500)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    library = SentencePieceProcessor(model_file=model_file)
    decoded = pieces.decode(pieces.encode(docs, model_file), model_file).collect()
    assert [r["ids"] for r in decoded] == [library.encode(t or "") for t in texts]
    assert [r["decoded"] for r in decoded] == [t or "" for t in texts]


def test_packing_loses_no_token(spark):
    rng = random.Random(1)
    docs = [(i, [rng.randrange(1, 9) for _ in range(n)]) for i, n in enumerate([0, 1, 5, 8, 9, 40, 3, 3, 7])]
    df = spark.createDataFrame([*docs, (99, None)], "doc_id long, ids array<int>")
    back = {}
    for row in packing.pack(df, length=8).collect():
        ids, ends = np.frombuffer(row["ids"], "<i4"), row["cu_seqlens"]
        assert len(ids) == 8 and not ids[ends[-1] :].any()
        for doc, at, a, b in zip(row["doc_ids"], row["position_resets"], ends, ends[1:], strict=False):
            back.setdefault(doc, {})[at] = ids[a:b].tolist()
    joined = {doc: [t for _, part in sorted(parts.items()) for t in part] for doc, parts in back.items()}
    assert joined == {i: ids for i, ids in docs if ids}


def test_best_fit_takes_the_fullest_row():
    rng = random.Random(2)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    rows = packing.best_fit(lengths, 50)
    assert sorted(i for row in rows for i in row) == list(range(300))
    free: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [f for f in free if f >= n]
        free.append((min(fitting) if fitting else 50) - n)
        if fitting:
            free.remove(min(fitting))
    assert sorted(free) == sorted(50 - sum(lengths[i] for i in row) for row in rows)


def _sentences(rng, words, n):
    return [" ".join(rng.choices(words, k=30)) for _ in range(n)]


def test_language_of_held_out_text(spark, odd_docs):
    rng = random.Random(4)
    words = {
        "en": "the of and with from that which house water street light under".split(),
        "de": "der die und nicht haus wasser strasse licht unter zwischen immer".split(),
    }
    rows = [(lang, text) for lang, own in words.items() for text in _sentences(rng, own, 40)]
    known = language.train_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    fresh = [(lang, text) for lang, own in words.items() for text in _sentences(rng, own, 20)]
    found = language.identify(spark.createDataFrame(fresh, "lang string, text string"), known).collect()
    assert all(r["lang"] == r["lang_pred"] and r["accepted"] and 0.5 <= r["score"] <= 1 for r in found)
    odd = {r["text"]: r for r in language.identify(odd_docs, known).collect()}
    assert all(odd[t]["lang_pred"] == "und" and not odd[t]["accepted"] for t in (None, "", "   \n\t "))
    assert {r["lang_pred"] for r in language.identify(odd_docs, {}).collect()} == {"und"}


def test_toxicity_of_held_out_text(spark, odd_docs):
    # Made-up insults among made-up words.
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in "kalimoru" for b in ("ta", "ne", "so", "vi", "da")]
    def document(toxic):
        words = rng.choices(plain, k=60)
        if toxic:
            words[rng.randrange(60)] = rng.choice(("grobnar", "grobnix", "Schlumpfel"))
        return int(toxic), " ".join(words)
    train = [document(i % 4 == 0) for i in range(400)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(train)], "doc_id long, toxic int, text string")
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    test = [document(i % 2 == 0) for i in range(100)]
    rows = toxicity.score(spark.createDataFrame(test, "toxic int, text string"), model).collect()
    assert all((r["score"] >= 0.5) == r["toxic"] for r in rows)
    for r in rows:
        marked = [r["text"][s["start"] : s["end"]].lower()[:4] for s in r["spans"]]
        assert marked == (["grob"] if "grob" in r["text"] else ["schl"] if r["toxic"] else [])
    odd = toxicity.score(odd_docs, model).collect()
    assert all(0 <= r["score"] < 0.5 and r["spans"] == [] for r in odd)
    assert toxicity.score(odd_docs, toxicity.fit([])).count() == len(odd)


def test_marginals_match_enumeration():
    unary, steps = np.array([0.3, 2.0, 0.7, 1.5]), (0.4, -0.2, 0.9)
    forward, backward = toxicity.forward_backward(unary, np.array([3, 1]), steps)
    enter, leave, stay = np.exp(steps)
    move = {(0, 0): 1, (0, 1): enter, (1, 0): leave, (1, 1): stay}
    weight = lambda y: np.prod([u if t else 1 for u, t in zip(unary[:3], y, strict=True)]) * move[y[:2]] * move[y[1:]]
    paths = list(itertools.product((0, 1), repeat=3))
    for i in range(3):
        want = sum(weight(y) for y in paths if y[i]) / sum(map(weight, paths))
        odds = forward[i] * backward[i]
        assert abs(odds / (1 + odds) - want) < 1e-9
    assert abs(forward[3] * backward[3] - 1.5) < 1e-9


def test_copies_and_common_openings_leave_room_in_dictionaries(spark):
    copied = [("en", f"own{chr(97 + i)} words") for i in range(20) for _ in range(30)]
    known = language.train_dictionaries(spark.createDataFrame(copied, "lang string, text string"), documents=20)
    assert set(known["en"].split()) == {b"words", *(f"own{chr(97 + i)}".encode() for i in range(20))}
    opened = [("en", "opening " * 20 + f"body{chr(97 + i)} " * 200) for i in range(20)]
    known = language.train_dictionaries(spark.createDataFrame(opened, "lang string, text string"), excerpt_chars=100)
    assert len({w for w in known["en"].split() if w.startswith(b"body") and len(w) == 5}) > 10


def test_a_large_test_set_is_searched_in_parts(spark, odd_docs):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    tests = spark.createDataFrame([(i, text(n)) for i, n in enumerate((4, 5, 6, 13, 14, 20))], "item_id long, text string")
    df = spark.createDataFrame([(i, text(n)) for i, n in enumerate((0, 5, 40, 300))], "doc_id long, text string")
    columns = ("doc_id", "n_words", "n_hit", "items", "spans")
    whole = _rows(decontamination.find_passages(df, tests), *columns)
    assert _rows(decontamination.find_passages(df, tests, max_test_bytes=60), *columns) == whole
    odd = [decontamination.find_passages(odd_docs, tests, max_test_bytes=n) for n in (10**6, 60)]
    assert odd[0].columns == odd[1].columns and odd[0].count() == odd[1].count()


def test_spans_count_characters():
    text = "é grobnar ü漢 schlumpfel, schlumpfel 🙂 grobnar".encode()
    marks = [(0, np.array([0.1, 0.9, 0.1, 0.8, 0.7, 0.0, 0.9]))]
    spans = toxicity.toxic_spans(text, marks)
    assert [text.decode()[s["start"] : s["end"]] for s in spans] == ["grobnar", "schlumpfel, schlumpfel", "grobnar"]
    assert toxicity.toxic_spans(b"grobnar", [(0, np.array([0.9]))]) == [{"start": 0, "end": 7}]
