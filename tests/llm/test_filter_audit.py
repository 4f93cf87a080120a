"""Audit of filter orders against a count over all documents, on made-up texts."""

import itertools
import random
import re
from math import factorial

from reportforge.llm import filter_audit


def _fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in earlier,
    }


def _brute_force(docs, labels):
    """Every step of every order, by running the filters one after the other."""
    seen = []
    for doc_id, text, part in docs:
        earlier = {t or "" for i, t, _ in docs if None not in (i, doc_id) and i < doc_id}
        marks = [m for i, *m in labels if i == doc_id and i is not None]
        seen.append((part or "", _fails(text or "", earlier), any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)))
    rows = {}
    for part in {s[0] for s in seen}:
        own = [s[1:] for s in seen if s[0] == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                out, left = [s for s in left if s[0][name]], [s for s in left if not s[0][name]]
                failing = [s for s in own if s[0][name]]
                alone = [s for s in failing if sum(s[0].values()) == 1]
                rows[part, order, step] = [
                    *(len(left), len(out), len(failing) - len(out), len(alone)),
                    *(sum(s[1] for s in out), sum(s[2] for s in out)),
                ]
    for (part, order, step), row in rows.items():
        name = order[step - 1]
        row.append(sum(r[1] for (p, o, s), r in rows.items() if p == part and o[s - 1] == name))
    return rows


def test_audit_matches_running_the_filters(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(90)]
    texts = [None, "", " \t ", "A B", "漢字 $", " ".join(words), "\n".join(words) + "\n", " ".join(words) + " #", "X" * 40 + " y" * 60]
    texts += [" ".join(rng.choices(words + ["$", "CAPITALS"], k=rng.choice((10, 49, 50, 80)))) for _ in range(25)]
    docs = [(i, rng.choice(texts), rng.choice(("a", "b", None, ""))) for i in range(120)]
    # Rows without an id, and one that is repeated.
    docs += [(None, texts[5], "a"), (None, texts[5], "a"), (200, "once", "b"), (200, "once", "b"), (201, "once", "b")]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 210, 2)] + [(2, 1, 1), (None, 1, 1)]
    df = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, part string, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.find_failures(df, marks)).collect()
    want = _brute_force(docs, labels)
    assert len(got) == len(want)
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.find_failures(docs, labels)).count() == 0


def test_neighbour_swaps_meet_every_order():
    for n in range(1, 6):
        order, met = list(range(n)), {tuple(range(n))}
        for at in filter_audit.neighbour_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            met.add(tuple(order))
        assert len(met) == factorial(n)


def test_equal_branches_exist_once():
    whole = filter_audit.FailureDiagram("ABCDE", dict.fromkeys(range(32), (1, 0, 0)))
    assert len(whole.weights) == 6 and whole.weights[whole.root] == (32, 0, 0)
