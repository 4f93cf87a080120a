"""Repair of conversations, on made-up turns."""

import hashlib
import itertools
import random
from functools import cache

import pytest

from reportforge.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def _brute_force(roles, faults):
    """Least cost and first letters over all ways, with up to two inserted turns in a row."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(i, reached, inserted):
        ways = [(0, "")] if i == len(roles) and reached in ("", "a") else []
        wanted = "a" if reached == "u" else "u"

        def then(cost, letter, *node):
            rest = best(*node)
            if rest:
                ways.append((cost + rest[0], letter + rest[1]))

        if inserted < 2:
            then(5, "I", i, wanted, inserted + 1)
        if i < len(roles):
            then(2, "D", i + 1, reached, 0)
            if faults[i] not in "bd":
                extra = 5 * (faults[i] == "t")
                then(1 + extra, "R", i + 1, wanted, 0)
                if (reached, roles[i]) in follows:
                    then(extra, "K", i + 1, roles[i], 0)
        return min(ways, default=None)

    return best(0, "", 0)


def test_cheapest_edits_match_brute_force():
    rng = random.Random(1)
    for n in [*range(5), *(rng.randrange(5, 30) for _ in range(300))]:
        roles, faults = "".join(rng.choices("sua-", (1, 4, 4, 1), k=n)), "".join(rng.choices("sbdt", (6, 1, 1, 2), k=n))
        assert conversations.cheapest_edits(roles, faults) == _brute_force(roles, faults)
    for roles in map("".join, itertools.product("sua", repeat=4)):
        assert conversations.cheapest_edits(roles, "s" * 4) == _brute_force(roles, "s" * 4)


def test_a_long_conversation_is_repaired_as_a_short_one():
    assert conversations.cheapest_edits("ua" * 20_000 + "u", "s" * 40_001) == (2, "K" * 40_000 + "D")


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "How are you?", 1),
        (1, 1, "assistant", "Fine.", 1),
        (2, 5, "assistant", "Second half of an answ", 1),
        (2, None, "system", "Be brief.", 1),
        (2, 2, "user", "Why?", 1),
        (2, 2, "user", "Why?", 1),
        (2, 3, "user", " \n", 1),
        (3, None, None, None, None),
        (None, 1, "user", "Who?", None),
        (None, 2, "tool", "Nobody!  ", None),
        (4, 1, "user", "So", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_plans_count_each_turn_by_its_first_fault(turns):
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.plan_repairs(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 1, 1, 1, 2, 8, "RRDDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
        4: (0, 0, 0, 1, 0, 2, "D"),
    }


def test_repaired_turns_and_their_digest(spark, turns):
    plans = conversations.plan_repairs(turns)
    rows = conversations.apply_repairs(turns, plans).collect()
    repaired = {c: [tuple(r)[1:] for r in rows if r["conv_id"] == c] for c in (1, 2, 3, None)}
    assert repaired == {
        1: [(0, 0, "user", "How are you?"), (1, 1, "assistant", "Fine.")],
        2: [(0, None, "user", "Be brief."), (1, 2, "assistant", "Why?")],
        3: [],
        None: [(0, 1, "user", "Who?"), (1, 2, "assistant", "Nobody!  ")],
    }
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (9,), (None,)], "conv_id long")
    report = {r["conv_id"]: r for r in conversations.report_repairs(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1]["repaired_sha256"] == digest("user:How are you?\nassistant:Fine.")
    assert report[9]["repaired_sha256"] == report[3]["repaired_sha256"] == digest("")
    assert tuple(report[9])[1:-1] == (0, 0, 0, 0, 0, 0, "")
    assert report[None]["audit"] == "KR" and len(report) == 6


def test_inserted_turns_are_empty(spark):
    # The greeting and its answer cost more to lose than a question put before them.
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello.", 0)], SCHEMA)
    plans = spark.createDataFrame([(1, "IK")], "conv_id long, audit string")
    assert [tuple(r)[1:] for r in conversations.apply_repairs(turns, plans).collect()] == [
        (0, None, "user", ""),
        (1, 0, "assistant", "Hello."),
    ]


def test_no_turns_at_all(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.plan_repairs(none).count() == 0
    assert conversations.report_repairs(none, none).count() == 0
