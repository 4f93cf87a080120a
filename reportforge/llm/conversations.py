"""Repair of conversations: faulty turns go, roles alternate again, at the least cost.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's
turn.  Each turn may be kept, given another role or deleted, and empty turns may be inserted.
The edits are arcs of a lattice over the turns and the roles reached so far, and the cheapest
repair is a shortest path through it.  Bertsekas' auction algorithm finds it: a path grows from
its start along arcs whose cost the prices of their ends account for, and where there is none it
shrinks by a node, whose price rises.  With final prices every arc that such an account covers is
on a shortest path, so the first edit in the alphabet among them gives the first of the cheapest
repairs.

Turns stream through a task in order, and only a letter for each is held, so a conversation may
be longer than memory.  One conversation stays in one task: its turns depend on all before them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .corpus import stage

_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
_COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
_TRUNCATED_COST = 5
#: Roles reached so far: none, a system turn, a user's turn, an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The role that an edit gives next.
_NEXT = {_START: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
_LEGAL_PAIRS = {"su", "ua", "au"}
_SOUND, _BLANK, _DUPLICATE, _TRUNCATED = "sbdt"


def edits_at(role: str, fault: str, reached: int) -> Iterator[tuple[str, int, int, int]]:
    """Possible edits in alphabetical order: letter, cost, turns taken, and the roles reached then.

    At the end of a conversation there is no role and no fault.
    """
    given = _AFTER[reached, _NEXT[reached][0]]
    if role:
        yield DELETE, _COST[DELETE], 1, reached
    yield INSERT, _COST[INSERT], 0, given
    if role and fault not in (_BLANK, _DUPLICATE):
        extra = _TRUNCATED_COST if fault == _TRUNCATED else 0
        if (reached, role) in _AFTER:
            yield KEEP, _COST[KEEP] + extra, 1, _AFTER[reached, role]
        yield REROLE, _COST[REROLE] + extra, 1, given


def auction(arcs: Callable[[int], list[tuple[int, int]]], origins: Iterable[int], price: list[int], final: bytearray) -> None:
    """Raise the prices until each origin has the length of its shortest path to a final node.

    ``arcs`` gives the cost and end of every arc of a node.  At first no price may exceed the
    cost of an arc plus the price of its end.  All nodes of a path that is found become final, so
    later paths end at them.
    """
    for origin in origins:
        path = [origin]
        while not final[path[-1]]:
            node = path[-1]
            cost, end = min((cost + price[end], end) for cost, end in arcs(node))
            if cost == price[node]:
                path.append(end)
                continue
            price[node] = cost
            if node != origin:
                path.pop()
        for node in path:
            final[node] = 1


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of several, the first in the alphabet."""
    n = len(roles)
    options = lambda node: edits_at(roles[node // 4 : node // 4 + 1], faults[node // 4 : node // 4 + 1], node % 4)
    ahead = lambda node, taken, reached: (node // 4 + taken) * 4 + reached
    arcs = lambda node: [(cost, ahead(node, taken, reached)) for _, cost, taken, reached in options(node)]
    price, final = [0] * (4 * n + 4), bytearray(4 * n + 4)
    ends = (4 * n + _START, 4 * n + _ASSISTANT)
    for end in ends:
        final[end] = 1
    # From the end on, so that a path soon meets final nodes.
    auction(arcs, range(4 * n + 3, -1, -1), price, final)
    node, letters = _START, []
    while node not in ends:
        tight = ((e, ahead(node, t, r)) for e, cost, t, r in options(node) if cost + price[ahead(node, t, r)] == price[node])
        letter, node = next(tight)
        letters.append(letter)
    return price[_START], "".join(letters)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, by turn; equal turns follow role and digest."""
    return turns.sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Conversations of a sorted partition, each as a stream of rows."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    return groupby(rows, itemgetter(0))


def _stream(df: DataFrame, schema: StructType, work: Callable[[Iterator], Iterator[tuple]], size: int = 1000) -> DataFrame:
    """Run ``work`` over the conversations of each sorted partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for rows in batched(work(_rows(batches)), size):
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)


def _digest() -> Column:
    return F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  A turn is ``blank``, or else a
    ``duplicate`` if an earlier one has its role and text, or else ``truncated`` if it does not
    end in a full stop, exclamation or question mark.  ``gaps`` counts the missing turn numbers,
    ``illegal`` the neighbours whose roles may not follow each other.  ``audit`` has a letter for
    each edit: D deletes, I inserts, K keeps and R gives another role.

    Null turns come first, null roles are like unknown ones and null texts are blank.  Rows
    without ``conv_id`` form one conversation.  An empty table gives no rows.
    """
    last = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    ending = F.when(last == "", _BLANK).when(F.right(last, F.lit(1)).isin(".", "!", "?"), _SOUND).otherwise(_TRUNCATED)
    initial = F.left("role", F.lit(1))
    read = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        "role",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        ending.alias("ending"),
        _digest(),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    again = (F.row_number().over(same) > 1) & (F.col("ending") != _BLANK)
    marked = _in_order(read.withColumn("fault", F.when(again, _DUPLICATE).otherwise(F.col("ending"))))

    def plan(conversations: Iterator) -> Iterator[tuple]:
        # Most conversations are short and have the roles and faults of others.
        repair = lru_cache(maxsize=10_000)(cheapest_edits)
        for conv_id, rows in conversations:
            roles, faults, first, latest, distinct = [], [], None, None, 0
            for _, turn, role, fault in rows:
                roles.append(role)
                faults.append(fault)
                if turn is not None and turn != latest:
                    first, latest, distinct = turn if first is None else first, turn, distinct + 1
            gaps = latest - first + 1 - distinct if distinct else 0
            counts = [faults.count(f) for f in (_BLANK, _DUPLICATE, _TRUNCATED)]
            illegal = sum(a + b not in _LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False))
            yield conv_id, gaps, *counts, illegal, *repair("".join(roles), "".join(faults))

    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(fields)])
    return _stream(marked.select("conv_id", "turn", "initial", "fault"), schema, plan)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 0, ``turn``, ``role`` and ``text``.

    Inserted turns have an empty text and no ``turn``.  The turns of a conversation lie in one
    partition, in order.
    """
    ids = turns.schema["conv_id"]
    read = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", _digest())
    # The plan of a conversation comes before its turns.
    merged = plans.select("conv_id", "audit").unionByName(read, allowMissingColumns=True)
    ordered = _in_order(merged.withColumn("is_turn", F.col("audit").isNull()).repartition("conv_id"), "is_turn")

    def apply(conversations: Iterator) -> Iterator[tuple]:
        for conv_id, rows in conversations:
            reached, position = _START, 0
            for letter in next(rows)[1]:
                _, _, turn, role, text = (None,) * 5 if letter == INSERT else next(rows)
                if letter == DELETE:
                    continue
                if letter != KEEP:
                    role = _NEXT[reached]
                reached = _AFTER[reached, role[0]]
                yield conv_id, position, turn, role, "" if letter == INSERT else text
                position += 1

    schema = StructType([ids, *StructType.fromDDL("position long, turn long, role string, text string")])
    return _stream(ordered.select("conv_id", "audit", "turn", "role", "text"), schema, apply, 200)


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as lines of ``role:text``.

    Needs the turns in order, as ``apply_repairs`` leaves them.
    """

    def digest(conversations: Iterator) -> Iterator[tuple]:
        for conv_id, rows in conversations:
            whole, between = hashlib.sha256(), ""
            for _, role, text in rows:
                whole.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, whole.hexdigest()

    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string")])
    return _stream(repaired.select("conv_id", "role", "text"), schema, digest)


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired turns, for each ``conv_id`` of ``conversations``.

    One without turns has no faults, an empty ``audit`` and the digest of nothing.
    """
    plans = stage(plan_repairs(turns), "conversation_repairs")
    digests = digest_turns(apply_repairs(turns, plans))
    known = conversations.select("conv_id").unionByName(plans, allowMissingColumns=True)
    merged = known.unionByName(digests, allowMissingColumns=True)
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    found = [F.coalesce(F.max(c), F.lit(empty.get(c, 0))).alias(c) for c in merged.columns if c != "conv_id"]
    return merged.groupBy("conv_id").agg(*found)
