"""What each quality filter removes in every order the filters could run in.

Each document's failures form a mask, one bit a filter, and per part of the corpus only the
counts of the masks are kept.  They become a decision diagram: each level asks whether one
filter fails, equal branches are shared, and every node knows the totals below it.  Swapping
two neighbouring levels gives the diagram of another order, and a walk through such swaps
meets every order once.  In each of them the path on which all filters pass yields the steps:
what branches off it is removed there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import add_columns, stage

_SPACE = r"[\x20\x09-\x0D]+"
#: Documents, those of good quality, and toxic ones.
Weight = tuple[int, int, int]
_STEP = (
    "filter_order: string, step: int, kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, "
    "good_lost: bigint, toxic_lost: bigint, shapley: bigint"
)
_STEPS = pa.list_(
    pa.struct(
        [("filter_order", pa.string()), ("step", pa.int32())]
        + [(field.split(":")[0], pa.int64()) for field in _STEP.split(", ")[2:]]
    )
)


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions to swap with the next one, one after the other, to meet every order of ``n`` things."""
    if n > 1:
        yield from range(n - 2, -1, -1)
        for k, at in enumerate(neighbour_swaps(n - 1)):
            yield at + 1 - k % 2
            yield from range(n - 2, -1, -1) if k % 2 else range(n - 1)


class FailureDiagram:
    """A decision diagram over failure masks whose nodes hold the totals below them.

    The first filter has the mask's lowest bit and is asked first.  A node is known by its two branches, so
    equal parts of the diagram exist once.
    """

    def __init__(self, filters: str, counts: Mapping[int, Weight]):
        self.order = filters
        self.branches: list[tuple[int, int]] = []
        self.weights: list[Weight] = []
        self.known: dict[tuple, int] = {}
        level = [self._add(counts.get(mask, (0, 0, 0))) for mask in range(1 << len(filters))]
        while len(level) > 1:
            half = len(level) // 2
            level = [self._join(*pair) for pair in zip(level[:half], level[half:], strict=True)]
        self.root = level[0]

    def _add(self, weight: Weight, branches: tuple[int, int] = (-1, -1)) -> int:
        key = branches if branches[0] >= 0 else weight
        if key not in self.known:
            self.known[key] = len(self.weights)
            self.weights.append(weight)
            self.branches.append(branches)
        return self.known[key]

    def _join(self, passed: int, failed: int) -> int:
        total = tuple(a + b for a, b in zip(self.weights[passed], self.weights[failed], strict=True))
        return self._add(total, (passed, failed))

    def swap(self, level: int) -> None:
        """Ask the filters of ``level`` and the next level in the other order."""
        done: dict[int, int] = {}

        def rebuilt(node: int, depth: int) -> int:
            if node not in done:
                passed, failed = self.branches[node]
                if depth < level:
                    done[node] = self._join(rebuilt(passed, depth + 1), rebuilt(failed, depth + 1))
                else:
                    upper, lower = self.branches[passed], self.branches[failed]
                    done[node] = self._join(self._join(upper[0], lower[0]), self._join(upper[1], lower[1]))
            return done[node]

        self.root = rebuilt(self.root, 0)
        own = self.order
        self.order = own[:level] + own[level + 1] + own[level] + own[level + 2 :]

    def steps(self) -> Iterator[tuple[str, Weight, Weight]]:
        """Each filter in order, with what it leaves and what it removes."""
        node = self.root
        for name in self.order:
            node, failed = self.branches[node]
            yield name, self.weights[node], self.weights[failed]


def audit_orders(filters: str, counts: Mapping[int, Weight]) -> list[dict]:
    """One row for each order of the filters and each step in it."""
    diagram = FailureDiagram(filters, counts)
    orders = {diagram.order: list(diagram.steps())}
    for level in neighbour_swaps(len(filters)):
        diagram.swap(level)
        orders[diagram.order] = list(diagram.steps())
    removed_by: dict[str, list[int]] = {name: [] for name in filters}
    first, last = {}, {}
    for steps in orders.values():
        for name, _, removed in steps:
            removed_by[name].append(removed[0])
        # A filter that runs first meets all its failures; one that runs last only those it has alone.
        first[steps[0][0]], last[steps[-1][0]] = steps[0][2][0], steps[-1][2][0]
    return [
        {
            "filter_order": order,
            "step": i,
            "kept": kept[0],
            "removed": removed[0],
            "redundant": first[name] - removed[0],
            "unique_fails": last[name],
            "good_lost": removed[1],
            "toxic_lost": removed[2],
            "shapley": sum(removed_by[name]),
        }
        for order, steps in sorted(orders.items())
        for i, (name, kept, removed) in enumerate(steps, 1)
    ]


def find_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Which of the five filters each document fails: ``part``, ``failures``, ``good``, ``toxic``.

    ``failures`` has a bit for each filter, A the lowest: A, fewer than 50 words; B, fewer than 65 %
    of them distinct; C, more than 5 % capitals A-Z; D, a sign of ``#$%&*|``; E, the text of a
    document with a smaller ``doc_id``.  Null texts and parts count as empty.  A document without
    ``doc_id`` neither is nor has a copy, and rows that share one are no copies of each other.
    A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    split = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"), words.alias("words")
    )
    n = F.size("words")
    fails = (
        n < 50,
        100 * F.size(F.array_distinct("words")) < 65 * n,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    )
    bits = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    rows = stage(split.select("doc_id", "part", bits.alias("bits"), digest.alias("digest")), "filter_failures")

    # Joined by text and doc_id, so a text with many copies is spread over all tasks.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(0).alias("copy"))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copy = F.coalesce("copy", F.col("doc_id").isNotNull().cast("int"))
    return (
        rows.join(first, ["doc_id", "digest"], "left")
        .join(marks, "doc_id", "left")
        .select(
            "part",
            (F.col("bits") + 16 * copy).alias("failures"),
            F.coalesce("good", F.lit(0)).alias("good"),
            F.coalesce("toxic", F.lit(0)).alias("toxic"),
        )
    )


def audit(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """The steps of every filter order, for each part of the corpus.

    Takes ``part``, ``failures``, ``good`` and ``toxic`` per document.  Returns for each ``part``,
    ``filter_order`` and ``step``: the documents ``kept`` after it and ``removed`` by it, the
    ``redundant`` failures that an earlier filter has removed, the ``unique_fails`` that no other
    filter catches, the good and toxic documents among the removed, and ``shapley``, what the
    filter removes summed over all orders.  Parts without documents, and so empty tables, give no
    rows.
    """
    counts = failures.groupBy("part", "failures").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    # A part has no more masks than the filters have combinations.
    masks = counts.groupBy("part").agg(F.collect_list(F.struct("failures", "n", "good", "toxic")).alias("masks"))

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        def audit_batch(parts: pa.Array) -> list[pa.Array]:
            counted = ({m["failures"]: (m["n"], m["good"], m["toxic"]) for m in part} for part in parts.to_pylist())
            return [pa.array([audit_orders(filters, part) for part in counted], _STEPS)]

        return audit_batch

    return add_columns(masks, "masks", f"steps array<struct<{_STEP}>>", worker, ["part"]).select("part", F.inline("steps"))
