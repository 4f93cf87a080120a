"""Find test-set passages in documents by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .corpus import WORD_BYTES, add_columns, other_columns, quoted, stage

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class PatternTable:
    """Patterns of one length, searched with a shift table over blocks of two words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], frozenset[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.far = self.length - self.block + 1
        self.items = patterns
        self.shift: dict[tuple[bytes, ...], int] = {}
        # The last block of each pattern with its first word.
        self.ends: set[tuple[bytes, ...]] = set()
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.far), self.length - end)
            self.ends.add((*pattern[-self.block :], pattern[0]))

    def search(self, words: list[bytes]):
        """Yield (start, pattern) of every occurrence."""
        end, shift, far, size = self.length, self.shift, self.far, self.block
        while end <= len(words):
            block = tuple(words[end - size : end])
            step = shift.get(block, far)
            if step:
                end += step
                continue
            start = end - self.length
            if (*block, words[start]) in self.ends and (pattern := tuple(words[start:end])) in self.items:
                yield start, pattern
            end += 1


def build_tables(items: list[tuple[str, bytes]], window: int) -> list[PatternTable]:
    """Tables of all windows of the items, one for each pattern length."""
    by_length: dict[int, dict[tuple[bytes, ...], frozenset[str]]] = defaultdict(dict)
    known: dict[bytes, bytes] = {}
    for item, text in items:
        # Equal words are kept once, and the windows of an item share its set of ids.
        words = tuple(known.setdefault(w, w) for w in text.translate(WORD_BYTES).split())
        own = frozenset((item,))
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            pattern = words[start : start + size]
            others = by_length[size].get(pattern, own)
            by_length[size][pattern] = others if item in others else others | own
    return [PatternTable(patterns) for _, patterns in sorted(by_length.items())]


def merge_spans(ranges: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges without overlaps, from sorted ones; those that touch become one."""
    spans: list[dict[str, int]] = []
    for start, end in ranges:
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return spans


def find_passages(
    docs: DataFrame,
    tests: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    keep: list[str] | None = None,
    max_test_bytes: int = 12_000_000,
) -> DataFrame:
    """Add to each document what it shares with the test items.

    A word is a run of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.  A
    pattern is ``window`` consecutive words of an item, or all its words if it has fewer.
    New columns: ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids of
    the items found, as text, sorted) and ``spans`` (word ranges that are hit).  Documents
    and items without words match nothing; repeated items count once.

    The search tables are held by every task and take about fifty times the size of the test
    items, so a test set of more than ``max_test_bytes`` is searched in parts, one after the
    other, and what they find is merged.
    """
    items = tests.where(F.col(item_text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
        F.col(item_text).cast("binary").alias("words"),
    )
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    if size <= max_test_bytes:
        return _search(docs, items, text, window, keep)
    # Items are dealt by hash; with twice the parts needed, a part stays below the limit.
    parts = math.ceil(2 * size / max_test_bytes)
    dealt = items.withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(parts)))
    kept = docs.columns if keep is None else keep
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "documents")
    found = [
        stage(_search(rows, dealt.where(F.col("part") == part), text, window, ["__row"]), "passages")
        for part in range(parts)
    ]
    hits = reduce(DataFrame.unionByName, found).groupBy("__row").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("found"),
    )

    def merger():
        def merge(found: pa.Array) -> list[pa.Array]:
            spans = [merge_spans((s["start"], s["end"]) for s in row.as_py()) for row in found]
            return [
                pa.array([sum(s["end"] - s["start"] for s in row) for row in spans], pa.int64()),
                pa.array(spans, _SPANS),
            ]

        return merge

    fields = "n_hit long, spans array<struct<start: int, end: int>>"
    merged = add_columns(hits, "found", fields, merger, ["__row", "n_words", "items"])
    new = ["n_words", "n_hit", "items", "spans"]
    others = other_columns(rows.select(*map(quoted, kept)), *new)
    return (
        rows.select("__row", *map(quoted, others)).join(merged, "__row").select(*map(quoted, others), *new)
    )


def _search(docs: DataFrame, items: DataFrame, text: str, window: int, keep: list[str] | None) -> DataFrame:
    """What each document shares with items that fit into the search tables of a task."""
    patterns = [(r["item"], bytes(r["words"])) for r in items.collect()]

    def worker():
        tables = build_tables(patterns, window)

        def search(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for value in texts:
                words = (value.as_py() or b"").translate(WORD_BYTES).split()
                found, ranges = set(), []
                for table in tables:
                    for start, pattern in table.search(words):
                        found.update(table.items[pattern])
                        ranges.append((start, start + table.length))
                spans = merge_spans(sorted(ranges))
                rows.append((len(words), sum(s["end"] - s["start"] for s in spans), sorted(found), spans))
            n_words, n_hit, found, spans = zip(*rows, strict=True) if rows else ((), (), (), ())
            return [
                pa.array(n_words, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array(found, pa.list_(pa.string())),
                pa.array(spans, _SPANS),
            ]

        return search

    return add_columns(docs, F.col(text).cast("binary"), FOUND, worker, keep)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when a twentieth of its words or more are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
