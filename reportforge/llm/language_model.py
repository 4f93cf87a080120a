"""Stupid-backoff scores of documents under an n-gram model of their own corpus.

Documents are dealt into blocks.  Each block sends its distinct n-grams, with their counts,
to the parts of the count tables that their hashes name; each part adds up the counts and
returns the totals to the blocks that asked, where they are joined to the n-grams in
their places and summed per document.  A longer n-gram is only asked for when the two shorter
ones in it are frequent enough, since it cannot be more frequent than they are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import WORD_BYTES, stage

ASKED = "block int, n int, part int, hashes binary, counts binary"
ANSWERED = "block int, n int, part int, totals binary"
SCORED = "doc_id long, n_words long, log_sum double, n_single long, n_backed_off long"
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Lower bytes kept of an n-gram's hash; the part of the table stands for the upper bits.
_BYTES = 6


def _ngrams(texts: pd.Series, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words per text, and for each n up to ``order`` the hash of the n-gram that ends at each word.

    Where a text has fewer than n words so far, the hash is 0.
    """
    words = [(t or b"").translate(WORD_BYTES).split() for t in texts]
    lengths = np.array([len(w) for w in words], int)
    known = {w: xxhash.xxh3_64_intdigest(w) | 1 for w in {w for ws in words for w in ws}}
    single = np.fromiter((known[w] for ws in words for w in ws), np.uint64, lengths.sum())
    place = np.arange(len(single)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = [single]
    for n in range(2, order + 1):
        longer = np.zeros_like(single)
        mixed = (grams[-1][:-1] * _MIX) ^ single[1:]
        longer[1:] = (mixed ^ (mixed >> np.uint64(31))) * _MIX | np.uint64(1)
        longer[place < n - 1] = 0
        grams.append(longer)
    return lengths, grams


def _pack(counts: np.ndarray) -> bytes:
    """Counts, most of them small, as compressed 32-bit integers."""
    return zstandard.compress(counts.astype("<u4").tobytes(), 1)


def _unpack(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, packed)), "<u4")


def _ask(block: int, n: int, values: np.ndarray, parts: int) -> list[tuple]:
    """One row for each part of the count tables, with the block's own distinct n-grams."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = [i * (2**64 // parts) for i in range(1, parts)]
    cut = [0, *np.searchsorted(distinct, np.array(edges, np.uint64)).tolist(), len(distinct)]
    hashes = distinct.astype("<u8").view("u1").reshape(-1, 8)[:, :_BYTES]
    return [
        (block, n, part, hashes[a:b].tobytes(), _pack(counts[a:b]))
        for part, (a, b) in enumerate(zip(cut, cut[1:], strict=False))
        if a < b
    ]


def _add_up(table: pd.DataFrame) -> pd.DataFrame:
    """Totals over all blocks, for every n-gram of every row."""
    hashes = np.zeros((sum(map(len, table["hashes"])) // _BYTES, 8), "u1")
    hashes[:, :_BYTES] = np.frombuffer(b"".join(table["hashes"]), "u1").reshape(-1, _BYTES)
    _, which = np.unique(hashes.view("<u8").ravel(), return_inverse=True)
    totals = np.bincount(which, _unpack(table["counts"]))[which]
    ends = np.cumsum([0, *(len(h) // _BYTES for h in table["hashes"])])
    answers = [_pack(totals[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
    return pd.DataFrame({"block": table["block"], "n": table["n"], "part": table["part"], "totals": answers})


def _totals(grams: list[np.ndarray], answers: pd.DataFrame, min_count: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Corpus counts of the n-grams at each word as far as they are answered, and which of the
    next length are worth asking for."""
    answers, counts = answers.sort_values(["n", "part"]), []
    for n, values in enumerate(grams, 1):
        asked = values > 0
        if n > 2:
            asked[1:] &= (counts[-1][1:] >= min_count) & (counts[-1][:-1] >= min_count)
        own = answers["totals"][answers["n"] == n]
        if own.empty:
            return counts, asked
        found = np.zeros(len(values))
        found[asked] = _unpack(own)[np.unique(values[asked], return_inverse=True)[1]]
        counts.append(found)
    return counts, np.zeros(0, bool)


def _score_block(
    doc_ids: pd.Series, lengths: np.ndarray, grams: list[np.ndarray], counts: list[np.ndarray], min_count: int, backoff: float
) -> pd.DataFrame:
    """Sums per document, with single words not yet divided by the words of the corpus."""
    logs, single, backed_off = np.zeros((3, len(grams[0])))
    unscored = np.ones(len(logs), bool)
    for n in range(len(counts), 0, -1):
        fits = unscored & (grams[n - 1] > 0)
        seen = fits & (counts[n - 1] >= (min_count if n > 1 else 1))
        logs[seen] += np.log(counts[n - 1][seen])
        if n > 1:
            logs[seen] -= np.log(counts[n - 2][np.flatnonzero(seen) - 1])
        else:
            single[seen] = 1
        logs[fits & ~seen] += math.log(backoff)
        backed_off[fits & ~seen] = 1
        unscored &= ~seen
    document = np.repeat(np.arange(len(lengths)), lengths)
    sums = [np.bincount(document, values, len(lengths)) for values in (logs, single, backed_off)]
    return pd.DataFrame(
        {
            "doc_id": doc_ids.astype("Int64"),
            "n_words": lengths,
            "log_sum": sums[0],
            "n_single": sums[1].astype(int),
            "n_backed_off": sums[2].astype(int),
        }
    )


def score(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    order: int = 3,
    min_count: int = 2,
    backoff: float = 0.4,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``log_prob`` and ``n_backed_off``.

    ``log_prob`` is the sum of the natural logarithms of the words' scores.  A word is
    scored by the longest n-gram, up to ``order`` words, that ends at it and occurs
    ``min_count`` times or more in the corpus: its count over that of its words before the
    last.  Each shorter n-gram costs a factor of ``backoff``; a single word always counts,
    over the words of the corpus.  ``n_backed_off`` tells how many words were not scored by the
    longest n-gram that fits into the document.

    A word is a run of letters and digits, with A-Z as a-z.  Null texts and those without
    words have ``n_words`` 0 and ``log_prob`` 0.  Rows that repeat are documents of their own.
    Tables cover every word of every document.  A block holds about ``block_bytes`` of text,
    and there are as many parts of the tables as blocks, whatever the size of the corpus.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / block_bytes))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    blocks = dealt.groupBy("block")

    def ask_shortest(block: pd.DataFrame) -> pd.DataFrame:
        _, grams = _ngrams(block["text"], min(order, 2))
        number = int(block["block"].iloc[0])
        rows = [row for n, values in enumerate(grams, 1) for row in _ask(number, n, values[values > 0], parts)]
        return pd.DataFrame(rows, columns=["block", "n", "part", "hashes", "counts"])

    def ask_next(n: int):
        def ask(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            _, grams = _ngrams(block["text"], n)
            asked = _totals(grams, answers, min_count)[1]
            rows = _ask(int(block["block"].iloc[0]), n, grams[-1][asked], parts)
            return pd.DataFrame(rows, columns=["block", "n", "part", "hashes", "counts"])

        return ask

    def add_scores(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        lengths, grams = _ngrams(block["text"], order)
        counts, _ = _totals(grams, answers, min_count)
        return _score_block(block["doc_id"], lengths, grams, counts, min_count, backoff)

    answers = blocks.applyInPandas(ask_shortest, ASKED).groupBy("n", "part").applyInPandas(_add_up, ANSWERED)
    for n in range(3, order + 1):
        asked = blocks.cogroup(answers.groupBy("block")).applyInPandas(ask_next(n), ASKED)
        answers = answers.unionByName(asked.groupBy("n", "part").applyInPandas(_add_up, ANSWERED))
    scored = stage(blocks.cogroup(answers.groupBy("block")).applyInPandas(add_scores, SCORED), "lm_scores")
    n_words = scored.agg(F.sum("n_words")).first()[0] or 1
    log_prob = F.col("log_sum") - F.col("n_single") * math.log(max(1, n_words))
    return scored.select("doc_id", "n_words", log_prob.alias("log_prob"), "n_backed_off")
