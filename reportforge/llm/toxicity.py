"""Toxicity scores from a linear-chain conditional random field over words.

The field tags each word of a sentence as toxic or not, from the word, its beginnings and
its neighbours' tags.  Labels exist for whole documents only, so training first labels words:
a word of a toxic document is toxic when it, or a beginning of it, is found in toxic
documents far more often than chance allows.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .corpus import WORD_BYTES, add_columns

#: As for words, but line and sentence ends become line feeds.
_SENTENCE_BYTES = bytes(10 if b in b"\n.!?" else WORD_BYTES[b] for b in range(256))
#: Beyond these log-odds a word's marginal says no more about its document.
_SURE = 4.0


def features(word: bytes) -> list[bytes]:
    """The word and its beginnings of four to six bytes."""
    return [word, *(word[:n] + b"*" for n in (4, 5, 6) if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of a two-state chain; all are log-odds against the state "not toxic"."""

    weights: dict[bytes, float]
    bias: float
    enter: float  # from a word that is not toxic to one that is
    leave: float  # the reverse
    stay: float  # between two toxic words
    slope: float  # of the document score over the log-odds of its most toxic word
    offset: float


class Odds(dict):
    """Odds of "toxic" of each word by itself, kept for the words seen so far."""

    def __init__(self, model: ToxicityModel):
        self.known = model.weights
        self.bias = model.bias
        self.unknown = self[b""] = math.exp(model.bias)

    def __missing__(self, word: bytes) -> float:
        if len(self) > 1_000_000:
            self.clear()
        # Whoever has a known longer feature also has the shortest one known.
        shortest = word[:4] + b"*" if len(word) >= 4 else word
        found = [self.known[f] for f in features(word) if f in self.known] if shortest in self.known else []
        value = self[word] = math.exp(max(-30.0, min(30.0, self.bias + sum(found)))) if found else self.unknown
        return value


def sentences(text: bytes) -> list[list[bytes]]:
    return [s.split() for s in text.translate(_SENTENCE_BYTES).split(b"\n") if s and not s.isspace()]


def forward_backward(unary: np.ndarray, lengths: np.ndarray, steps: tuple[float, float, float]):
    """Forward and backward odds of "toxic" for every word of every sentence.

    ``unary`` has the words' own odds, sentence after sentence.  All sentences advance
    together, one word a step; a product of both results gives a word's marginal odds.
    """
    enter, leave, stay = np.exp(steps)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    forward, backward = unary.copy(), np.ones_like(unary)
    for t in range(1, len(running)):
        at = starts[: running[t]] + t
        before = forward[at - 1]
        forward[at] = unary[at] * (enter + stay * before) / (1 + leave * before)
    for t in range(len(running) - 1, 0, -1):
        at = starts[: running[t]] + t
        after = unary[at] * backward[at]
        backward[at - 1] = (leave + stay * after) / (1 + enter * after)
    return np.clip(forward, 1e-15, 1e15), backward


def _likelihood_ratio(toxic: int, n_toxic: int, clean: int, n_clean: int) -> float:
    """How far both shares differ, against chance; 0 unless toxic documents have far more."""
    if toxic < 3 or toxic * n_clean <= 10 * clean * n_toxic:
        return 0.0
    share, ratio = (toxic + clean) / (n_toxic + n_clean), 0.0
    for k, n in ((toxic, n_toxic), (clean, n_clean)):
        ratio += k * math.log(k / n / share) if k else 0.0
        ratio += (n - k) * math.log((n - k) / n / (1 - share)) if n > k else 0.0
    return 2 * ratio


def _toxic_features(documents: list[tuple[int, set[bytes]]]) -> set[bytes]:
    """Features that toxic documents have far more often than the others."""
    n_toxic = sum(label for label, _ in documents)
    toxic = Counter(f for label, found in documents if label for f in found)
    clean = Counter(f for label, found in documents if not label for f in found)
    # So high that among this many features chance alone yields hardly any.
    least = 2 * math.log(1 + len(toxic)) + 8
    return {f for f, n in toxic.items() if _likelihood_ratio(n, n_toxic, clean[f], len(documents) - n_toxic) >= least}


def _without_copies(documents: list[tuple[int, bytes]]) -> list[tuple[int, list[list[bytes]]]]:
    """Labels and sentences of the documents that are at least half new.

    The words of a toxic text that was copied often would otherwise pass for toxic.
    """
    seen: set[int] = set()
    fresh = []
    for label, text in documents:
        parts = sentences(text)
        own = {hash(tuple(s)) for s in parts}
        if 2 * len(own - seen) >= len(own):
            fresh.append((label, parts))
        seen |= own
    return fresh


def fit(documents: list[tuple[int, bytes]], iterations: int = 100, max_sentences: int = 10_000) -> ToxicityModel:
    """Train on (label, text) pairs held in memory.

    Sentences without a toxic word are thinned to about ``max_sentences``.  Without
    toxic examples every document gets the lowest score.
    """
    split = _without_copies(documents)
    toxic = _toxic_features([(label, {f for s in parts for w in set(s) for f in features(w)}) for label, parts in split])
    tagged, plain = [], []
    for label, parts in split:
        for sentence in parts:
            for words in (sentence[i : i + 100] for i in range(0, len(sentence), 100)):
                tags = [int(label == 1 and not toxic.isdisjoint(features(w))) for w in words]
                (tagged if any(tags) else plain).append((words, tags))
    if not tagged:
        return ToxicityModel({}, -10.0, 0.0, 0.0, 0.0, 1.0, -10.0)
    rows = tagged + plain[:: max(1, len(plain) // max_sentences)]
    words = [w for s, _ in rows for w in s]
    gold = np.array([t for _, tags in rows for t in tags], float)
    lengths = np.array([len(s) for s, _ in rows])
    common = Counter(f for w, tag in zip(words, gold, strict=True) if tag for f in features(w))
    index = {f: i + 1 for i, f in enumerate(sorted(f for f, n in common.items() if n >= 2))}
    # Feature 0 stands for none and keeps weight 0; each word has four places.
    columns = np.array([([index.get(f, 0) for f in features(w)] + [0, 0, 0])[:4] for w in words])
    first = np.zeros(len(words), bool)
    first[np.cumsum(lengths) - lengths] = True
    second = np.flatnonzero(~first)  # words with one before them

    theta = np.zeros(len(index) + 5)  # features, then bias, enter, leave, stay
    speed = np.full_like(theta, 1e-8)
    theta[-4] = -2.0
    pairs = (gold[second - 1], gold[second])
    wanted = [pairs[1] @ (1 - pairs[0]), pairs[0] @ (1 - pairs[1]), pairs[0] @ pairs[1]]
    for _ in range(iterations):
        unary = np.exp(np.clip(theta[columns].sum(1) + theta[-4], -30, 30))
        forward, backward = forward_backward(unary, lengths, tuple(theta[-3:]))
        odds = forward * backward
        enter, leave, stay = np.exp(theta[-3:])
        before, after = forward[second - 1], unary[second] * backward[second]
        whole = 1 + enter * after + before * (leave + stay * after)
        expected = [(enter * after / whole).sum(), (before * leave / whole).sum()]
        expected.append((before * stay * after / whole).sum())
        error = gold - odds / (1 + odds)
        slope = np.bincount(columns.ravel(), np.repeat(error, 4), len(theta))
        slope[-4:] = [error.sum(), *np.subtract(wanted, expected)]
        slope -= 0.05 * theta
        slope[0] = 0
        speed += slope**2
        theta += 0.5 * slope / np.sqrt(speed)
    model = ToxicityModel({f: float(theta[i]) for f, i in index.items()}, *map(float, theta[-4:]), 1.0, 0.0)

    # The document score is a logistic regression on the log-odds of the most toxic word.
    labels = np.array([label for label, _ in documents], float)
    top = log_odds(top_marginals(model, [text for _, text in documents])[0])
    slope, offset = 1.0, 0.0
    for _ in range(2000):
        error = labels - 1 / (1 + np.exp(-np.clip(slope * top + offset, -30, 30)))
        slope = max(0.05, slope + 0.1 * (error @ top / len(top)))
        offset += 0.1 * error.mean()
    model.slope, model.offset = float(slope), float(offset)
    return model


def log_odds(p: np.ndarray) -> np.ndarray:
    low = 1 / (1 + math.exp(_SURE))
    p = np.clip(p, low, 1 - low)
    return np.log(p / (1 - p))


def top_marginals(model: ToxicityModel, texts: list[bytes], odds: Odds | None = None):
    """The largest marginal of each text, and all its words' marginals where there are any.

    Only sentences with a word that has a known feature are tagged; elsewhere nothing
    speaks for "toxic" and the marginal counts as 0.
    """
    odds = Odds(model) if odds is None else odds
    look_up, unknown = odds.__getitem__, odds.unknown
    unary, lengths, places = [], [], []
    for i, text in enumerate(texts):
        if set(map(look_up, text.translate(WORD_BYTES).split())) <= {unknown}:
            continue
        at = 0
        for words in sentences(text):
            own = list(map(look_up, words))
            if any(o != unknown for o in own):
                unary.extend(own)
                lengths.append(len(own))
                places.append((i, at))
            at += len(own)
    steps = (model.enter, model.leave, model.stay)
    forward, backward = forward_backward(np.array(unary, float), np.array(lengths, int), steps)
    marginals = forward * backward / (1 + forward * backward)
    top, tagged, begin = np.zeros(len(texts)), {}, 0
    for (i, at), n in zip(places, lengths, strict=True):
        own, begin = marginals[begin : begin + n], begin + n
        top[i] = max(top[i], own.max())
        tagged.setdefault(i, []).append((at, own))
    return top, tagged


def toxic_spans(text: bytes, tagged: list[tuple[int, np.ndarray]]) -> list[dict[str, int]]:
    """Character ranges of the words whose marginal is a half or more; neighbours are joined."""
    words = [int(i) for at, marginals in tagged for i in at + np.flatnonzero(marginals >= 0.5)]
    if not words:
        return []
    blank = np.frombuffer(b" " + text.translate(WORD_BYTES) + b" ", "u1") == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1]).reshape(-1, 2)
    spans: list[list[int]] = []
    for i in words:
        if spans and i and spans[-1][1] == edges[i - 1][1]:
            spans[-1][1] = edges[i][1]
        else:
            spans.append(list(edges[i]))
    # Characters between the edges, counted once over the whole text.
    starts = (np.frombuffer(text + b" ", "u1") & 0xC0) != 0x80
    bounds = np.array([0, *(edge for span in spans for edge in span)])
    counts = np.add.reduceat(starts, bounds, dtype=np.int64)[:-1] * (np.diff(bounds) > 0)
    ends = np.cumsum(counts).reshape(-1, 2).tolist()
    return [{"start": a, "end": b} for a, b in ends]


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    documents: int = 500,
    max_chars: int = 20_000,
) -> ToxicityModel:
    """Fit on up to ``documents`` toxic and three times as many other labelled documents.

    The labels are sampled by a hash of their ids before any text is read; texts longer than
    ``max_chars`` characters and rows without a text, label or id teach nothing.
    """
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    sample = (
        labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("id"), (F.col(toxic) == 1).cast("int").alias("label"))
        .withColumn("rank", rank)
        .where((F.col("rank") <= 3 * documents) & ((F.col("label") == 0) | (F.col("rank") <= documents)))
        .select("id", "label")
    )
    texts = docs.where(F.length(text) <= max_chars).select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    # The sample has four times ``documents`` rows at most.
    rows = texts.join(F.broadcast(sample), "id").select("label", "text").collect()
    return fit(sorted((r["label"], bytes(r["text"])) for r in rows))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic) and ``spans``, the toxic character ranges.

    Whole texts are tagged.  A null text, an empty one and one without words get the
    lowest score there is and no spans.  Columns of these names are replaced.
    """

    def worker():
        odds = Odds(model)

        def score_batch(values: pa.Array) -> list[pa.Array]:
            texts = [v or b"" for v in values.to_pylist()]
            top, tagged = top_marginals(model, texts, odds)
            result = 1 / (1 + np.exp(-(model.slope * log_odds(top) + model.offset)))
            spans = [toxic_spans(t, tagged.get(i, [])) for i, t in enumerate(texts)]
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            return [pa.array(result, pa.float64()), pa.array(spans, pa.list_(span))]

        return score_batch

    return add_columns(
        docs, F.col(text).cast("binary"), "score double, spans array<struct<start: int, end: int>>", worker, keep
    )
