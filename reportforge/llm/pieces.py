"""SentencePiece encoding and decoding, with a parallel scan for giant documents.

Ordinary documents are encoded whole.  A giant document is cut into chunks that
different tasks encode.  A piece may lie across a cut, so each chunk first yields a
transfer matrix: which pieces that end or reach over its right edge can follow which
pieces at its left edge.  The matrices are max-plus matrices of path weights; in a BPE
model a path is either the model's own segmentation (0) or impossible (minus infinity),
and only the finite entries are kept.  Their products give the piece at every cut, after
which each chunk is traced back on its own.

This is exact for BPE because a sequence of pieces is the model's encoding of its text
exactly when every two neighbours are the encoding of theirs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .corpus import add_columns, other_columns, quoted, stage

SPACE = "▁"
#: A piece at a cut: characters before the cut and after it.
Edge = tuple[int, int]
Matrix = frozenset[tuple[Edge, Edge]]
_START: Edge = (0, 0)
_IDS = pa.list_(pa.int32())
_WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")


def default_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A BPE model's vocabulary and its encodings of short texts."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        sp = self.model
        self.bytes = {sp.id_to_piece(i): i for i in range(sp.get_piece_size()) if sp.is_byte(i)}
        usual = (
            i
            for i in range(sp.get_piece_size())
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
        )
        self.ids = {sp.id_to_piece(i): i for i in usual}
        self.longest = max(map(len, self.ids))
        self.heads = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        self.pairs: dict[tuple[str, str], bool] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text.

        No piece goes on past the end of a word into a space, nor over a line feed, so the
        distinct words are encoded once each and put together.
        """
        if not self.breaks_at_spaces():
            return self._encode_whole(texts)
        lined = pc.replace_substring(pc.replace_substring(texts, SPACE, " "), "\n", " \n")
        # A further space may join its neighbours.
        spaced = pc.match_substring_regex(lined, "^ |  | $|^$")
        words = pc.split_pattern(lined.filter(pc.invert(spaced)), " ")
        distinct = words.flatten().dictionary_encode()
        ids = self._spell(distinct.dictionary).take(distinct.indices)
        joined = pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
        apart = spaced.to_numpy(zero_copy_only=False)
        places = np.argsort(np.argsort(apart, kind="stable"))
        whole = self._encode_whole(texts.filter(spaced))
        return pa.concat_arrays([joined, whole]).take(pa.array(places))

    def _spell(self, words: pa.Array, at_once: int = 4000) -> pa.ListArray:
        """Ids of distinct words; only ``at_once`` of them are held as Python objects."""
        parts = []
        for start in range(0, max(1, len(words)), at_once):
            entries = words.slice(start, at_once).to_pylist()
            spelled = zip(entries, self.model.encode(entries, num_threads=1), strict=True)
            # What follows a line feed has no space before it, though the model puts one there.
            parts.append(pa.array([ids[1:] if word[:1] == "\n" else ids for word, ids in spelled], _IDS))
        return pa.concat_arrays(parts)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self.model.encode(texts.to_pylist(), num_threads=1), _IDS)

    def breaks_at_spaces(self) -> bool:
        if not hasattr(self, "_breaks"):
            plain = self.model.normalize("a b") == f"{SPACE}a{SPACE}b"
            self._breaks = plain and not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        return self._breaks

    def follows(self, left: str, right: str) -> bool:
        """Whether the encoding of ``left + right`` is these two pieces."""
        known = self.pairs.get((left, right))
        if known is None:
            parts = list(left + right)
            while True:
                merges = [(self.ids.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
                merges = [(-self.model.get_score(k), i) for k, i in merges if k is not None]
                if not merges:
                    break
                i = min(merges)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            known = self.pairs[left, right] = parts == [p for p in (left, right) if p]
        return known

    def starting(self, text: str, at: int) -> list[int]:
        """Ends of the pieces that start at a position; an unknown character is one piece."""
        ends, end = [], at + 1
        while end <= len(text) and text[at:end] in self.heads:
            if text[at:end] in self.ids:
                ends.append(end)
            end += 1
        return ends if ends and ends[0] == at + 1 else [at + 1, *ends]

    def to_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        if self.bytes:
            return [self.bytes[f"<0x{b:02X}>"] for b in piece.encode()]
        return [self.model.unk_id()]

    def edges(self, text: str, cut: int) -> list[Edge]:
        """Every piece that starts before the cut and ends at or after it."""
        if cut == 0:
            return [_START]
        starts = range(max(0, cut - self.longest), cut)
        return [(cut - a, b - cut) for a in starts for b in self.starting(text, a) if b >= cut]

    def walk(self, text: str, begin: int, end: int, edges: list[Edge]) -> dict[int, dict[int, dict[int, int]]]:
        """Paths over ``text[begin:end]`` from each edge at ``begin``.

        Maps the end of a piece to its start, and that to the start of the piece before
        it on the path of each edge (by the edge's number).
        """
        last: dict[int, dict[int, dict[int, int]]] = {}
        for i, (back, ahead) in enumerate(edges):
            last.setdefault(begin + ahead, {}).setdefault(begin - back, {})[i] = -1
        for at in range(begin, end):
            if at not in last:
                continue
            for stop in self.starting(text, at):
                for start, paths in last[at].items():
                    if self.follows(text[start:at], text[at:stop]):
                        last.setdefault(stop, {}).setdefault(at, {}).update(dict.fromkeys(paths, start))
        return last

    def whole_words(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """The part of ``text[begin:end]`` from its first start of a word to its last.

        No piece reaches over the start of a word, so all paths meet there.
        """
        starts = [m.start() for m in _WORD_START.finditer(text, begin + 1, end)] if self.breaks_at_spaces() else []
        return (starts[0], starts[-1]) if starts else None

    def transfer(self, text: str, begin: int, end: int) -> Matrix:
        """Finite entries of the matrix from edges at ``begin`` to edges at ``end``.

        Whole words between them pass every path on, so only the words at the edges are walked.
        """
        words = self.whole_words(text, begin, end)
        if words:
            before, after = self._transfer(text, begin, words[0], self.edges(text, begin)), self._transfer(text, words[1], end, [_START])
            return frozenset((left, right) for left in {left for left, _ in before} for _, right in after)
        return self._transfer(text, begin, end, self.edges(text, begin))

    def _transfer(self, text: str, begin: int, end: int, edges: list[Edge]) -> Matrix:
        last = self.walk(text, begin, end, edges)
        return frozenset(
            (edges[i], (end - start, stop - end))
            for stop, starts in last.items()
            if stop >= end
            for start, paths in starts.items()
            if start < end
            for i in paths
        )

    def trace(self, text: str, begin: int, end: int, first: Edge, final: Edge) -> list[int]:
        """Ids of the pieces that start in ``text[begin:end]``, between two known edges."""
        words = self.whole_words(text, begin, end)
        if words:
            inner = text[words[0] + 1 : words[1]].replace(SPACE, " ")
            ids = self.encode(pa.array([inner]))[0].as_py() if words[0] < words[1] else []
            return [*self._trace(text, begin, words[0], first), *ids, *self._trace(text, words[1], end, _START, final)]
        return self._trace(text, begin, end, first, final)

    def _trace(self, text: str, begin: int, end: int, first: Edge, final: Edge | None = None) -> list[int]:
        """As ``trace``; at the start of a word only one path ends, so no final edge is needed."""
        last = self.walk(text, begin, end, [first])
        start, stop = (end - final[0], end + final[1]) if final else (next(iter(last[end])), end)
        pieces = []
        while start >= begin and stop > start:
            pieces.append(text[start:stop])
            start, stop = last[stop][start][0], start
        return list(chain.from_iterable(map(self.to_ids, reversed(pieces))))


def multiply(a: Matrix, b: Matrix) -> Matrix:
    """Max-plus product of two matrices of finite entries; associative."""
    onward: dict[Edge, list[Edge]] = {}
    for middle, right in b:
        onward.setdefault(middle, []).append(right)
    return frozenset((left, right) for left, middle in a for right in onward.get(middle, ()))


def edges_at_cuts(matrices: list[Matrix]) -> list[Edge]:
    """The piece at every cut of one document, from products of its chunks' matrices."""
    from_start = list(accumulate(matrices, multiply))
    to_end = list(accumulate(reversed(matrices), lambda right, left: multiply(left, right)))[::-1]
    # At the end of the text no piece reaches further.
    final = next(right for left, right in from_start[-1] if left == _START and right[1] == 0)
    inner = []
    for before, after in zip(from_start, to_end[1:], strict=False):
        reached = {right for left, right in before if left == _START}
        inner.append(next(left for left, right in after if right == final and left in reached))
    return [_START, *inner, final]


def _ordinary(docs: DataFrame, text: str, model: bytes, keep: list[str]) -> DataFrame:
    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        pieces = Pieces(model)

        return lambda texts: [pieces.encode(pc.fill_null(texts, ""))]

    return add_columns(docs, text, "ids array<int>", worker, keep, rows=1000)


def _giant(docs: DataFrame, text: str, model: bytes, keep: list[str], chunk: int) -> DataFrame:
    def cutter():
        pieces = Pieces(model)

        def cut(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for value in texts:
                whole, margin = pieces.model.normalize(value.as_py()), pieces.longest
                rows.append(
                    [
                        {
                            "part": i,
                            "window": whole[max(0, at - margin) : at + chunk + margin],
                            "begin": min(at, margin),
                            "end": min(at, margin) + min(chunk, len(whole) - at),
                        }
                        for i, at in enumerate(range(0, len(whole), chunk))
                    ]
                )
            part = [("part", pa.int32()), ("window", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]
            return [pa.array(rows, pa.list_(pa.struct(part)))]

        return cut

    fields = "__chunks array<struct<part: int, window: string, begin: int, end: int>>"
    cuts = add_columns(docs, text, fields, cutter, keep).withColumn("__giant", F.monotonically_increasing_id())
    carried = F.when(F.col("__chunk.part") == 0, F.struct(F.lit(0).alias("__"), *map(quoted, keep)))
    chunks = stage(
        cuts.select("*", F.explode("__chunks").alias("__chunk"))
        .select("__giant", "__chunk.*", carried.alias("__row"))
        .repartition("__giant", "part"),
        "giant_texts",
    )

    edge = "struct<back: int, ahead: int>"
    entries = f"array<struct<l: {edge}, r: {edge}>>"
    span = F.struct("window", "begin", "end")

    def transfers():
        pieces = Pieces(model)
        as_edge = lambda e: {"back": e[0], "ahead": e[1]}

        def transfer(spans: pa.Array) -> list[pa.Array]:
            found = (pieces.transfer(*s.values()) for s in spans.to_pylist())
            pair = pa.struct([("back", pa.int32()), ("ahead", pa.int32())])
            rows = [[{"l": as_edge(a), "r": as_edge(b)} for a, b in matrix] for matrix in found]
            return [pa.array(rows, pa.list_(pa.struct([("l", pair), ("r", pair)])))]

        return transfer

    matrices = add_columns(chunks, span, f"matrix {entries}", transfers, ["__giant", "part"])
    by_document = matrices.groupBy("__giant").agg(F.sort_array(F.collect_list(F.struct("part", "matrix"))).alias("all"))

    def combiner():
        def combine(documents: pa.Array) -> list[pa.Array]:
            rows = []
            for document in documents.to_pylist():
                read = [frozenset((tuple(e["l"].values()), tuple(e["r"].values())) for e in d["matrix"]) for d in document]
                at = edges_at_cuts(read)
                rows.append([{"part": i, "cuts": [*at[i], *at[i + 1]]} for i in range(len(read))])
            cut = pa.struct([("part", pa.int32()), ("cuts", pa.list_(pa.int32()))])
            return [pa.array(rows, pa.list_(cut))]

        return combine

    cuts_of = add_columns(by_document, "all", "cut array<struct<part: int, cuts: array<int>>>", combiner, ["__giant"])
    known = chunks.join(cuts_of.select("__giant", F.inline("cut")), ["__giant", "part"])

    def tracer():
        pieces = Pieces(model)

        def trace(spans: pa.Array) -> list[pa.Array]:
            rows = []
            for s in spans.to_pylist():
                a, b, c, d = s["cuts"]
                rows.append(pieces.trace(s["window"], s["begin"], s["end"], (a, b), (c, d)))
            return [pa.array(rows, pa.list_(pa.int32()))]

        return trace

    traced = add_columns(
        known, F.struct("window", "begin", "end", "cuts"), "ids array<int>", tracer, ["__giant", "part", "__row"]
    )
    whole = traced.groupBy("__giant").agg(
        F.max_by("__row", -F.col("part")).alias("__row"),
        F.flatten(F.sort_array(F.collect_list(F.struct("part", "ids"))).ids).alias("ids"),
    )
    return whole.select(*(F.col("__row")[c].alias(c) for c in keep), "ids")


def encode(
    docs: DataFrame,
    model_file: str | None = None,
    text: str = "text",
    keep: list[str] | None = None,
    giant_chars: int = 65_536,
    chunk_chars: int = 16_384,
) -> DataFrame:
    """Add ``ids``, the model's encoding of each whole text, as an array of integers.

    The ids are those of the SentencePiece library.  Null and empty texts give an empty
    array.  ``keep`` names the columns to carry along (all by default); a column named
    ``ids`` is replaced.  Texts longer than ``giant_chars`` are encoded in chunks of
    ``chunk_chars`` characters by the parallel scan.  The model file is read once where the
    job starts and travels with the tasks.
    """
    with open(model_file or default_model(), "rb") as f:
        model = f.read()
    kept = other_columns(docs.select(*map(quoted, docs.columns if keep is None else keep)), "ids")
    is_giant = F.coalesce(F.length(text) > giant_chars, F.lit(False))
    return _ordinary(docs.where(~is_giant), text, model, kept).unionByName(
        _giant(docs.where(is_giant), text, model, kept, chunk_chars)
    )


def decode(
    encoded: DataFrame, model_file: str | None = None, ids: str | Column = "ids", keep: list[str] | None = None
) -> DataFrame:
    """Add ``decoded``, the text of an array of ids; null ids give an empty text.

    Ids are looked up one by one, so a decoding may be cut anywhere between them.
    Bytes that do not form UTF-8 become U+FFFD.
    """
    with open(model_file or default_model(), "rb") as f:
        model = f.read()

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        sp = SentencePieceProcessor(model_proto=model)
        pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        table = np.empty(len(pieces), object)
        table[:] = [
            bytes([int(p[3:5], 16)])
            if sp.is_byte(i)
            else b""
            if sp.is_control(i)
            else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]

        def texts(rows: pa.Array) -> list[pa.Array]:
            ends = rows.offsets.to_pylist()
            parts = table[rows.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]].tolist()
            whole = (b"".join(parts[a - ends[0] : b - ends[0]]) for a, b in zip(ends, ends[1:], strict=False))
            return [pa.array([t.removeprefix(b" ").decode(errors="replace") for t in whole], pa.string())]

        return texts

    return add_columns(encoded, ids, "decoded string", worker, keep, rows=500)
