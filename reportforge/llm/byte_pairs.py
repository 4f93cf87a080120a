"""Byte-level BPE encoding and decoding with segment trees.

A text is split into words by the pattern, and a word's bytes are merged pair by pair,
always the leftmost pair of the lowest rank.  A segment tree over the byte positions holds
the rank of the pair that starts at each of them, so its root names the next merge, and a
merge changes three leaves: its own, that of the token it swallows and that of the token
before.  Tokens know their live neighbours.

Most words are short and repeat, so each distinct word of a slice of texts is merged once,
and the trees of all words of similar length are worked on together, as rows of one array.
A long word has a tree of its own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from .corpus import add_columns

#: Contractions, letters, digits, other signs, and white space up to the last before a word.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A sign before a space; white space is what the pattern's ``\\s`` takes for it, and more.
_BEFORE_CUT = r"([^\s\v\x{1c}-\x{1f}\x{85}\p{Z}]) "
_NONE = np.int64(2**62)
_LONG_WORD = 63
_SLICE_BYTES = 4_000_000
_IDS = pa.list_(pa.int32())


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _gather(lists: pa.ListArray, indices: pa.Array, offsets: pa.Array) -> pa.ListArray:
    """Lists put together from others: list k joins those that ``indices`` names from ``offsets[k]`` on."""
    taken = lists.take(indices)
    return pa.ListArray.from_arrays(taken.offsets.take(offsets), taken.values)


class BytePairs:
    """A vocabulary of byte sequences whose ids are their merge ranks.

    ``ranks`` is the content of a rank file: a token in base64 and its rank on each line.
    Every single byte must be a token.
    """

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.pattern = pattern
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        halves = ((ids.get(t[:i]), ids.get(t[i:]), rank) for t, rank in ids.items() for i in range(1, len(t)))
        merges = np.array(sorted((a << 32 | b, m) for a, b, m in halves if a is not None and b is not None), np.int64)
        self.pairs, self.merged = merges.reshape(-1, 2).T.copy()

    @cached_property
    def known(self) -> dict[int, int]:
        """The pairs and what they merge into, for one look at a time."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or ``_NONE``; -1 stands for no token."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)

    def merge_short(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each row of bytes; the result has a token's id where it starts, else -1.

        Row positions begin at 1, so that 0 and the position after a word are free for "no token".
        """
        n, size = words.shape
        tokens = np.full((n, size + 1), -1, np.int64)
        inside = np.arange(size) < lengths[:, None] + 1
        inside[:, 0] = False
        tokens[:, :size][inside] = self.single[words[inside]]
        after = np.tile(np.arange(1, size + 2), (n, 1))
        before = after - 2
        tree = np.full((n, 2 * size), _NONE)
        ranks = self.ranks_of(tokens[:, :-1], tokens[:, 1:])
        tree[:, size:] = np.where(ranks < _NONE, ranks * size + np.arange(size), _NONE)
        for node in range(size - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        flat, rows = tree.reshape(-1), np.arange(n)

        def put(at: np.ndarray, ranks: np.ndarray) -> None:
            node = size + at
            flat[base + node] = np.where(ranks < _NONE, ranks * size + at, _NONE)
            for _ in range(size.bit_length() - 1):
                pair = base + (node & ~1)
                node >>= 1
                flat[base + node] = np.minimum(flat[pair], flat[pair + 1])

        while True:
            best = tree[rows, 1]
            rows, best = rows[best < _NONE], best[best < _NONE]
            if not len(rows):
                return tokens[:, 1:]
            base = rows * (2 * size)
            merged, at = best // size, best % size
            gone, left = after[rows, at], before[rows, at]
            right = after[rows, gone]
            tokens[rows, at], tokens[rows, gone] = merged, -1
            after[rows, at], before[rows, np.minimum(right, size)] = right, at
            put(at, self.ranks_of(merged, tokens[rows, right]))
            put(gone, np.full(len(rows), _NONE))
            put(left, self.ranks_of(tokens[rows, left], merged))

    def merge_long(self, word: bytes) -> list[int]:
        """Merge one word of any length in a tree of its own."""
        n, none = len(word), int(_NONE)
        size = 1 << n.bit_length()
        tokens = [-1, *self.single[np.frombuffer(word, np.uint8)].tolist(), -1]
        after, before = list(range(1, n + 3)), list(range(-1, n + 1))

        def key(left: int, right: int, at: int) -> int:
            rank = self.known.get(left << 32 | right)
            return none if rank is None else rank * size + at

        tree = [none] * (2 * size)
        tree[size : size + n + 1] = map(key, tokens, tokens[1:], range(n + 1))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            merged, at = divmod(tree[1], size)
            gone, left = after[at], before[at]
            right = after[gone]
            tokens[at], tokens[gone] = merged, -1
            after[at], before[right] = right, at
            for node, value in (
                (at, key(merged, tokens[right], at)),
                (gone, none),
                (left, key(tokens[left], merged, left)),
            ):
                node += size
                tree[node] = value
                while node > 1:
                    value = min(value, tree[node ^ 1])
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each word: its own where it is a token, else those of its merged bytes."""
        spelled = words.cast(pa.binary())
        whole = pc.index_in(spelled, value_set=self.tokens)
        lengths = pc.binary_length(spelled).to_numpy()
        starts = np.frombuffer(spelled.buffers()[1], np.int32)[spelled.offset :][: len(words)]
        data = np.frombuffer(spelled.buffers()[2] or b"\0", np.uint8)
        open_words = pc.is_null(whole).to_numpy(zero_copy_only=False)
        numbers, ids = [np.flatnonzero(~open_words)], [whole.drop_null().to_numpy()]
        for bits in range(2, _LONG_WORD.bit_length() + 1):
            size = 1 << bits
            fit = np.flatnonzero(open_words & (lengths < size) & ((lengths >= size // 2) | (bits == 2)))
            # Blocks keep the trees in the processor's cache.
            for block in np.split(fit, range(65536 // size, len(fit), 65536 // size)):
                at = np.minimum(starts[block, None] + np.arange(-1, size - 1), len(data) - 1)
                found = self.merge_short(data[at], lengths[block])
                row, column = np.nonzero(found >= 0)
                numbers.append(block[row])
                ids.append(found[row, column])
        for i in np.flatnonzero(open_words & (lengths > _LONG_WORD)):
            found = self.merge_long(spelled[int(i)].as_py())
            numbers.append(np.full(len(found), i))
            ids.append(np.array(found))
        number, values = np.concatenate(numbers), np.concatenate(ids)
        order = np.argsort(number, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(number, minlength=len(words)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[order], pa.int32()))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of each text.

        No match goes on from a sign into a space.  So texts may be cut there, and each
        distinct part is split by the pattern once.
        """
        # A string that no text holds marks the cuts.
        marks = ("\0" + "\1" * 2**k for k in count())
        mark = next(m for m in marks if not pc.any(pc.match_substring(texts, m)).as_py())
        marked = pc.replace_substring_regex(texts, _BEFORE_CUT, rf"\1{mark} ")
        parts = pc.split_pattern(marked, mark)
        distinct = parts.flatten().dictionary_encode()
        split = regex.compile(self.pattern).findall
        found = pa.array([split(part) for part in distinct.dictionary.to_pylist()], pa.list_(pa.string()))
        words = found.flatten().dictionary_encode()
        of_parts = _gather(self.encode_words(words.dictionary), words.indices, found.offsets)
        return _gather(of_parts, distinct.indices, parts.offsets)


def _in_slices(values: pa.Array, sizes: np.ndarray, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``work`` to slices of about ``_SLICE_BYTES``, which bounds its memory."""
    number = np.cumsum(sizes) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(values)]
    return pa.concat_arrays([work(values.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False)])


def load(ranks_file: str | None = None, pattern: str = PATTERN) -> BytePairs:
    """The vocabulary of a rank file, read where the job starts; it travels with the tasks."""
    with open(ranks_file or default_ranks(), "rb") as f:
        return BytePairs(f.read(), pattern)


def encode(
    docs: DataFrame, vocabulary: BytePairs | None = None, text: str | Column = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``ids``, the encoding of each whole text, as an array of integers.

    Special tokens are ordinary text.  Null and empty texts give an empty array, and an empty
    table gives an empty one.  Every row is encoded by itself, so repeated rows stay.
    ``keep`` names the columns to carry along (all by default); a column named ``ids`` is
    replaced.
    """
    pairs = vocabulary or load()

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            texts = pc.fill_null(texts, "")
            return [_in_slices(texts, pc.binary_length(texts).to_numpy(), pairs.encode)]

        return encode_batch

    return add_columns(docs, text, "ids array<int>", worker, keep)


def decode(
    encoded: DataFrame, vocabulary: BytePairs | None = None, ids: str | Column = "ids", keep: list[str] | None = None
) -> DataFrame:
    """Add ``decoded``, the bytes that an array of ids stands for; null ids give no bytes.

    The bytes are UTF-8 where whole texts were encoded.  An id outside the vocabulary is an error.
    """
    pairs = vocabulary or load()

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        def join(lists: pa.ListArray) -> pa.Array:
            own = lists.flatten()
            ends = pc.subtract(lists.offsets, lists.offsets[0])
            return pc.binary_join(pa.ListArray.from_arrays(ends, pairs.tokens.take(own)), b"")

        def decode_batch(lists: pa.Array) -> list[pa.Array]:
            lists = pc.fill_null(lists, pa.scalar([], _IDS))
            return [_in_slices(lists, 4 * pc.list_value_length(lists).to_numpy(), join)]

        return decode_batch

    return add_columns(encoded, ids, "decoded binary", worker, keep)
