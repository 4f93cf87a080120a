"""Near-duplicate documents by MinHash with star-shaped candidate edges.

One pass hashes each document's word shingles once and keeps the least hash of every bin
(one-permutation hashing); an empty bin takes the value of another one, chosen at random
but alike for all documents (optimal densification).  Documents that agree on a band of
bins share a bucket.  A bucket links its members to one of them, its centre, so the number
of candidates grows with the members and not with their pairs.  Full shingle sets confirm
every link.

A star can miss a link between two members that its centre has not.  So the documents
whose buckets still hold several components are banded anew, by more bins and with other
centres, as long as that finds many links.  That gathers large groups cheaply, but a link
just over the threshold can hide among thousands of texts just under it.  At the end, buckets
that still hold several components therefore compare their members in full, in blocks.
More bins would hardly thin out such a bucket without parting the pairs it is searched for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .corpus import add_columns, stage

BINS = 128
#: The bins of each band that makes two documents candidates.
_BANDS = np.arange(BINS).reshape(-1, 4)
#: A block of documents that are compared in full has about so many documents and shingles at most.
_BLOCK_NODES, _BLOCK_SHINGLES = 1024, 1 << 19
#: Stars go on while they find more links than this share of the documents that are left.
_WORTHWHILE = 0.1
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: For each bin, the order in which it looks for a bin that is not empty.
_PROBES = np.random.default_rng(1).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def _mix(values: np.ndarray, more: np.ndarray) -> np.ndarray:
    values = (values ^ more) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one run.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mix(runs, hashes[i : i + len(runs)])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of each bin, in 16 bits; the upper bits of a hash choose its bin."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(bins, prepend=-1))
    least, full = np.zeros(BINS, np.uint64), bins[firsts]
    least[full] = shingles[firsts]
    empty = np.setdiff1d(np.arange(BINS), full, assume_unique=True)
    least[empty] = least[full[_PROBES[np.ix_(empty, full)].argmin(1)]]
    return _mix(least, _MIX).astype("<u2")


def row_key(doc_id: str, text: str) -> Column:
    """A hash that tells rows apart by id and text."""
    return F.xxhash64(doc_id, text).alias("row_key")


def _sketches(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """One row per document: its shingle count, the hash of its shingle set and its signature."""

    def worker():
        def sketch(texts: pa.Array) -> list[pa.Array]:
            sets = [shingle_set(t.as_py(), size) for t in texts]
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets], pa.int64()),
                pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ]

        return sketch

    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text), F.col(text).alias("text"))
    fields = "n_shingles long, node long, signature binary"
    return add_columns(rows, F.col("text").cast("binary"), fields, worker, ["doc_id", "row_key"])


def _buckets(nodes: DataFrame, bands: np.ndarray) -> DataFrame:
    """One row per node and band, with the hash of the band's bins."""

    def worker():
        def hash_bands(signatures: pa.Array) -> list[pa.Array]:
            bins = np.array([np.frombuffer(s.as_py(), "<u2") for s in signatures], np.uint64).reshape(-1, BINS)
            hashes = np.tile(np.arange(len(bands), dtype=np.uint64), (len(bins), 1))
            for column in bands.T:
                hashes = _mix(hashes, bins[:, column])
            values = pa.array(hashes.astype(np.int64).ravel())
            return [pa.ListArray.from_arrays(np.arange(len(bins) + 1, dtype=np.int32) * len(bands), values)]

        return hash_bands

    banded = add_columns(nodes, "signature", "buckets array<long>", worker, ["node", "component", "n_shingles"])
    return banded.select("node", "component", "n_shingles", F.explode("buckets").alias("bucket"))


def _stars(members: DataFrame, seed: int) -> DataFrame:
    """(node, centre) pairs of different components, from every bucket that has several."""
    order = F.xxhash64(F.lit(seed), "bucket", "node")
    centres = (
        members.groupBy("bucket")
        .agg(
            F.min(F.struct(order.alias("order"), "node", "component", "n_shingles")).alias("centre"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        .where(F.col("low") != F.col("high"))
        .select("bucket", "centre")
    )
    return members.join(centres, "bucket").where(F.col("component") != F.col("centre.component"))


def _star_pairs(members: DataFrame, seed: int) -> DataFrame:
    """The distinct pairs of all stars, with the shingle counts of both ends."""
    end = lambda node, n: F.struct(F.col(node).alias("node"), F.col(n).alias("n"))
    ends = F.array_sort(F.array(end("node", "n_shingles"), end("centre.node", "centre.n_shingles")))
    return (
        _stars(members, seed)
        .select(ends.alias("ends"))
        .select(*[F.col("ends")[i][f].alias(name) for name, i, f in (("a", 0, "node"), ("b", 1, "node"), ("of_a", 0, "n"), ("of_b", 1, "n"))])
        .distinct()
    )


def _near_sizes(percent: int) -> Column:
    """Whether two sets of these sizes can be alike enough."""
    return 100 * F.least("of_a", "of_b") >= percent * F.greatest("of_a", "of_b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` percent alike.

    Only the sets that occur in a pair move; for few pairs, the pairs go to the sets.
    """
    a = sets.toDF("a", "of_a").join(pairs, "a", "left_semi")
    b = sets.toDF("b", "of_b").join(pairs, "b", "left_semi")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .select("a", "b", "of_a", "of_b", common.alias("common"))
        .where(100 * F.col("common") >= percent * union)
        .select("a", "b")
    )


def common_counts(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``x`` shares with each set of ``y``."""
    shared = np.intersect1d(np.concatenate(x), np.concatenate(y))
    common = np.zeros((len(x), len(y)))
    if not len(shared):
        return common

    def cells(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
        columns = np.minimum(np.searchsorted(shared, values), len(shared) - 1)
        order = np.flatnonzero(shared[columns] == values)
        order = order[np.argsort(columns[order], kind="stable")]
        return owners[order], columns[order]

    (x_rows, x_columns), (y_rows, y_columns) = cells(x), cells(y)
    in_x, in_y = (np.bincount(c, minlength=len(shared)) for c in (x_columns, y_columns))
    # Values that many sets have are counted by a matrix product, the others pair by pair.
    frequent = 32 * in_x * in_y >= common.size
    x_ends, y_ends = np.cumsum(in_x), np.cumsum(in_y)
    dense = np.flatnonzero(frequent)
    for part in np.split(dense, range(2048, len(dense), 2048)):
        place = np.full(len(shared), -1)
        place[part] = np.arange(len(part))
        sides = []
        for rows, columns, n in ((x_rows, x_columns, len(x)), (y_rows, y_columns, len(y))):
            at = place[columns]
            side = np.zeros((n, len(part)), np.float32)
            side[rows[at >= 0], at[at >= 0]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    turns = np.cumsum(np.where(frequent, 0, in_x * in_y)) >> 22
    starts = np.flatnonzero(np.diff(turns, prepend=-1))
    for first, last in zip(starts, [*starts[1:], len(shared)], strict=True):
        cut = slice(x_ends[first] - in_x[first], x_ends[last - 1])
        rows, columns = x_rows[cut], x_columns[cut]
        times = np.where(frequent[columns], 0, in_y[columns])
        ends = np.cumsum(times)
        others = np.arange(times.sum()) + np.repeat(y_ends[columns] - in_y[columns] - ends + times, times)
        pairs = np.repeat(rows, times) * len(y) + y_rows[others]
        common += np.bincount(pairs, minlength=common.size).reshape(common.shape)
    return common


def _joined(pairs: np.ndarray) -> list[tuple[int, int]]:
    """As many of the pairs of components as it takes to join all that they join."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.get(node, node)) != node:
            root[node] = node = root.get(above, above)
        return node

    kept = []
    for a, b in pairs.tolist():
        x, y = find(a), find(b)
        if x != y:
            root[x] = y
            kept.append((a, b))
    return kept


def _full_links(labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(x, y) components that have a link between members of one bucket, all pairs compared.

    The largest component of a bucket is compared with the other members, never with itself.
    Buckets of two are left out, since a star compares all they have, and so are buckets
    with the members of another.
    """
    members = _buckets(labels, _BANDS)
    parts = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.expr("bit_xor(xxhash64(node))").alias("mark")
    )
    blocks = lambda n, size: F.ceil(F.greatest(n / _BLOCK_NODES, size / _BLOCK_SHINGLES)).cast("int")
    buckets = (
        parts.groupBy("bucket")
        .agg(
            F.max(F.struct("n", "size", "component")).alias("main"),
            F.count("*").alias("components"),
            F.sum("n").alias("n"),
            F.sum("size").alias("size"),
            F.expr("bit_xor(mark)").alias("mark"),
        )
        .where("components > 1 and n > 2")
        .dropDuplicates(["mark", "n", "size"])
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            blocks(F.col("main.n"), F.col("main.size")).alias("main_blocks"),
            blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("blocks"),
        )
    )
    # Blocks of the largest component are numbered after those of the others.
    own = F.when(
        F.col("component") == F.col("main"), F.col("blocks") + F.expr("pmod(xxhash64(node), main_blocks)")
    ).otherwise(F.expr("pmod(xxhash64(node), blocks)"))
    partners = F.when(F.col("block") >= F.col("blocks"), F.col("blocks")).otherwise(F.col("blocks") + F.col("main_blocks"))
    placed = (
        members.join(buckets, "bucket")
        .withColumn("block", own.cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partners - 1)))
        .select(
            "bucket",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            "block",
            "node",
            "component",
        )
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        block, component = rows["block"].to_numpy(), rows["component"].to_numpy()
        x, y = (np.flatnonzero(block == rows[side][0].as_py()) for side in ("low", "high"))
        links = []
        if len(x) and len(y):
            found = rows["shingles"].combine_chunks()
            values, ends = found.flatten().to_numpy(), np.cumsum([0, *found.value_lengths().to_pylist()])
            own = [values[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            sizes = np.diff(ends)
            common = common_counts([own[i] for i in x], [own[i] for i in y])
            near = 100 * common >= percent * (sizes[x][:, None] + sizes[y] - common)
            i, j = np.nonzero(near & (component[x][:, None] != component[y]))
            links = _joined(np.stack([component[x[i]], component[y[j]]], 1))
        return pa.table({"x": pa.array([a for a, _ in links], pa.int64()), "y": pa.array([b for _, b in links], pa.int64())})

    return placed.join(sets, "node").groupBy("bucket", "low", "high").applyInArrow(compare, "x long, y long")


def _still_open(labels: DataFrame) -> DataFrame:
    """The nodes that share a bucket with another component; the others have found all their links."""
    members = _buckets(labels, _BANDS)
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return stage(labels.join(members.join(mixed, "bucket"), "node", "left_semi"), "open_nodes")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after the linked components (x, y) became one."""
    joined = connected_components(links, "x", "y").toDF("component", "root")
    merged = labels.join(joined, "component", "left").withColumn("component", F.coalesce("root", "component"))
    return stage(merged.select(*labels.columns), "labels")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = 5,
    percent: int = 85,
    seed: int = 11,
) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Two documents are linked when their sets of distinct ``size``-word shingles share at
    least ``percent`` percent of their union.  Returns one row per input row: ``doc_id``,
    ``row_key`` (a hash of id and text), ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of its group) and ``representative``, true for one ``row_key`` of each
    group: the smallest, null ids last.

    Equal texts are one node from the start, however many copies there are.  Texts without
    words, and null ones, have no shingles and are groups of their own; so are the rows of
    an id that repeats, unless their texts are alike.
    """
    rows = stage(_sketches(docs, doc_id, text, size), "sketches")
    some = rows.where(F.col("node").isNotNull())
    nodes = some.groupBy("node").agg(
        F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("source"),
    )
    nodes = nodes.withColumn("component", F.col("node"))
    pairs = stage(_star_pairs(_buckets(nodes, _BANDS), seed), "pairs")
    suspects = stage(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node"), "suspects"
    )
    sets = stage(_full_sets(docs, suspects, doc_id, text, size), "shingle_sets")
    labels = still_open = suspects
    rng = np.random.default_rng(seed)
    for turn in range(1, 1000):
        links = stage(_confirmed(pairs.where(_near_sizes(percent)).select("a", "b"), sets, percent), "links")
        found = links.count()
        if found:
            known = labels.select("node", "component")
            ends = links.join(known.toDF("a", "x"), "a").join(known.toDF("b", "y"), "b").select("x", "y")
            labels = _merged(labels, ends)
            still_open = _still_open(labels.join(still_open, "node", "left_semi"))
        if found <= _WORTHWHILE * still_open.count():
            break
        finer = np.array([rng.choice(BINS, 8, replace=False) for _ in range(64)])
        pairs = stage(_star_pairs(_buckets(still_open, finer), seed + turn), "pairs")
    links = stage(_full_links(still_open, sets, percent), "links")
    if not links.isEmpty():
        labels = _merged(labels, links)
    grouped = rows.join(labels.select("node", "component"), "node", "left").withColumn(
        "component", F.coalesce("component", "node", "row_key")
    )
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("least")
    groups = grouped.groupBy("component").agg(least)
    return grouped.join(groups, "component").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.col("least.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("least.row_key")).alias("representative"),
    )


def _full_sets(docs: DataFrame, nodes: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """The shingles of one document of each node."""

    def worker():
        def shingles(texts: pa.Array) -> list[pa.Array]:
            sets = [shingle_set(t.as_py(), size).astype(np.int64) for t in texts]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))]

        return shingles

    sources = nodes.select("node", F.col("source.row_key").alias("row_key"))
    found = docs.select(row_key(doc_id, text), F.col(text).alias("text")).join(sources, "row_key")
    sets = add_columns(
        found.select("node", "text"), F.col("text").cast("binary"), "shingles array<long>", worker, ["node"]
    )
    return sets.dropDuplicates(["node"])


def keep_representatives(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each group stays."""
    found = near_duplicates(docs, doc_id, text, percent=percent).where("representative")
    chosen = found.select(F.col("row_key").alias("__key")).distinct()
    keyed = docs.withColumn("__key", row_key(doc_id, text)).join(chosen, "__key", "left_semi")
    turn = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.withColumn("__turn", turn).where(F.col("__turn") == 1).drop("__key", "__turn")
