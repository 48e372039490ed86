"""Near copies among documents: an exact Jaccard join on word n-grams, by grouped prefixes.

Two documents link when their sets of distinct word n-grams have a Jaccard similarity of at least
``percent`` / 100. If every set is sorted in one global order, linked sets share an element among their
first few, so only documents with a common prefix element have to be compared. The order puts rare
n-grams first; how frequent each one is comes from a table of counters of fixed size, filled from all
documents. To keep the counters sharp, the order begins with a part of all n-grams that is large enough
for most prefixes, and only those are counted. It affects speed only: any order gives the same links.

1. Documents with equal prefix, size and content collapse into one group, represented by its smallest
   id. Thousands of copies cost as much as one.
2. Groups that share a prefix element are filtered in pairs by size and by a small histogram of their
   n-grams, whose distance can't exceed the real one. Survivors form clusters; no link leaves one. A
   wider histogram, which only the members' ids have to meet, then splits the clusters further.
3. Each cluster's texts are read again and all its members verified exactly, in blocks when a cluster
   is large. Pairs that are known to be connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import read, stored
from stormgauge.llm.words import Text, lower, mix, slices, windows, words
from stormgauge.operators.components import components

#: The frequency table has 2 ** COUNTER_BITS counters; it is all that is sent to every executor (4 MB).
COUNTER_BITS = 22
PARTS = 64
#: N-grams, and wide histograms, in one block of a cluster: what a task holds at once, twice.
BLOCK_GRAMS = 3_000_000
BLOCK_MEMBERS = 8192
BINS = 256
#: Size of the bit table (1 MB) that keeps most texts outside any cluster from being shuffled.
MEMBER_BITS = 1 << 23


def gram_sets(text: Text, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, A-Z taken as a-z. A text of fewer than n
    words gives one hash of all of them, one without words an empty array."""
    text = Text(lower(text.data), text.offsets)
    w = words(text)
    docs = len(text.offsets) - 1
    grams, at = windows(w, n)
    edges = np.searchsorted(w.text[at], np.arange(docs + 1))
    first = np.searchsorted(w.text, np.arange(docs + 1))
    sets = []
    for i in range(docs):
        own, count = grams[edges[i]:edges[i + 1]], first[i + 1] - first[i]
        if 0 < count < n:
            h = np.full(1, count, np.uint64)
            for x in w.hash[first[i]:first[i + 1]]:
                h = mix(h + x)
            own = h
        own = np.sort(own)
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def _leading(grams: np.ndarray, percent: int) -> np.ndarray:
    """Which n-grams the global order begins with: two and a half times as many as a prefix needs."""
    return (grams & np.uint64(1023)) < np.uint64(min(1024, 1024 * 5 * (100 - percent) // 200))


def _counters(docs: DataFrame, n: int, percent: int) -> np.ndarray:
    """How many documents hold the leading n-grams of each counter, as eight times its binary logarithm."""
    width = (1 << COUNTER_BITS) // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for text in slices(batch.column(0)):
                grams = np.concatenate(gram_sets(text, n))
                at = grams[_leading(grams, percent)] >> np.uint64(64 - COUNTER_BITS)
                np.add.at(total, at, np.uint32(1))
        yield pa.record_batch({"part": pa.array(range(PARTS), pa.int32()), "counts": pa.array(
            [zlib.compress(total[i * width:(i + 1) * width].tobytes(), 1) for i in range(PARTS)], pa.binary())})

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        total = np.zeros(width, np.uint64)
        for batch in tables:
            for x in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(x.as_py()), np.uint32)
        level = (8 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        yield pa.record_batch({"part": pa.array([key[0].as_py()], pa.int32()), "level": pa.array([level.tobytes()], pa.binary())})

    add.__annotations__ = {"key": tuple[pa.Scalar, ...], "tables": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    parts = (docs.select("text").mapInArrow(count, "part int, counts binary")
             .groupBy("part").applyInArrow(add, "part int, level binary").collect())
    table = np.zeros(1 << COUNTER_BITS, np.uint8)
    for part, level in parts:
        table[part * width:(part + 1) * width] = np.frombuffer(level, np.uint8)
    return table


def _histogram(grams: np.ndarray) -> tuple[int, int]:
    """How many n-grams fall into each of 32 bins, modulo 16, as two longs of 4 bits a bin."""
    bins = (np.bincount((grams & np.uint64(31)).astype(np.int64), minlength=32) & 15).astype(np.uint8)
    return tuple(int(x) for x in (bins[::2] | (bins[1::2] << 4)).view(np.int64))


def _least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """The fewest n-grams that a set of ``size`` shares with any set that it links to."""
    return (percent * size + 99) // 100


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document its set's size, digest, histogram and prefix in the global order."""
    levels = docs.sparkSession.sparkContext.broadcast(_counters(docs, n, percent))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            ids = batch.column(0)
            at = 0
            for text in slices(batch.column(1)):
                rows = []
                for own in gram_sets(text, n):
                    level = levels.value[own >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64)
                    level = np.where(_leading(own, percent), level, np.uint64(256))
                    order = level << np.uint64(55) | own >> np.uint64(9)
                    prefix = len(own) - int(_least_overlap(len(own), percent)) + 1 if len(own) else 0
                    first = np.sort(np.partition(order, prefix - 1)[:prefix]) if prefix else order
                    rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), *_histogram(own),
                                 np.bincount((own % np.uint64(BINS)).astype(np.int64), minlength=BINS).astype(np.uint8).tobytes(), first.view(np.int64)))
                size, digest, low, high, bins, prefix = zip(*rows)
                yield pa.record_batch({
                    "doc_id": ids[at:at + len(rows)], "n": pa.array(size, pa.int64()), "digest": pa.array(digest, pa.binary()),
                    "low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64()), "bins": pa.array(bins, pa.binary()), "prefix": pa.array(prefix, pa.list_(pa.int64()))})
                at += len(rows)

    return docs.mapInArrow(sign, "doc_id bigint, n bigint, digest binary, low bigint, high bigint, bins binary, prefix array<bigint>")


def _connect(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the smallest one connected to it by the edges a-b."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (up := label[label]).tobytes() != label.tobytes():
            label = up
        if (label == before).all():
            return label


def _candidate_links(percent: int):
    """For rows sorted by element and size: links that connect, within each element's rows, all pairs
    that pass the filters on size and histogram. Of a run too long to hold, all rows are linked as they
    stand, also those read later, which only makes clusters larger, never loses a link."""
    piece = 4096

    def link(element, group, size, low, high):
        bins = np.stack([low, high], 1).view(np.uint8)
        bins = np.stack([bins & 15, bins >> 4], 2).reshape(len(bins), 32).astype(np.int16)
        found, step, left = [], 1, np.arange(len(element) - 1)
        while len(left):
            left = left[left + step < len(element)]
            right = left + step
            near = (element[left] == element[right]) & (100 * size[left] >= percent * size[right])
            left, right = left[near], right[near]
            for i in range(0, len(left), 1 << 18):
                a, b = left[i:i + (1 << 18)], right[i:i + (1 << 18)]
                gap = np.abs(bins[a] - bins[b])
                gap = np.minimum(gap, 16 - gap).sum(1)
                # union - intersection, which the gap can't exceed, is at most this for a link
                fits = gap * (100 + percent) <= (100 - percent) * (size[a] + size[b])
                found.append(np.stack([a[fits], b[fits]]))
            step += 1
        a, b = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
        label = _connect(len(element), a, b)
        far = np.flatnonzero(label != np.arange(len(label)))
        return group[far], group[label[far]]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, chained = None, False  # chained: the first row stands for earlier ones of its element
        for batch in _and_end(batches):
            if batch is not None:
                new = np.stack([batch.column(i).to_numpy() for i in range(5)])
                rest = new if rest is None else np.concatenate([rest, new], 1)
            if rest is None or not rest.shape[1]:
                continue
            last = int(np.searchsorted(rest[0], rest[0, -1])) if batch is not None else rest.shape[1]
            joined = []
            if last == 0 and rest.shape[1] > piece:  # one element fills all that was read
                last = rest.shape[1] - 1
                joined, chained = [(rest[1, :last], rest[1, 1:])], True
            elif last:
                joined = [link(*rest[:, :last])]
                if chained:
                    run = rest[1, :int(np.searchsorted(rest[0], rest[0, 0], "right"))]
                    joined.append((run[:-1], run[1:]))
                    chained = False
            if last:
                a, b = (np.concatenate(x) for x in zip(*joined))
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
                rest = rest[:, last:]

    return links


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _linked(ids: np.ndarray, size: np.ndarray, percent: int, alike: Callable) -> pa.Table:
    """Links (``a``, ``b``) that connect every pair for which ``alike(i, others)`` holds, of sets sorted by
    size. It is asked only about sizes that can link and pairs not yet connected."""
    label, a, b = np.arange(len(ids)), [ids[:0]], [ids[:0]]
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, int(np.searchsorted(size * percent, 100 * size[i], "right")))
        others = others[label[others] != label[i]]
        if size[i] and len(others):
            hit = others[alike(i, others)]
            label[np.isin(label, label[hit])] = label[i]
            a.append(np.full(len(hit), ids[i]))
            b.append(ids[hit])
    return pa.table({"a": pa.array(np.concatenate(a), pa.int64()), "b": pa.array(np.concatenate(b), pa.int64())})


def _close_links(percent: int):
    """For the wide histograms of two blocks of a cluster: links between those near enough."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        size = table.column("n").to_numpy()
        bins = np.frombuffer(b"".join(table.column("bins").to_pylist()), np.uint8).reshape(-1, BINS)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            gap = bins[others] - bins[i]  # modulo 256, like the counts
            return np.minimum(gap, -gap).sum(1, dtype=np.int64) * (100 + percent) <= (100 - percent) * (size[i] + size[others])

        return _linked(table.column("node").to_numpy(), size, percent, alike)

    compare.__annotations__ = {"table": pa.Table, "return": pa.Table}
    return compare


def _true_links(n: int, percent: int):
    """For all texts of two blocks of a cluster: links that connect every pair of linked members."""

    def verify(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [s for chunk in table.column("text").chunks for text in slices(chunk) for s in gram_sets(text, n)]
        size = np.array([len(s) for s in sets])
        _, grams = np.unique(np.concatenate(sets), return_inverse=True)
        # Who has too many n-grams of its own links with nobody; without it, others may have too many.
        owner, left = np.repeat(np.arange(len(sets)), size), len(sets) + 1
        sets = np.split(grams, np.cumsum(size)[:-1])
        alive = np.ones(len(sets), bool)
        while alive.sum() < left:
            left = alive.sum()
            shared = np.bincount(grams, alive[owner])[grams] > 1
            alive &= np.bincount(owner, shared, len(sets)) >= _least_overlap(size, percent)
        order = np.flatnonzero(alive)
        order = order[np.argsort(size[order], kind="stable")]
        size, sets = size[order], [sets[i] for i in order]
        marked = np.zeros(int(grams.max(initial=0)) + 1, bool)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            marked[sets[i]] = True
            both = np.array([np.count_nonzero(marked[sets[j]]) for j in others])
            marked[sets[i]] = False
            return 100 * both >= percent * (size[i] + size[others] - both)

        return _linked(ids[order], size, percent, alike)

    verify.__annotations__ = {"table": pa.Table, "return": pa.Table}
    return verify


def _in_blocks(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """``members`` of clusters with block numbers ``x`` and ``y``, such that any two members of a cluster
    meet under some pair, and the members of a block weigh about ``most`` or less."""
    blocks = members.groupBy("component").agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(blocks, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other")).drop("own", "other", "blocks"))


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is a ``node`` of ``members``, and a few others that share a bit."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(MEMBER_BITS))
    words = (members.select(place("node").alias("place")).groupBy(F.expr("place div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(MEMBER_BITS // 64, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    bits = docs.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    def held(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((bits.value[at >> 3] >> (at & 7) & 1).astype(bool))

    held.__annotations__ = {"places": pa.Array, "return": pa.Array}
    return docs.filter(F.arrow_udf(held, "boolean")(place("doc_id")))


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to. Empty texts and those without words have
    no n-grams and link with nothing. Rows that repeat an id are one document and share its component.
    A row without an id takes no part and has a null component. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stored(_signatures(docs, n, percent), "near-copies")
    # Stored, so that joins with it can split the copies of one text.
    groups = stored(signed.filter("n > 0 and doc_id is not null").groupBy("n", "digest").agg(
        F.min("doc_id").alias("group"), F.min(F.struct("doc_id", "low", "high", "bins", "prefix")).alias("s")), "near-copies")
    index = groups.select(F.explode("s.prefix").alias("element"), "group", "n", "s.low", "s.high")
    near = (index.repartition("element").sortWithinPartitions("element", "n", "group")
            .mapInArrow(_candidate_links(percent), "a bigint, b bigint").distinct())
    clusters = components(near)

    members = groups.select("group", "n", "s.bins").join(clusters, F.col("group") == F.col("node")).drop("group")
    close = (_in_blocks(members, F.lit(1), BLOCK_MEMBERS).groupBy("component", "x", "y")
             .applyInArrow(_close_links(percent), "a bigint, b bigint"))
    members = stored(groups.select("group", "n").join(components(close), F.col("group") == F.col("node"))
                     .groupBy("node", "component").agg(F.sum("n").alias("n")), "near-copies")

    texts = _likely_members(docs, members)
    linked = (texts.join(_in_blocks(members, F.col("n"), BLOCK_GRAMS), F.col("doc_id") == F.col("node"))
              .groupBy("component", "x", "y").applyInArrow(_true_links(n, percent), "a bigint, b bigint"))
    same = signed.filter("n > 0").join(groups.select("n", "digest", "group"), ["n", "digest"]).select(
        F.col("doc_id").alias("id"), "group").distinct()
    found = components(linked)
    named = (same.join(found, F.col("group") == F.col("node"), "left")
             .groupBy("id").agg(F.min(F.coalesce("component", "group")).alias("component")))
    return signed.join(named, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id. Rows
    without an id stay, as do those without text; of rows that repeat an id one stays."""
    found = near_copies(docs)
    first = found.filter("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, docs.doc_id == first["_first"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90 % alike."""
    return near_copies(read(spark, base_dir, "documents"), n=3, percent=90)
