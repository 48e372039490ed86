"""Finding benchmark items inside training documents, and removing them.

Every ten words of a benchmark item, A-Z as a-z and without punctuation, form a window; a shorter item is
one window. Each task holds all windows' hashes and looks up those of its documents' words; what is found
is then compared letter by letter.

Benchmarks are small beside a corpus, so they go to the documents. A benchmark that is too large to be
held at once goes in parts, one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.subwords import take
from stormgauge.llm.tables import free_name, read, stored
from stormgauge.llm.words import Text, Words, plain, slices, windows, words

WINDOW = 10
#: Characters of benchmark texts that are sent to every executor at once, in about ten times their size.
PART = 1 << 23
BITS = 22


class Index(NamedTuple):
    """A benchmark's windows by hash: words in each, its first word, and its items (``item`` from
    ``edge[i]`` to ``edge[i + 1]``, numbers into ``names``). Words are spans of ``data``."""

    hash: np.ndarray
    size: np.ndarray
    first: np.ndarray
    edge: np.ndarray
    item: np.ndarray
    names: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    held: np.ndarray


def _items(w: Words, texts: int, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, hashes and first words of the windows of each text, by length."""
    count = np.bincount(w.text, minlength=texts)
    yield n, *windows(w, n)
    for size in np.unique(count[(count > 0) & (count < n)]).tolist():
        h, at = windows(w, size)
        whole = count[w.text[at]] == size
        yield size, h[whole], at[whole]


def index(names: list[str | None], texts: pa.ChunkedArray, n: int = WINDOW) -> Index:
    """The windows of ``n`` words of a benchmark's items. An item without a name has windows as well."""
    whole = pa.concat_arrays([pa.array([], pa.string()), *texts.cast(pa.string()).chunks])
    text = plain(next(slices(whole, 1 << 62), Text(np.zeros(0, np.uint8), np.zeros(1, np.int64))))
    w = words(text)
    size, h, at = (np.concatenate(x) for x in zip(*((np.full(len(h), k), h, at) for k, h, at in _items(w, len(names), n))))
    order = np.lexsort((w.text[at], h))
    h, at, size = h[order], at[order], size[order]
    new = np.flatnonzero(np.append(True, h[1:] != h[:-1])[:len(h)])
    held = np.zeros(1 << BITS, bool)
    held[h >> np.uint64(64 - BITS)] = True
    return Index(h[new], size[new], at[new], np.append(new, len(h)), w.text[at], np.array(names, object), text.data, w.start, w.end, held)


def _same(text: Text, w: Words, at: np.ndarray, own: Index, found: np.ndarray) -> np.ndarray:
    """Whether the words from ``at`` on are those of the windows ``found``, letter by letter."""
    size = own.size[found]
    edge = np.cumsum(size) - size
    step = np.arange(size.sum()) - np.repeat(edge, size)
    a, b = np.repeat(at, size) + step, np.repeat(own.first[found], size) + step
    long, other = w.end[a] - w.start[a], own.end[b] - own.start[b]
    good = long == other
    pick = np.flatnonzero(good & (long > 0))
    differ = take(text.data, w.start[a], long, pick) != take(own.data, own.start[b], long, pick)
    good[np.repeat(pick, long[pick])[differ]] = False
    return np.minimum.reduceat(good, edge) if len(edge) else good


def hits(text: Text, w: Words, own: Index) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a slice of texts (see :func:`plain`) that the benchmark has: their first words, and
    their numbers in the index."""
    places, kinds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in np.unique(own.size).tolist():
        h, at = windows(w, n)
        near = np.flatnonzero(own.held[h >> np.uint64(64 - BITS)])
        found = np.minimum(np.searchsorted(own.hash, h[near]), len(own.hash) - 1)
        good = (own.hash[found] == h[near]) & (own.size[found] == n)
        near, found = at[near[good]], found[good]
        good = _same(text, w, near, own, found)
        places.append(near[good])
        kinds.append(found[good])
    return np.concatenate(places), np.concatenate(kinds)


SCHEMA = "n_words bigint, spans array<struct<start: bigint, length: bigint>>, items array<string>"


def _scanned(docs: DataFrame, name: str, own: Index) -> DataFrame:
    """``docs`` with what ``own`` has added to their column ``name``, of :data:`SCHEMA`."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(own))
    span = pa.struct({"start": pa.int64(), "length": pa.int64()})
    kind = pa.struct({"n_words": pa.int64(), "spans": pa.list_(span), "items": pa.list_(pa.string())})

    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        own, parts, row = Index(*shared.value), [], 0
        named: dict[bytes, list[str]] = {}
        for text in slices(texts):
            text, n = plain(text), len(text.offsets) - 1
            w = words(text)
            first = np.searchsorted(w.text, np.arange(n + 1))
            at, found = hits(text, w, own)
            depth = np.zeros(len(w.hash) + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + own.size[found], -1)
            before = earlier.slice(row, n)
            row += n
            old = before.field("spans")
            start = old.flatten().field("start").to_numpy() + np.repeat(first[:-1], np.diff(old.offsets.to_numpy()))
            np.add.at(depth, start, 1)
            np.add.at(depth, start + old.flatten().field("length").to_numpy(), -1)
            # Hit words, with a border after each text's last word.
            hit = np.zeros(len(w.hash) + n + 1, bool)
            hit[np.arange(len(w.hash)) + w.text + 1] = np.cumsum(depth)[:-1] > 0
            edge = np.flatnonzero(hit[1:] != hit[:-1])
            start, length = edge[::2], edge[1::2] - edge[::2]
            owner = np.searchsorted(first[1:] + np.arange(1, n + 1), start, "right")
            spans = pa.StructArray.from_arrays([pa.array(start - owner - first[owner]), pa.array(length)], fields=list(span))

            kinds = np.unique(np.stack([w.text[at], found]), axis=1)
            border, items = np.searchsorted(kinds[0], np.arange(n + 1)), []
            for a, b, known in zip(border[:-1], border[1:], before.field("items").to_pylist()):
                key = kinds[1, a:b].tobytes()  # documents with the same passage have the same items
                if key not in named:
                    numbers = np.unique(take(own.item, own.edge, np.diff(own.edge), kinds[1, a:b]))
                    named[key] = [x for x in own.names[numbers] if x is not None]
                items.append(sorted({*known, *named[key]}))
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), spans, type=pa.list_(span)),
                pa.array(items, pa.list_(pa.string()))], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    scan.__annotations__ = {"texts": pa.Array, "earlier": pa.Array, "return": pa.Array}
    return docs.withColumn(name, F.arrow_udf(scan, SCHEMA)(F.col("text"), F.col(name)))


def contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, part: int = PART) -> DataFrame:
    """``docs`` with a last column (``benchmark``, by :func:`free_name`), a struct of ``n_words``,
    ``spans`` (``start, length``, in words from 0) inside windows of ``benchmark`` (``item_id``, ``text``),
    and ``items``, the sorted ids of the items that those windows are from, as text.

    Null texts have no words; an item without any is never found, and one without an id marks words but
    isn't listed. Rows are judged one by one, so repeated rows get equal results. ``part``: how many
    characters of the benchmark are searched for at once.
    """
    name = free_name(docs, "benchmark")
    texts = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").filter("length(text) > 0")
    parts = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // part))
    found = docs.withColumn(name, F.from_json(F.lit('{"spans": [], "items": []}'), SCHEMA))
    for k in range(parts):
        if k:
            found = stored(found, "benchmark")
        own = texts.filter(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == k).distinct().toArrow().combine_chunks()
        found = _scanned(found, name, index(own.column("name").to_pylist(), own.column("text"), n))
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a passage of ``benchmark``, with their columns unchanged."""
    found = contaminated(docs, benchmark)
    return found.filter(F.size(F.col(found.columns[-1]).spans) == 0).select(*docs.columns)


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the passages of ``benchmark`` cut from ``text``; all else stays as it is."""
    found = contaminated(docs, benchmark)

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for i, own in enumerate(spans.to_pylist()):
            if not own:
                rows.append(texts[i].as_py())
                continue
            text = next(slices(texts.slice(i, 1)))
            w, keep = words(plain(text)), np.ones(len(text.data), bool)
            for s in own:
                keep[w.start[s["start"]]:w.end[s["start"] + s["length"] - 1]] = False
            rows.append(text.data[keep].tobytes().decode())
        return pa.array(rows, pa.string())

    cut.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    return found.withColumn("text", F.arrow_udf(cut, "string")(F.col("text"), F.col(found.columns[-1]).spans)).select(*docs.columns)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = contaminated(read(spark, base_dir, "documents").select("doc_id", "text"), read(spark, base_dir, "benchmark"))
    hit = F.aggregate("benchmark.spans", F.lit(0).cast("bigint"), lambda n, s: n + s.length)
    return (found.select("doc_id", "benchmark.n_words", hit.alias("n_hit"), F.size("benchmark.items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
