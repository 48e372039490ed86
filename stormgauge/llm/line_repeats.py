"""Removing passages that stand in more than one place of a corpus, by windows of a few lines.

Three or more consecutive lines with ten words or more form a window. Of windows with the same words,
the first, by document id and position, stays; what later ones cover is removed together.

Line breaks and ends of sentences cut a text into lines, and long lines are cut into parts of up to eight
words, at places that depend on the words nearby only. So the same words are cut alike wherever they
stand, and any 50 words hold a whole window, also inside a single sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import free_name, read, stored
from stormgauge.llm.words import BASE, Text, Words, mix, slices, words

LINES = 3
#: Fewer words are idiom, not a passage. Windows over short lines take in more lines to have as many.
MIN_WORDS = 10
#: The most words in a part of a line. With 8, the cuts inside any 50 words enclose a whole window.
PART = 8


def _cuts(w: Words, line: np.ndarray) -> np.ndarray:
    """Which words have the smallest hash of any :data:`PART` consecutive words of their line."""
    if len(w.hash) < PART:
        return np.zeros(len(w.hash), bool)
    least = w.hash
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    most = np.pad(np.where(line[:len(least)] == line[PART - 1:], least, np.uint64(0)), PART - 1)
    for step in (1, 2, 4):
        most = np.maximum(most[:-step], most[step:])
    return most == w.hash


def parts(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """First byte of each part of a line, its first word's number and its line's, and all words."""
    data, offsets = text
    w = words(text)
    if not len(w.start):
        return w.start, w.start, w.start, w
    stop = np.isin(data[w.end - 1], np.frombuffer(b".!?", np.uint8))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    new = np.append(True, stop[:-1] | (w.text[1:] != w.text[:-1]) | (breaks[w.start[1:]] > breaks[w.end[:-1]]))
    line = np.cumsum(new)
    first = np.flatnonzero(new | _cuts(w, line))
    return w.start[first], first, line[first], w


def repeat_windows(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and place of each window. A place is 16 times the first part (from 0 in its
    text) plus the number of parts. A text of fewer than three parts has one window of all of them."""
    _, first, _, w = parts(text)
    if not len(first):
        return np.zeros(0, np.uint64), first, first
    owner = w.text[first]
    edge = np.append(first, len(w.hash))
    begins = np.searchsorted(owner, owner)  # the first part of each part's text
    ends = np.searchsorted(owner, owner, "right")
    at = np.arange(len(first))
    # The shortest window from each part on, and the shortest up to each part, where that's another one:
    # together they reach both ends of a passage.
    after = np.maximum(at + LINES, np.searchsorted(edge, edge[at] + MIN_WORDS))
    before = np.minimum(at + 1 - LINES, np.searchsorted(edge, edge[at + 1] - MIN_WORDS, "right") - 1)
    short = (at == begins) & (ends - begins < LINES) & (edge[ends] - edge[begins] >= MIN_WORDS)
    forward, back = after <= ends, before >= begins
    back[back] = after[before[back]] != at[back] + 1
    a = np.concatenate([at[forward], before[back], at[short]])
    b = np.concatenate([after[forward], at[back] + 1, ends[short]])

    powers = np.full(len(w.hash), BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hash * np.multiply.accumulate(powers))])
    inverse = np.full(len(w.hash), pow(BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    return mix((sums[edge[b]] - sums[edge[a]]) * inverse[edge[a]]), owner[a], (a - begins[a]) * 16 + b - a


def _windows(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for text in slices(batch.column(1)):
                h, owner, place = repeat_windows(text)
                yield pa.record_batch({"hash": pa.array(h.view(np.int64)), "id": pa.array(ids[at + owner]), "place": pa.array(place, pa.int64())})
                at += len(text.offsets) - 1

    return docs.mapInArrow(run, "hash bigint, id bigint, place bigint")


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a range of sorted windows: those with the same words as the one before, and, as ``edge``, the
    first and the last one, as their words may go on in the next range."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
        before = np.concatenate([rows[:, :1] if last is None else last, rows[:, :-1]], 1)
        # A row equal in all is the same window of a document that is there twice.
        again = (rows[0] == before[0]) & (rows != before).any(0)
        yield _rows(rows[:, again], False)
        if last is None:
            yield _rows(rows[:, :1], True)
        last = rows[:, -1:]
    if last is not None:
        yield _rows(last, True)


def _rows(rows: np.ndarray, edge: bool) -> pa.RecordBatch:
    return pa.record_batch({"hash": pa.array(rows[0]), "id": pa.array(rows[1]), "place": pa.array(rows[2]),
                            "edge": pa.array(np.full(rows.shape[1], edge))})


def _repeats(docs: DataFrame) -> DataFrame:
    """``id, place`` of all windows but the first of those with the same words. Windows are sorted over all
    tasks, so each is shuffled once and a very common one is split between tasks."""
    order = ["hash", "id", "place"]
    found = stored(_windows(docs).repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_later, "hash bigint, id bigint, place bigint, edge boolean"), "repeats")
    edges = found.filter("edge")
    first = edges.groupBy("hash").agg(F.min(F.struct("id", "place")).alias("first"))
    across = edges.join(first, "hash").filter("id != first.id or place != first.place")
    return found.filter("not edge").select("id", "place").union(across.select("id", "place"))


def _cut(text: Text, places: np.ndarray) -> tuple[bytes, int]:
    """A slice of one text without the windows at ``places``, and how many lines lost words."""
    start, _, line, _ = parts(text)
    depth = np.zeros(len(start) + 1, np.int64)
    np.add.at(depth, np.minimum(places >> 4, len(start)), 1)
    np.add.at(depth, np.minimum((places >> 4) + (places & 15), len(start)), -1)
    covered = np.cumsum(depth)[:-1] > 0
    keep = np.repeat(np.append(True, ~covered), np.diff(np.concatenate([[0], start, [len(text.data)]])))
    return text.data[keep].tobytes(), len(np.unique(line[covered]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``, and a last column, the
    number of lines that lost words (``lines_removed``, by :func:`free_name`).

    A text loses nothing else; one that consists of repeats becomes empty. Null texts stay null. Rows
    without an id take no part and stay as they are; rows that repeat an id are the same document, and
    each keeps what is first in it.
    """
    known = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("id"), "text")
    name, key = free_name(docs, "lines_removed"), free_name(docs, "id_of_lines")
    places = _repeats(known).groupBy(F.col("id").alias(key)).agg(F.collect_set("place").alias(name))

    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for i, own in enumerate(places):
            if not own.is_valid or not texts[i].is_valid:
                rows.append({"text": texts[i].as_py(), "lines": 0})
                continue
            left, count = _cut(next(slices(texts.slice(i, 1))), np.array(own.as_py()))
            rows.append({"text": left.decode().rstrip(), "lines": count})
        return pa.array(rows, pa.struct({"text": pa.string(), "lines": pa.int64()}))

    cut.__annotations__ = {"texts": pa.Array, "places": pa.Array, "return": pa.Array}
    made = F.arrow_udf(cut, "text string, lines bigint")(F.col("text"), F.col(name))
    joined = docs.join(places, docs.doc_id == places[key], "left").withColumn(name, made)
    return joined.withColumn("text", F.col(name).text).withColumn(name, F.col(name).lines).select(*docs.columns, name)


def fresh_documents(docs: DataFrame, least: int = 1) -> DataFrame:
    """``docs`` without later occurrences of repeated passages. Documents that lost some and have fewer than
    ``least`` words left go; ``n_chars``, where there is such a column, follows the text."""
    found = without_repeats(docs)
    removed = F.col(found.columns[-1])
    kept = found.filter((removed == 0) | (F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= least))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(removed > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines lost words."""
    return without_repeats(read(spark, base_dir, "documents").select("doc_id", "text"))
