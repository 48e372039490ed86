"""Periodic runs of words: passages that repeat themselves at once, like a phrase said five times.

A run is a stretch of words in which words a period apart are the same, for at least two periods, and
which no neighbouring word continues. On the diagonal of a lag, where a text is laid over itself shifted
by so many words, a run is an unbroken match as long as the run without its first period.

Short lags are followed word by word. A longer lag needs a longer match, so its diagonals are opened only
where a whole block of words occurred before, at a distance that suits the block's length; running sums
then tell how far each match reaches. Blocks inside a run already found are skipped. So the work stays
near the number of words, also for a text that says one word a million times, whose pairs of equal words
would be countless.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgauge.llm.subwords import take
from stormgauge.llm.tables import free_name
from stormgauge.llm.words import BASE, Stretches, Text, Words, mix, slices, words

#: Shorter runs are figures of speech.
MIN_WORDS = 12
#: Words in the shortest blocks; lags under twice as many are followed word by word.
BLOCK = 4


class Runs(NamedTuple):
    """One entry per run: its text, first word in that text, words, and period."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _short(seq: np.ndarray, least: int) -> list[np.ndarray]:
    """Runs with periods below twice the shortest block, as rows of start, length, period."""
    found = []
    for lag in range(1, min(2 * BLOCK, len(seq))):
        same = np.concatenate([[False], seq[lag:] == seq[:-lag], [False]])
        edge = np.flatnonzero(same[1:] != same[:-1])
        start, match = edge[::2], edge[1::2] - edge[::2]
        good = match >= max(least - lag, lag)
        found.append(np.stack([start[good], match[good] + lag, np.full(good.sum(), lag)]))
    return found


def _seeds(hashes: np.ndarray, size: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occurred from two to four times ``size`` words earlier: where they
    begin, and where they did. Blocks deep inside a known run of a short period are left out."""
    blocks = np.arange(0, len(hashes), size)
    start, length, period = known[:, (known[2] <= size) & (known[1] > 5 * size)]
    depth = np.zeros(len(hashes) + 5 * size + 1, np.int64)
    np.add.at(depth, start + 4 * size, 1)
    np.add.at(depth, start + length - size + 1, -1)
    blocks = blocks[np.cumsum(depth)[blocks] == 0]
    held = np.zeros(1 << 20, bool)
    held[hashes[blocks] >> np.uint64(44)] = True
    near = np.flatnonzero(held[hashes >> np.uint64(44)])
    kinds, group = np.unique(hashes[near], return_inverse=True)
    place = np.sort(group * len(hashes) + near)
    own = np.searchsorted(kinds, hashes[blocks]) * len(hashes)
    low = np.searchsorted(place, own + np.maximum(blocks - 4 * size + 1, 0))
    high = np.maximum(np.searchsorted(place, own + blocks - 2 * size, "right"), low)
    high[blocks < 2 * size] = low[blocks < 2 * size]
    each = np.repeat(np.arange(len(blocks)), high - low)
    return blocks[each], take(place, low, high - low, np.arange(len(blocks))) % len(hashes)


def _reach(sums: Stretches, a: np.ndarray, b: np.ndarray, most: int, ahead: bool) -> np.ndarray:
    """How many words from ``a`` on (or before it) are the same as those at ``b``, which is earlier."""
    far, n = np.zeros(len(a), np.int64), len(sums.sums) - 1
    step = 1 << most.bit_length()
    while step:
        x, y = (a + far, b + far) if ahead else (a - far - step, b - far - step)
        fits = np.flatnonzero((x + step <= n) & (y >= 0))
        fits = fits[sums(x[fits], x[fits] + step) == sums(y[fits], y[fits] + step)]
        far[fits] += step
        step >>= 1
    return far


def runs(w: Words, texts: int, least: int = MIN_WORDS) -> Runs:
    """All runs of at least ``least`` words in each of a slice's ``texts``, by text, start and period."""
    count = np.bincount(w.text, minlength=texts)
    longest = int(count.max(initial=0))
    # One sequence with a word of its own after each text, so that nothing matches across texts.
    seq = mix((np.arange(len(w.hash) + texts, dtype=np.uint64) + np.uint64(1)) * np.uint64(BASE))
    seq[np.arange(len(w.hash)) + w.text] = w.hash
    found = np.concatenate([np.zeros((3, 0), np.int64), *_short(seq, least)], 1)
    sums, size = Stretches(seq), BLOCK
    while 4 * size <= longest:
        at = np.arange(len(seq) - size + 1)
        a, b = _seeds(sums(at, at + size), size, found)
        start = b - _reach(sums, a, b, longest, False)
        end = a + _reach(sums, a, b, longest, True)
        good = end - start >= np.maximum(least, 2 * (a - b))
        new = np.stack([start, end - start, a - b])[:, good]
        found = np.concatenate([found, np.unique(new, axis=1)], 1)
        size *= 2
    # Of one stretch the smallest period counts; it also has the period's multiples.
    found = found[:, np.lexsort((found[2], found[1], found[0]))]
    start, length, period = found[:, np.append(True, (np.diff(found[:2]) != 0).any(0))[:found.shape[1]]]
    border = np.cumsum(count + 1)
    text = np.searchsorted(border, start, "right")
    start = start - (border - count - 1)[text]
    order = np.lexsort((period, start, text))
    return Runs(text[order], start[order], length[order], period[order])


def _collapsed(text: Text, w: Words, found: Runs) -> list[bytes]:
    """Each text's words, joined by a space, without those after the first period of any run."""
    begin = np.searchsorted(w.text, found.text) + found.start
    depth = np.zeros(len(w.hash) + 1, np.int64)
    np.add.at(depth, begin + found.period, 1)
    np.add.at(depth, begin + found.length, -1)
    keep = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
    size = w.end[keep] - w.start[keep] + 1
    joined = take(np.append(text.data, np.uint8(32)), w.start[keep], size, np.arange(len(keep)))
    edge = np.concatenate([[0], np.cumsum(size)])
    joined[edge[1:] - 1] = 32
    raw, edge = joined.tobytes(), edge[np.searchsorted(w.text[keep], np.arange(len(text.offsets)))].tolist()
    return [raw[a:max(a, b - 1)] for a, b in zip(edge[:-1], edge[1:])]


def with_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """``docs`` with a last column (``runs``, by :func:`free_name`), a struct of ``n_words``, the ``runs``
    of at least ``least`` words by start and period, as ``start, length, period`` in words from 0, and
    ``collapsed``: the words joined by one space, each run cut to its first period.

    A null or blank text has no words, no runs and an empty ``collapsed``. Rows are judged one by one, so
    repeated rows get equal results, and other columns are left as they are.
    """
    run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
    kind = pa.struct({"n_words": pa.int64(), "runs": pa.list_(run), "collapsed": pa.string()})

    def find(column: pa.Array) -> pa.Array:
        parts = []
        for text in slices(column):
            w, n = words(text), len(text.offsets) - 1
            found = runs(w, n, least)
            edges = pa.array(np.searchsorted(found.text, np.arange(n + 1)), pa.int32())
            rows = pa.StructArray.from_arrays([pa.array(x) for x in found[1:]], fields=list(run))
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.bincount(w.text, minlength=n)), pa.ListArray.from_arrays(edges, rows, type=pa.list_(run)),
                pa.array(_collapsed(text, w, found), pa.binary()).cast(pa.string())], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    find.__annotations__ = {"column": pa.Array, "return": pa.Array}
    schema = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.withColumn(free_name(docs, "runs"), F.arrow_udf(find, schema)("text"))


def digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) the number of runs, the longest one (of equal ones the
    first, then that of the smallest period; without runs null), how often it says its period, in
    thousandths, and digests of all runs and of the text with its runs collapsed."""
    found = with_runs(docs.select("doc_id", "text")).select("doc_id", "runs.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return found.withColumn("best", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"),
        "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
