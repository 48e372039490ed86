"""Quality rules: reject documents that are very short or repeat themselves.

The measure is repetition coverage: the share of a document's word characters that lie inside word
n-grams, of several lengths, or inside lines that occur more than once in the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import free_name, read
from stormgauge.llm.words import BASE, Text, is_blank, mix, slices, span_hashes, windows, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Largest share of word characters inside repeated n-grams of so many words.
MAX_COVERAGE = {5: 0.30, 7: 0.26, 10: 0.22}
#: Largest share of word characters inside lines that stand elsewhere in the document too.
MAX_LINE_COVERAGE = 0.30
#: Largest number of symbols (#*$%&|<>) for each word.
MAX_SYMBOLS_PER_WORD = 0.25

FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "line_coverage": pa.float64(),
    **{f"coverage_{n}": pa.float64() for n in MAX_COVERAGE},
}
SCHEMA = ", ".join(f"{k} {'bigint' if t == pa.int64() else 'double'}" for k, t in FIELDS.items())


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first of their kind."""
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    same = ranked[1:] == ranked[:-1]
    again, twice = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, again


def _measure(text: Text) -> dict[str, np.ndarray]:
    data, offsets = text
    docs = len(offsets) - 1
    w = words(text)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    in_word = ~is_blank(data) & ((data & 0xC0) != 0x80)  # one byte of each character
    letters = np.concatenate([[0], np.cumsum(in_word)])
    length = letters[w.end] - letters[w.start]
    n_words, chars = np.bincount(w.text, minlength=docs), total(in_word)

    def covered(n: int) -> np.ndarray:
        h, at = windows(w, n)
        twice, _ = _repeated(mix(h ^ (w.text[at].astype(np.uint64) * np.uint64(BASE))))
        edge = np.zeros(len(w.hash) + 1, np.int64)
        np.add.at(edge, at[twice], 1)
        np.add.at(edge, at[twice] + n, -1)
        return np.cumsum(edge[:-1]) > 0

    by_doc = lambda flags, weight: np.bincount(w.text[flags], weight[flags], docs)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first[1:] |= data == 10
    start = np.flatnonzero(first[:-1])
    end = np.append(start[1:], len(data))
    end = np.where((end > start) & (data[np.maximum(end, 1) - 1] == 10), end - 1, end) if len(start) else end[:0]
    filled = letters[end] > letters[start]
    start, end = start[filled], end[filled]
    owner = np.searchsorted(offsets, start, "right") - 1
    twice, again = _repeated(mix(span_hashes(data, start, end) ^ (owner.astype(np.uint64) * np.uint64(BASE))))
    share = lambda part: part / np.maximum(chars, 1)
    return {
        "n_words": n_words, "word_chars": chars, "n_symbols": total(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))),
        "n_dup_lines": np.bincount(owner[again], minlength=docs),
        "n_repeat_words": by_doc(covered(3), np.ones(len(length))).astype(np.int64),
        "line_coverage": share(np.bincount(owner[twice], (letters[end] - letters[start])[twice], docs)),
        **{f"coverage_{n}": share(by_doc(covered(n), length)) for n in MAX_COVERAGE},
    }


def measure(text: pa.Array) -> pa.Array:
    """A struct of :data:`FIELDS` for each text."""
    parts = [_measure(t) for t in slices(text)]
    columns = [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], t) for k, t in FIELDS.items()]
    return pa.StructArray.from_arrays(columns, names=list(FIELDS))


def verdicts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column of measures and verdicts, named by :func:`free_name`
    (``quality``): those of :data:`FIELDS`, ``base_failed`` and ``kept``.

    A null text counts as empty and fails, as does one of fewer than :data:`MIN_WORDS` words. Rows are
    judged one by one: repeated rows get equal verdicts, and other columns are left as they are.
    """
    name = free_name(docs, "quality")

    def _quality(texts: pa.Array) -> pa.Array:
        return measure(texts)

    _quality.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    q = F.col(name)
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEAT_PERCENT * q.n_words)
    fits = (q.line_coverage <= MAX_LINE_COVERAGE) & (q.n_symbols <= MAX_SYMBOLS_PER_WORD * q.n_words)
    for n, most in MAX_COVERAGE.items():
        fits &= q[f"coverage_{n}"] <= most
    return (docs.withColumn(name, F.arrow_udf(_quality, SCHEMA)(F.col(text)))
            .withColumn(name, q.withField("base_failed", failed).withField("kept", ~failed & fits)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    judged = verdicts(docs)
    return judged.filter(F.col(judged.columns[-1]).kept).select(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = verdicts(read(spark, base_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")
