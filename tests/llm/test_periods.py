"""Periodic runs against a walk along every diagonal of a text."""

import random

import pyarrow as pa
import pytest

from stormgauge.llm import periods
from stormgauge.llm.words import slices, words


def every_run(text: list[str], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(text) // 2 + 1):
        i = lag
        while i < len(text):
            j = i
            while j < len(text) and text[j] == text[j - lag]:
                j += 1
            if j - i + lag >= max(least, 2 * lag):
                found.setdefault((i - lag, j - i + lag), lag)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def repeating(r: random.Random) -> list[str]:
    """Words of a small vocabulary, so that runs are many, often with a part that repeats itself."""
    kinds, n = r.choice([1, 2, 2, 3, 200]), r.choice([0, 1, 5, 30, 100, 300])
    text = [str(r.randrange(kinds)) for _ in range(n)]
    if n and r.random() < 0.6:
        first = r.randrange(n)
        period = 1 + (n - first) // r.randint(2, 10)
        text = text[:first] + [text[first + i % period] for i in range(n - first)]
    return text


@pytest.mark.parametrize("least", [2, 7, periods.MIN_WORDS])
def test_runs_equal_every_diagonal(least):
    r, total = random.Random(least), 0
    for _ in range(20):
        texts = [repeating(r) for _ in range(20)]
        column = pa.array([" ".join(t) for t in texts])
        found = [periods.runs(words(s), len(texts), least) for s in slices(column)][0]
        for i, text in enumerate(texts):
            got = [tuple(map(int, run)) for t, *run in zip(*found) if t == i]
            assert got == every_run(text, least)
            total += len(got)
    assert total > 200


def test_a_long_text_of_one_word_is_one_run():
    text = next(slices(pa.array(["no " * 200_000])))
    assert [x.tolist() for x in periods.runs(words(text), 1)] == [[0], [0], [200_000], [1]]


def test_rows_keep_their_columns_and_lose_later_periods(spark):
    rows = [(1, "a  " + "b c\n" * 6 + "d", "x"), (1, "a  " + "b c\n" * 6 + "d", "x"), (None, None, None), (2, " \t", "y"), (3, "no runs here", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periods.with_runs(table)
    assert got.columns == ["doc_id", "text", "runs", "_runs"]
    got = sorted((tuple(r[:3]), r[3].n_words, [tuple(x) for x in r[3].runs], r[3].collapsed) for r in got.collect() if r.doc_id)
    assert got == [(rows[0], 14, [(1, 12, 2)], "a b c d"), (rows[0], 14, [(1, 12, 2)], "a b c d"), (rows[3], 0, [], ""), (rows[4], 3, [], "no runs here")]
    none = {r.doc_id: r for r in periods.digests(table).collect()}[None]
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert periods.digests(table.limit(0)).count() == 0
