"""Benchmark passages in documents against a plain search. All texts are made up for these tests."""

import random
import re
from collections import defaultdict

import pytest

from stormgauge.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def said(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(3)
    own = lambda n: " ".join(r.choice(["Ab", "cd-", "é", "9", "f.", "G"]) + str(r.randrange(60)) for _ in range(n))
    items = [(i, own(25)) for i in range(20)] + [(20, "Yes!"), (21, "two WORDS"), (22, None), (23, "..."), (None, own(12)), (25, own(10))]
    items += [(26, items[3][1]), (3, items[3][1])]
    docs = [(i, f"{own(30)} {items[i % 20][1][:r.randrange(40, 100)]} {own(5)}", "x") for i in range(40)]
    docs += [(40, None, "x"), (41, "", "x"), (42, "— yes?", "x"), (43, "Two, words: " + items[24][1], None), (44, own(3000), "x"), (1, docs[1][1], "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, benchmark string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("part", [decontamination.PART, 300])
def test_hits_equal_a_plain_search(tables, part):
    docs, benchmark = tables
    windows = defaultdict(set)
    for item, text in benchmark.collect():
        w = said(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + 10])].add(item)
    hits = 0
    for doc_id, text, _, found in decontamination.contaminated(docs, benchmark, part=part).collect():
        w, hit, items = said(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    items |= own
        assert found.n_words == len(w) and found["items"] == sorted(str(i) for i in items if i is not None)
        assert [i for s in found.spans for i in range(s.start, s.start + s.length)] == sorted(hit)
        hits += len(hit)
    assert hits > 200


def test_passages_or_documents_go(spark):
    passage = "One two, three four five. Six seven eight nine ten ELEVEN"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Before. {passage.lower()}! After."), (2, "Left alone, one two"), (3, None)], "doc_id long, text string")
    assert {tuple(r) for r in decontamination.without_passages(docs, benchmark).collect()} == {
        (1, "Before. ! After."), (2, "Left alone, one two"), (3, None)}
    assert {r.doc_id for r in decontamination.clean_documents(docs, benchmark).collect()} == {2, 3}
    assert decontamination.clean_documents(docs, benchmark.limit(0)).count() == 3
    assert decontamination.clean_documents(docs.limit(0), benchmark).count() == 0
