"""Licence templates and URL models against plain walks over every place and every character."""

import math
import random

from stormgauge.llm import licences, urls

TEMPLATES = [("a", "alpha beta", "Under alpha beta, gamma; delta epsilon"), ("b", "delta", "delta zeta eta delta alpha"), ("c", "omega", "omega")]


def test_licences_equal_a_search_at_every_place(spark):
    r = random.Random(4)
    words = "under alpha beta gamma delta epsilon zeta eta omega of the".split()
    texts = [" ".join(r.choices(words, weights=[3] * 9 + [9] * 2, k=r.randrange(60))) for _ in range(60)]
    texts += [f"{r.choice(texts[:60])} {t[2].upper()}! {r.choice(texts[:60])}" for t in TEMPLATES * 5] + [None, "", " - "]
    total, split = len(texts), [licences.template_words(t or "") for t in texts]
    counts = {w: sum(w in t for t in split) for w in words}
    index = licences.rare_word_index(TEMPLATES, total, counts)
    got = licences.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TEMPLATES).collect()
    for x in got:
        text, best = split[x.doc_id], {}
        for number, (label, key, _) in enumerate(TEMPLATES):
            own = [(w, place, gain) for w, found in index.items() for n, place, gain in found if n == number]
            score = max((sum(g for w, p, g in own if 0 <= at + p < len(text) and text[at + p] == w) for at in range(-9, len(text))), default=0)
            if score >= licences.AGREEMENT and f" {key} " in f" {' '.join(text)} ":
                best[label] = max(score, best.get(label, 0))
        assert x.labels == ",".join(sorted(best)) and abs(x.score - max(best.values(), default=0)) < 1e-9
    assert {label for x in got for label in x.labels.split(",")} == {"", "a", "b", "c"}


def test_usual_notices_get_their_labels(spark):
    rows = [(i, f"Some text before. {text}. And after it.") for i, (_, _, text) in enumerate(licences.TEMPLATES)] + [(99, "A plain text about the software")]
    got = {x.doc_id: x.labels.split(",") for x in licences.scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(label in got[i] for i, (label, _, _) in enumerate(licences.TEMPLATES)) and got[99] == [""]


def test_url_scores_equal_a_walk_over_every_character(spark):
    r = random.Random(6)
    name = lambda: "".join(r.choices("abc-0", k=r.randrange(1, 9)))
    shapes = ["^" * urls.LONGEST + name() + ".x/" + name() + "^" for _ in range(120)]
    rows = [(s, r.choice(["allow", "allow", "block", None])) for s in shapes for _ in range(r.choice([1, 1, 3]))]
    got = urls.url_scores(spark.createDataFrame(rows, "shape string, decided string")).collect()
    held = {x.shape for x in got if x.held}
    seen = {}
    for shape, decided in rows:
        for end in range(urls.LONGEST, len(shape) if shape not in held else 0):
            for n in range(urls.LONGEST + 1):
                for part in (shape[end - n:end + 1], (shape[end - n:end],)):  # the character in its context, and the context
                    seen[decided, part] = seen.get((decided, part), 0) + 1
    assert len(got) == len(set(shapes)) and 0 < len(held) < len(got)
    for x in got:
        gains = []
        for end in range(urls.LONGEST, len(x.shape)):
            chance = {"allow": 1 / len(urls.ALPHABET), "block": 1 / len(urls.ALPHABET)}
            for side in chance:
                for n in range(urls.LONGEST + 1):
                    gram, context = seen.get((side, x.shape[end - n:end + 1]), 0), seen.get((side, (x.shape[end - n:end],)), 0)
                    chance[side] = (gram + urls.SMOOTHING * chance[side]) / (context + urls.SMOOTHING)
            gains.append(math.log(chance["allow"] / chance["block"]))
        assert abs(x.score - sum(gains) / len(gains)) < 1e-9


def test_undecided_urls_follow_the_examples_like_them(spark):
    r = random.Random(7)
    word = lambda: r.choice(["river", "weather", "garden", "bridge"])
    spam = lambda: r.choice(["casino", "poker", "jackpot"])
    rules = {"good.com/": "allow", "bad.com/": "block"}
    rows = [(i, f"https://{'good' if i % 2 else 'bad'}.com/p?topic={word() if i % 2 else spam()}-{word() if i % 2 else spam()}") for i in range(400)]
    rows += [(1000 + i, f"https://other.org/p?topic={word() if i % 2 else spam()}-{word() if i % 2 else spam()}") for i in range(100)]
    got = {x.page_id: x.verdict for x in urls.judged(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert sum(got[1000 + i] == ("allow" if i % 2 else "block") for i in range(100)) >= 95
