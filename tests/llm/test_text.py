"""The training-text operators against plain Python versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stormgauge.llm import (byte_pairs, chats, licences, line_repeats, near_copies, neighbours, packing, quality,
                            subwords, toxicity, urls)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "Ein Wort  mehr hier　und   da\n\n", "a" * 3000, "<|endoftext|> it's 123", "👍🏽 漢字"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice("abcdefgh") + r.choice("aeiou") + r.choice("lmnrst") * r.randint(1, 2) + r.choice(["", "o", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, exact and near copies, a row that occurs twice, one without an id, a clashing column."""
    base = prose(1, 200).split()
    texts = [*ODD, *(prose(i, 40 * i) for i in range(2, 8)), *([" ".join(base)] * 3)]
    for i in range(0, 60, 3):
        texts.append(" ".join([*base[:i], "changed", *base[i + 1:]]))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(9, texts[9], "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(docs, n, percent):
    sets = {}
    for i, t in texts_of(docs).items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_copies.near_copies(docs, n, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        (i, len(s), root[i]) for i, s in sets.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_a_very_common_n_gram_links_all_its_texts():
    r = np.random.default_rng(1)
    n, batch = 15_000, 10_000
    wide = r.integers(-2**63, 2**63 - 1, (2, n + 2))
    wide[:, n - 1] = wide[:, 5]  # near copies, far apart
    element = np.array([7] * n + [8] * 2)
    rows = [element, np.arange(n + 2), np.full(n + 2, 100), *wide]
    batches = [pa.record_batch([pa.array(x[i:i + batch]) for x in rows], list("egnlh")) for i in range(0, n + 2, batch)]
    links = pa.Table.from_batches(near_copies._candidate_links(80)(iter(batches)))
    label = near_copies._connect(n + 2, links["a"].to_numpy(), links["b"].to_numpy())
    assert label[n - 1] == label[5] and label[n] == n and label[n + 1] == n + 1


def test_one_document_of_each_group_stays(docs):
    kept = near_copies.one_of_each(docs)
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert [i for i in ids if i >= len(ODD) + 6] == [len(ODD) + 6]


def test_later_passages_go(spark):
    passage = "First line of the shared passage here.\nSecond line with more words.\nThird line ends the passage now."
    rows = [(1, f"Own words one.\n{passage}"), (2, f"Own words two.\n{passage}\nA last line."), (3, passage), (4, None), (None, passage)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Own words two.\nA last line.", 3), 3: ("", 3), 4: (None, 0), None: (passage, 0)}


def test_long_passages_go_wherever_they_begin(spark):
    def own(seed, n):
        return " ".join(f"w{random.Random(f'{seed} {i}').randrange(10**6)}" for i in range(n))

    rows = []
    for i in range(0, 200, 2):  # inside one sentence, between different words
        rows += [(i, f"{own(f'a{i}', 9)} {own(i, 50)} {own(f'b{i}', 9)}"), (i + 1, f"{own(f'c{i}', 12)} {own(i, 50)} {own(f'd{i}', 7)}")]
    short = "\n".join(own("short", 60).split())  # a word a line
    rows += [(200, f"Begin.\n{short}\nEnd."), (201, f"Another begin.\n{short}\nAnother end.")]
    got = {r.doc_id: r.text for r in line_repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(0, 200, 2):
        left = got[i + 1].split()
        assert got[i] == rows[i][1] and len(left) <= 78 - 20
        assert left[:12] == rows[i + 1][1].split()[:12] and left[-7:] == rows[i + 1][1].split()[-7:]
    assert got[200] == rows[200][1] and got[201] == "Another begin.\nAnother end."


def test_quality_measures(docs):
    for r in quality.verdicts(docs).select("doc_id", "text", "_quality.*").collect():
        w = WORD.findall(r.text or "")
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w)) and not (r.base_failed and r.kept)


def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_str(packing._tokenizer(None))
    pieces = packing.pack(docs.filter("doc_id != 9"), packing._tokenizer(None), length=64).collect()
    for i, text in texts_of(docs).items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        if i != 9:
            ids = [x for p in own for x in p.ids]
            assert ids == [*coder.encode(text, add_special_tokens=False).ids, 1]
            assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, np.uint32).tobytes()) for p in own)
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in by_sequence.values())


def test_byte_pairs_equal_the_library_and_decode(docs):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.FILE))
    coder = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts, ids = texts_of(docs), byte_pairs.encoded(docs.filter("doc_id is not null"), ranks)
    assert all(r.ids == coder.encode_ordinary(texts[r.doc_id]) for r in ids.collect())
    assert all(r.content == texts[r.doc_id].encode() for r in byte_pairs.decoded(ids, ranks).collect())


def test_toxicity_on_held_out_documents(spark):
    # Made-up words stand for insults.
    rows = [(i, prose(i, 60) + (" zonk grumph" if i % 3 == 0 else ""), int(i % 5 > 0), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    models = toxicity.train(table.select("doc_id", "text"), table.drop("text").filter("doc_id < 300"))
    held = toxicity.scored(table.filter("doc_id >= 300"), models).select("toxic", "toxicity.toxic").toDF("truth", "p").collect()
    assert np.mean([(r.p >= toxicity.THRESHOLD) == r.truth for r in held]) > 0.97


def test_toxicity_needs_labels_of_the_documents_themselves(spark):
    # Made-up words stand for insults.
    rows = [(i, prose(i, 60) + (" zonk grumph" if i % 3 == 0 else ""), int(i % 5 > 0), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.drop("text")
    others = spark.range(1000, 200_000).selectExpr("id as doc_id", "1 as quality", "int(id % 2) as toxic")
    assert toxicity.civil_documents(docs, labels.union(others)).count() == 200
    assert toxicity.civil_documents(docs, others).count() == 300
    assert toxicity.civil_documents(docs, labels.limit(0)).count() == 300
    assert toxicity.civil_documents(docs, labels.filter("doc_id < 7")).count() == 300


def test_a_tokenizer_memo_forgets_long_stretches():
    asked = []
    coder = subwords.encoder(subwords.by_spaces, lambda keys: asked.extend(keys) or [b"\0\0\0\0"] * len(keys))
    for _ in range(2):
        list(coder(pa.array(["short " + "漢字" * 1000])))
    assert sorted(len(k) for k in asked) == [5, 6001, 6001]


def test_what_little_is_left_of_a_document_goes(spark):
    passage = "First line of the shared passage here.\nSecond line with more words.\nThird line ends the passage now."
    docs = spark.createDataFrame([(1, passage), (2, f"Own words.\n{passage}"), (3, f"{prose(1, 60)}\n{passage}"), (4, "few")], "doc_id long, text string")
    assert sorted(r.doc_id for r in line_repeats.fresh_documents(docs, 50).collect()) == [1, 3, 4]
    assert sorted(r.doc_id for r in line_repeats.fresh_documents(docs).collect()) == [1, 2, 3, 4]


def test_neighbours_reach_the_recall(spark):
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(r.normal(size=(900, 8)))]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, rows[5][1]), (904, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    good = np.array([v for _, v in rows[:900]] + [rows[5][1]] * 2)
    ids = np.array([*range(900), 903, 904])
    for slack, least in ((1.0, 1.0), (neighbours.SLACK, 0.9)):
        got = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), slack=slack).collect()
        hits = 0
        for q in range(0, 900, 20):
            order = [i for i in ids[np.lexsort((ids, -np.round(good @ good[q], 12)))] if i != q][:20]
            hits += len(set(order) & {x.vec_id for x in got if x.query_id == q})
        assert hits / (45 * 20) >= least


def test_url_rules_and_parts(spark):
    rows = [(1, "https://A.Example.com/en/1?x"), (2, "http://www.example.com/en/2#t"), (3, "https://x.net/fr/"), (4, None),
            (5, "no url"), (6, "ftp://notcom/"), (7, "https://a.com"), (8, "https://other.org/a")]
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judged(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got == {1: ("a.example.com", "/en/1", "example.com/en/"), 2: ("www.example.com", "/en/2", "www.example.com/en/"),
                   3: ("x.net", "/fr/", "net/fr/"), 4: ("", "", None), 5: ("", "", None), 6: ("notcom", "/", None),
                   7: ("a.com", "", None), 8: ("other.org", "/a", None)}


def test_every_character_of_a_url_counts(spark):
    rows = [(i, f"https://{prose(i, 2).replace(' ', '')}.{'com' if i % 2 else 'net/fr'}/a!b") for i in range(100)]
    rows += [(100 + i, f"https://x.org/a{c}b") for i, c in enumerate("!:;=@[-")]
    got = {r.page_id: r.score for r in urls.judged(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len({got[100 + i] for i in range(6)}) == 1 and got[106] != got[100]


def test_licence_places(spark):
    rows = [(1, "CC-BY cc by, ccby. All Rights Reserved"), (2, None), (3, "x Released under the MIT License."), (4, "the mit license of someone")]
    got = {r.doc_id: tuple(r)[1:7] for r in licences.scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved"), 2: (0, 0, None, None, "", ""),
                   3: (6, 0, None, None, "", "mit"), 4: (5, 0, None, None, "", got[4][5])}


def test_chats_read_back(spark):
    # Made-up turns with the template's own marks in them.
    marks = r"<s>a</s>[INST] <\s> [\/INST] \\ <<SYS>> <\\s> [/INST]"
    rows = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", None), (2, 0, "assistant", "x"), (3, None, None, "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chats.digests(table).collect()}
    said = f"user\n{marks}\nassistant\n{marks}\nuser\n\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[1].valid and got[1].n_turns == 3
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(marks), hashlib.sha256(marks.encode()).hexdigest())
    assert not got[2].valid and got[3].loss_chars == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (quality.good_documents(docs), toxicity.civil_documents(docs, labels), line_repeats.fresh_documents(docs),
                  near_copies.one_of_each(docs), packing.packed_sequences(docs), licences.scanned(docs),
                  urls.judged(spark.createDataFrame([], "page_id long, url string")),
                  neighbours.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2)):
        assert found.count() == 0
