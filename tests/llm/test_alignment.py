"""Aligned tokens against a walk over the libraries' own tokens, on odd texts made up for these tests."""

import os
import re
from collections import Counter

import pytest

from stormgauge.llm import alignment

TEXTS = [None, "", " ", "one", "  two  spaces \n\n and\ttabs", "It's 1234 o'clock — déjà vu", "漢字かな交じり文 👍🏽 ok", "<|endoftext|> <s> </s>",
         "a▁b can't be told from a b", "\x00\x01", "the cat " * 300, "x" * 500, "One more. One more. Another!"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, alignment.PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def test_groups_and_links_equal_a_plain_walk(spark, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    known = {i: t for t, i in alignment.byte_tokens(files[0]).items()}
    assert all(decoders.ByteLevel().decode([first.id_to_token(i)]) == known[i].decode(errors="replace") for i in range(0, 50256, 97))

    def piece(i: int) -> bytes:
        text = second.id_to_piece(i)
        return bytes.fromhex(text[3:5]) if re.fullmatch("<0x..>", text) else text.replace("▁", " ").encode()

    expected = {}
    for doc, text in enumerate(TEXTS):
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        if not text or b"".join(map(piece, b)) != f" {text}".encode():
            expected[doc] = ([], [], [], [])
            continue
        ends, at = [{}, {}], [0, 0]
        for side, (ids, spelt) in enumerate(((a, known.get), (b, piece))):
            for k, i in enumerate(ids):
                at[side] += len(spelt(i))
                ends[side][at[side]] = k + 1
        groups, x, y = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append((a[x:ends[0][end]], b[y:ends[1][end]]))
            x, y = ends[0][end], ends[1][end]
        expected[doc] = (a, b, groups, [(g[-1], h[-1]) for g, h in groups])
    assert expected[8] == ([], [], [], []) and expected[6][2]

    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "x")], "doc_id long, text string").repartition(3)
    written = lambda ids: ",".join(map(str, ids))
    for r in alignment.aligned(docs.filter("doc_id is not null"), *files).collect():
        a, b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b) == (len(a), len(b)) and r.groups == ";".join(f"{written(g)}|{written(h)}" for g, h in groups)
        assert [(x >> 32, x & 0xFFFFFFFF) for x in r.links] == links

    count = Counter(x for *_, links in expected.values() for x in links)
    best = {b: max(n for (_, y), n in count.items() if y == b) for _, b in count}
    for r in alignment.digests(docs.filter("doc_id is not null"), *files).collect():
        links = expected[r.doc_id][3]
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links))
        assert (r.groups_sha256 == "") == (not links)
    assert alignment.digests(docs.limit(0), *files).count() == 0 and alignment.digests(docs, *files).count() == len(TEXTS) + 1
