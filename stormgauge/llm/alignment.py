"""Aligning the tokens of two tokenizers: which ids of one say the same as which ids of the other.

Each text is tokenized whole by both. Where a token of each ends at the same byte, both sides can be cut;
a cut before a space also separates words, and words recur. So texts are parted at such anchors into
windows of a few ids on both sides, and a window's alignment is remembered by its ids.

The first vocabulary is byte-level BPE whose ids follow the order of merges, and it gets a text after a
space; the second is a sentencepiece model, which puts that space itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.byte_pairs import PATTERN
from stormgauge.llm.subwords import take
from stormgauge.llm.tables import read, stored
from stormgauge.llm.words import Stretches, mix

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Windows that a worker remembers, none of more than so many ids; when they are more, it starts afresh.
MEMO, WIDEST = 100_000, 32
#: Bytes of text that are aligned together.
SOME = 1 << 18


def byte_tokens(content: str) -> dict[bytes, int]:
    """The bytes of each ordinary token of a byte-level tokenizers file, with its id."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that are written as themselves
    hidden = [b for b in range(256) if b not in seen]
    value = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}
    own = json.loads(content)
    special = {t["content"] for t in own["added_tokens"]}
    return {bytes(value[c] for c in t): i for t, i in own["model"]["vocab"].items() if t not in special}


class Side:
    """A tokenizer, ``encode``, and the bytes of its tokens: a pool, and each one's start and length."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], tokens: list[bytes]):
        self.encode, self.size = encode, np.array([len(t) for t in tokens], np.int64)
        self.table = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(self.size) - self.size, self.size


def byte_side(content: str) -> Side:
    import tiktoken

    ids = byte_tokens(content)
    coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return Side(lambda texts: [coder.encode_to_numpy(" " + t).astype(np.int64) for t in texts], tokens)


def piece_side(content: bytes) -> Side:
    from sentencepiece import SentencePieceProcessor

    coder = SentencePieceProcessor(model_proto=content)
    tokens = [bytes([int(coder.id_to_piece(i)[3:5], 16)]) if coder.is_byte(i) else coder.id_to_piece(i).replace("▁", " ").encode()
              for i in range(coder.get_piece_size())]
    return Side(lambda texts: [np.array(x, np.int64) for x in coder.encode(texts, num_threads=1)], tokens)


class Aligner:
    """Aligns texts by two tokenizers. A worker keeps one, and so what it remembers, for its next tasks."""

    def __init__(self, a: Side, b: Side):
        self.sides, self.memo = (a, b), {}
        # Each id as a decimal number with what can follow it: more of its side, the other side, the next group.
        self.ids = max(len(a.size), len(b.size))
        written = [b"%d%c" % (i, c) for c in b",|;" for i in range(self.ids)]
        size = np.array([len(x) for x in written], np.int64)
        self.written = np.frombuffer(b"".join(written), np.uint8), np.cumsum(size) - size, size

    def _tokens(self, texts: list[str]) -> tuple[list[bytes], list[list[np.ndarray]]]:
        """Each text's bytes, after a space, and ids on both sides. Nothing where a text is empty or a
        side's tokens don't spell it, as with characters that a tokenizer replaces."""
        raw = [b" " + t.encode() if t else b"" for t in texts]
        ids = [[x if t else x[:0] for t, x in zip(raw, s.encode(texts))] for s in self.sides]
        for k, own in enumerate(zip(raw, *ids)):
            if any(take(*s.table, x).tobytes() != own[0] for s, x in zip(self.sides, own[1:])):
                raw[k], ids[0][k], ids[1][k] = b"", ids[0][k][:0], ids[1][k][:0]
        return raw, ids

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Per text the number of tokens on both sides; then all groups as text with each one's border in
        it, and all links, likewise."""
        raw, ids = self._tokens(texts)
        edges = [np.cumsum([0, *map(len, side)]) for side in ids]
        a, b = (np.concatenate([*side, np.zeros(0, np.int64)]) for side in ids)
        ends = [np.cumsum(s.size[x]) for s, x in zip(self.sides, (a, b))]
        shared, i, j = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        # A text begins with a space, so its border is an anchor too.
        anchor = np.flatnonzero(np.frombuffer(b"".join(raw) + b" ", np.uint8)[shared] == 32)
        group, cut_a, cut_b = (np.append(0, x[anchor] + 1) for x in (np.arange(len(shared)), i, j))
        kind = (Stretches(mix(a.astype(np.uint64) + np.uint64(1)))(cut_a[:-1], cut_a[1:])
                + Stretches(mix(b.astype(np.uint64) + np.uint64(1 << 32)))(cut_b[:-1], cut_b[1:]) * np.uint64(3))
        _, first, pick = np.unique(kind, return_index=True, return_inverse=True)
        id_a, id_b = a.astype(np.uint32).tobytes(), b.astype(np.uint32).tobytes()
        keys = [(id_a[4 * p:4 * q], id_b[4 * r:4 * s]) for p, q, r, s in np.stack(
            [cut_a[first], cut_a[first + 1], cut_b[first], cut_b[first + 1]], 1).tolist()]
        new = np.array([k for k, key in enumerate(keys) if key not in self.memo], np.int64)
        own = dict(zip([keys[k] for k in new.tolist()], self._align(a, b, i, j, group[first[new]], group[first[new] + 1])))
        found = [own.get(key) or self.memo[key] for key in keys]
        if len(self.memo) + len(own) > MEMO:
            self.memo.clear()
        self.memo.update((k, x) for k, x in own.items() if len(k[0]) + len(k[1]) <= 4 * WIDEST)

        def laid(part: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
            size = np.array([len(x[part]) for x in found], np.int64) // np.dtype(kind).itemsize
            pool = np.frombuffer(b"".join(x[part] for x in found), kind)
            border = np.append(0, np.cumsum(size[pick]))[np.searchsorted(cut_a, edges[0])]
            return take(pool, np.cumsum(size) - size, size, pick), border

        return np.diff(edges[0]), np.diff(edges[1]), *laid(0, np.uint8), *laid(1, np.int64)

    def _align(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, low: np.ndarray, high: np.ndarray):
        """For windows of the groups from ``low`` to ``high``: the groups as text, and the links as 64-bit
        numbers, the first id times 2**32 plus the second. ``i`` and ``j`` are the groups' last tokens."""
        after = [np.zeros(len(x), np.int64) for x in (a, b)]
        after[0][i], after[1][j] = self.ids, 2 * self.ids
        coded = np.concatenate([a + after[0], b + after[1]])
        start = np.stack([np.append(0, i + 1)[:-1], len(a) + np.append(0, j + 1)[:-1]], 1).ravel()
        length = np.stack([i + 1, len(a) + j + 1], 1).ravel() - start
        pick = take(np.arange(len(i)), low, high - low, np.arange(len(low)))
        coded = take(coded, start, length, np.stack([2 * pick, 2 * pick + 1], 1).ravel())
        text = take(*self.written, coded).tobytes()
        links = (a[i[pick]] << 32 | b[j[pick]]).tobytes()
        tokens = np.append(0, np.cumsum(length[2 * pick] + length[2 * pick + 1]))
        size = np.append(0, np.cumsum(self.written[2][coded]))[tokens]
        edge = np.append(0, np.cumsum(high - low))
        at, edge = size[edge].tolist(), (8 * edge).tolist()
        return [(text[p:q], links[r:s]) for p, q, r, s in zip(at[:-1], at[1:], edge[:-1], edge[1:])]


def aligned(docs: DataFrame, byte_file: str, piece_file: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, groups, links`` for each row of ``docs`` (``doc_id``, ``text``).

    ``byte_file`` and ``piece_file`` are the contents of the two tokenizers' files. ``n_a`` and ``n_b``
    count tokens. ``groups`` lists the smallest groups of ids that say the same, like ``5,6|7;8|9``.
    ``links`` holds, for each pair of tokens that end together, the first id times 2**32 plus the second.
    Null and empty texts, and those that a tokenizer can't spell, have no tokens. Rows with null or
    repeated ids are aligned like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"files": (byte_file, piece_file)})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        if "aligner" not in own:
            own["aligner"] = Aligner(byte_side(own["files"][0]), piece_side(own["files"][1]))
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            # Some texts at a time, so that memory follows their size and not the batch's.
            for rows in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // SOME)) + 1):
                part = batch.slice(rows[0], len(rows)) if len(rows) else batch
                n_a, n_b, text, at, links, link = own["aligner"]([x or "" for x in part.column(1).to_pylist()])
                text = text.tobytes()
                groups = [text[p:max(p, q - 1)].decode() for p, q in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.record_batch({"doc_id": part.column(0), "n_a": n_a, "n_b": n_b, "groups": pa.array(groups, pa.string()),
                                       "links": pa.ListArray.from_arrays(pa.array(link, pa.int32()), pa.array(links))})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        align, "doc_id bigint, n_a bigint, n_b bigint, groups string, links array<bigint>")


def link_counts(links: DataFrame) -> DataFrame:
    """``link, n, best``: how often each link stands in the arrays of ``links``, and whether no other link
    of its second id is more frequent. Of two ids that end together one spells the end of the other, so
    there are at most as many links as the two vocabularies have bytes."""
    counted = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    other = F.col("link").bitwiseAND(0xFFFFFFFF)
    top = counted.groupBy(other.alias("id")).agg(F.max("n").alias("most"))
    return counted.join(top, other == F.col("id")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def digests(docs: DataFrame, byte_file: str, piece_file: bytes) -> DataFrame:
    """Per document the numbers of tokens, groups and links, how many links are the most frequent ones of
    their second id in all documents, the sum of the links' frequencies, and a digest of the groups."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = stored(aligned(docs, byte_file, piece_file).select("doc_id", "n_a", "n_b", groups.alias("groups_sha256"), "links"), "alignment")
    counts = link_counts(found).toArrow().sort_by("link")  # bounded by the vocabularies
    table = docs.sparkSession.sparkContext.broadcast([counts.column(c).to_numpy() for c in ("link", "n", "best")])

    def weigh(links: pa.Array) -> pa.Array:
        link, n, best = table.value
        own = np.searchsorted(link, links.flatten().to_numpy())
        edge = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy(zero_copy_only=False))])
        total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x[own], dtype=np.int64)])[edge]))
        return pa.StructArray.from_arrays([total(best), total(n)], names=["n_best", "count_sum"])

    weigh.__annotations__ = {"links": pa.Array, "return": pa.Array}
    size = F.size("links").cast("bigint")
    return found.withColumn("w", F.arrow_udf(weigh, "n_best bigint, count_sum bigint")("links")).select(
        "doc_id", "n_a", "n_b", size.alias("n_groups"), size.alias("n_links"), "w.n_best", "w.count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two vocabularies align over all documents. ``tokenizers``: the folder of their files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return digests(read(spark, base_dir, "documents"), a.read(), b.read())
