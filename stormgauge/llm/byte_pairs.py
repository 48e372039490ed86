"""Byte-level BPE: encoding by backtracking over longest matches, and decoding.

An automaton finds all vocabulary entries in a stretch of text in one pass. The encoder walks from left
to right, takes the longest entry that is compatible with the one before it, and steps back when none
is. Two entries are compatible if merging their joined bytes gives just these two. A text has one
sequence of compatible entries, and it is the one that applying the merges in order gives; no position
is tried twice, so the time is linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.subwords import by_spaces, encoder, take
from stormgauge.llm.tables import read

FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIRS = 1_000_000


def merge(text: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts left after merging the adjacent pair of lowest rank until none has one."""
    parts = [text[i:i + 1] for i in range(len(text))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def backtracking(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    """An encoder of single matches of the split pattern."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for token in ranks:
        automaton.add_word(token.decode("latin-1"), token)
    automaton.make_automaton()
    known: dict[tuple[bytes, bytes], bool] = {}

    def fits(a: bytes, b: bytes) -> bool:
        if (a, b) not in known:
            if len(known) > PAIRS:
                known.clear()
            known[a, b] = merge(a + b, ranks) == [a, b]
        return known[a, b]

    def encode(text: bytes) -> list[int]:
        if text in ranks:
            return [ranks[text]]
        n = len(text)
        starts: list[list[bytes]] = [[] for _ in range(n + 1)]
        for end, token in automaton.iter(text.decode("latin-1")):
            starts[end + 1 - len(token)].append(token)  # shorter ones end, and so come, first
        blocked, path, at, choice = bytearray(n + 1), [], 0, len(starts[0]) - 1
        while at < n:
            while choice >= 0:
                token = starts[at][choice]
                if not blocked[at + len(token)] and (not path or fits(path[-1][0], token)):
                    break
                choice -= 1
            if choice >= 0:
                path.append((token, at, choice))
                at += len(token)
                choice = len(starts[at]) - 1
            else:
                blocked[at] = 1
                _, at, choice = path.pop()
                choice -= 1
        return [ranks[token] for token, _, _ in path]

    return encode


def read_ranks(file: str) -> dict[bytes, int]:
    with open(file, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Codec:
    """Encodes and decodes text columns with one vocabulary. Built once in each worker."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        split, encode = regex.compile(PATTERN), backtracking(ranks)
        self.columns = encoder(by_spaces, lambda keys: [
            np.array([i for part in split.findall(k.decode()) for i in encode(part.encode())], np.uint32).tobytes() for k in keys])
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = self._table(tokens)
        self.decimals = self._table([b"%d " % i for i in range(len(tokens))])

    @staticmethod
    def _table(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = np.array([len(x) for x in items], np.int64)
        return np.frombuffer(b"".join(items), np.uint8), np.cumsum(size) - size, size

    def decode(self, ids: np.ndarray) -> bytes:
        return take(*self.bytes, ids).tobytes()

    def written(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers with a space between them."""
        return take(*self.decimals, ids).tobytes()[:-1]


def _codecs(docs: DataFrame, ranks: dict[bytes, int]) -> Callable[[], Codec]:
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def codec() -> Codec:
        own = shared.value
        if "codec" not in own:  # a worker keeps its copy, and so what it has encoded, for its next tasks
            own["codec"] = Codec(own["ranks"])
        return own["codec"]

    return codec


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs`` (``doc_id``, ``text``); a null text has no ids. Rows with
    null or repeated ids are encoded like any other."""
    codec = _codecs(docs, ranks)

    def ids(texts: pa.Array) -> pa.Array:
        rows = [all_ids[a:b].view(np.int32) for all_ids, edges in codec().columns(texts) for a, b in zip(edges[:-1], edges[1:])]
        return pa.array(rows, pa.list_(pa.int32()))

    ids.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.select("doc_id", F.arrow_udf(ids, "array<int>")("text").alias("ids"))


def decoded(ids: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, content`` (the original bytes) for rows of ``doc_id, ids``."""
    codec = _codecs(ids, ranks)

    def content(rows: pa.Array) -> pa.Array:
        return pa.array([codec().decode(np.array(x.as_py() or [], np.int64)) for x in rows], pa.binary())

    content.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return ids.select("doc_id", F.arrow_udf(content, "binary")("ids").alias("content"))


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of ids and the digests of the ids and of the bytes decoded from them,
    without sending the ids out of the worker that made them."""
    codec = _codecs(docs, ranks)

    def digest(texts: pa.Array) -> pa.Array:
        own, rows = codec(), []
        for all_ids, edges in own.columns(texts):
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                ids = all_ids[a:b]
                rows.append({"n_tokens": b - a, "ids_sha256": hashlib.sha256(own.written(ids)).hexdigest(),
                             "decoded_sha256": hashlib.sha256(own.decode(ids)).hexdigest()})
        return pa.array(rows, pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}))

    digest.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    made = F.arrow_udf(digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")("text")
    return docs.select("doc_id", made.alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document. ``tokenizers``: the folder of the rank files."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], FILE))
    return digests(read(spark, base_dir, "documents"), ranks)
