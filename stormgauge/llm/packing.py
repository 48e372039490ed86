"""Packing tokenized documents into training sequences of fixed length.

Each task packs the documents that it reads, one after the other, by the sum-of-squares rule: of all
levels that open sequences are filled to, a document joins the one after which the sum of the squared
numbers of open sequences at each level is least. That keeps levels of all kinds available, so most
documents find a gap that they fill exactly, and stay whole.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.subwords import by_runs, encoder
from stormgauge.llm.tables import read

LENGTH = 2048
END = 1
FILE = "word_bpe_49k.json"


class Packer:
    """Open sequences by level. ``add`` and ``finish`` return the pieces of sequences that are
    complete, as (sequence, offset, piece); a piece is any tuple that ends with start and length."""

    def __init__(self, length: int, first: int):
        self.length, self.next = length, first
        self.counts = np.zeros(length + 1, np.int64)  # open sequences at each level
        self.open: dict[int, list[list]] = {}

    def _name(self) -> int:
        self.next += 1
        return self.next - 1

    def add(self, document: tuple, tokens: int) -> list[tuple]:
        whole = tokens - tokens % self.length
        done = [(self._name(), 0, (*document, at, self.length)) for at in range(0, whole, self.length)]
        size = tokens - whole
        if not size:
            return done
        # The change of the sum when a sequence goes from each level to that level plus size, by half.
        after = self.counts[size:] + 1
        after[-1] = 0  # a full sequence is no longer open
        gain = after - self.counts[:self.length - size + 1]
        gain[0] = after[0]  # level 0: a new sequence
        gain[1:][self.counts[1:self.length - size + 1] == 0] = 1 << 40
        level = int(gain.argmin())
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append((*document, whole, size))
        level += size
        if level == self.length:
            return done + self._lay(pieces)
        self.counts[level] += 1
        self.open.setdefault(level, []).append(pieces)
        return done

    def _lay(self, pieces: list[tuple]) -> list[tuple]:
        name, at, out = self._name(), 0, []
        for piece in pieces:
            out.append((name, at, piece))
            at += piece[-1]
        return out

    def finish(self) -> list[tuple]:
        """Join the sequences still open, cut to full length. What is left after the last full one is
        cut to lengths that are powers of two, which need no padding."""
        pieces = [p for level in sorted(self.open, reverse=True) for own in self.open[level] for p in own]
        left, out, room, own = sum(p[-1] for p in pieces), [], 0, []
        for *document, start, size in pieces:
            while size:
                if not room:
                    out += self._lay(own) if own else []
                    own, room = [], self.length if left >= self.length else 1 << (left.bit_length() - 1)
                    left -= room
                part = min(room, size)
                own.append((*document, start, part))
                start, size, room = start + part, size - part, room - part
        return out + (self._lay(own) if own else [])


def _encode(coder) -> Callable[[list[bytes]], list[bytes]]:
    """A function that gives the ids of each of many stretches of text.

    An input costs the tokenizer more than its ids. So words of letters alone go in a hundred at a time,
    and are parted again after the ids that end a word. Anything else is an input of its own.
    """
    suffix, vocabulary = coder.model.end_of_word_suffix, coder.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
    ids = lambda texts: [np.array(e.ids, np.uint32).tobytes() for e in coder.encode_batch_fast(texts, add_special_tokens=False)]

    def some(texts: list[str]) -> list[bytes]:
        joined = ids([" ".join(texts)])[0]
        ends = (4 * np.flatnonzero(last[np.frombuffer(joined, np.uint32)]) + 4).tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(texts) else ids(texts)

    def encode(keys: list[bytes]) -> list[bytes]:
        texts = [k.decode() for k in keys]
        plain, rest = [t for t in texts if t.isalpha()], [t for t in texts if not t.isalpha()]
        found = iter([x for i in range(0, len(plain), 100) for x in some(plain[i:i + 100])])
        others = iter([x for i in range(0, len(rest), 1000) for x in ids(rest[i:i + 1000])])
        return [next(found if t.isalpha() else others) for t in texts]

    return encode


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``) in a sequence of at most ``length`` ids.

    ``tokenizer`` is the content of a tokenizers file that drops white space and parts words from other characters. Columns:
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, with ``keep_ids``, the
    piece's ``ids``. A null or empty text is the end mark alone; rows with a null or repeated id are
    packed like any other. Sequences have ``length`` ids, or a power of two at the end of a task.
    """
    model = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        own = model.value
        if "tokens" not in own:  # a worker keeps its copy, and so what it has encoded, for its next tasks
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
            own["tokens"] = encoder(by_runs, _encode(Tokenizer.from_str(own["tokenizer"])))
        tokens = own["tokens"]
        packer = Packer(length, TaskContext.get().partitionId() << 36)
        names = ["doc_id", "ids", "doc_tokens", "start", "length"]

        def rows(done: list[tuple]) -> pa.RecordBatch:
            out = {k: [p[i] for _, _, p in done] for i, k in enumerate(names)}
            part = [x[a:a + n] for x, a, n in zip(out.pop("ids"), out["start"], out["length"])]
            out |= {"ids_crc32": [zlib.crc32(x) for x in part], "sequence_id": [x[0] for x in done], "offset": [x[1] for x in done]}
            order = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = {k: pa.array(out[k], pa.int64()) for k in order}
            if keep_ids:
                columns["ids"] = pa.array([x.view(np.int32) for x in part], pa.list_(pa.int32()))
            return pa.record_batch(columns)

        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for all_ids, edges in tokens(batch.column(1)):
                done = []
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    own = np.append(all_ids[a:b], np.uint32(END))
                    done += packer.add((ids[at], own, len(own)), len(own))
                    at += 1
                yield rows(done)
        yield rows(packer.finish())

    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def _tokenizer(folder: str | None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies. ``tokenizers``: the folder of the tokenizer files."""
    return pack(read(spark, base_dir, "documents"), _tokenizer(tokenizers), keep_ids=False)


def packed_sequences(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The packed pieces of ``docs`` with their ids, ready for training."""
    return pack(docs, _tokenizer(tokenizers))
