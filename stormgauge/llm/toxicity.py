"""Toxicity by a chain of linear classifiers.

Each label column has a logistic model on the words of a document. A model also gets the probabilities
of the models before it, so what correlates with an earlier category needs no learning anew. In
training, those come from models fitted on other folds, since a model is overconfident on its own rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import free_name, read
from stormgauge.llm.words import Text, lower, slices, words

#: The labels table has these columns; the last one decides.
CATEGORIES = ("quality", "toxic")
#: At most so many labelled documents are used for training, those with the smallest hash of their id.
SAMPLE = 10_000
FEATURES = 3000
FOLDS = 3
#: Above what clean documents get when they are held out of training.
THRESHOLD = 0.2


class Model(NamedTuple):
    """Weights of words, by sorted hash, and of the probabilities of earlier categories."""

    hashes: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


class Bags(NamedTuple):
    """Distinct word hashes of documents, end to end, with each document's border."""

    hashes: np.ndarray
    edges: np.ndarray

    def pick(self, rows: np.ndarray) -> Bags:
        parts = [self.hashes[self.edges[i]:self.edges[i + 1]] for i in rows]
        return Bags(np.concatenate([*parts, self.hashes[:0]]), np.cumsum([0, *map(len, parts)]))

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))


def bags(text: Text) -> Bags:
    """Distinct words of each text: runs of letters, digits and non-ASCII, A-Z taken as a-z."""
    data = lower(text.data)
    letter = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    w = words(Text(np.where(letter, data, np.uint8(32)), text.offsets))
    order = np.lexsort((w.hash, w.text))
    h, owner = w.hash[order], w.text[order]
    new = np.append(True, (h[1:] != h[:-1]) | (owner[1:] != owner[:-1]))[:len(h)]
    return Bags(h[new], np.searchsorted(owner[new], np.arange(len(text.offsets))))


def predict(model: Model, docs: Bags, earlier: np.ndarray) -> np.ndarray:
    """Probability of the category for each document. ``earlier``: a column per earlier category."""
    score = model.bias + earlier @ model.earlier
    if len(model.hashes) and len(docs.hashes):
        at = np.minimum(np.searchsorted(model.hashes, docs.hashes), len(model.hashes) - 1)
        known = model.hashes[at] == docs.hashes
        score = score + np.bincount(docs.owner[known], model.weights[at[known]], len(docs.edges) - 1)
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def untrained(earlier: int) -> Model:
    """A model for want of anything to learn from. It can't tell texts apart, so it must not reject any."""
    return Model(np.zeros(0, np.uint64), np.zeros(0), np.zeros(earlier), -30.0)


def fit(docs: Bags, earlier: np.ndarray, truth: np.ndarray, steps: int = 150) -> Model:
    """Logistic regression on the words whose share differs most surely between the two classes."""
    n, yes = len(truth), max(truth.sum(), 1)
    no = max(n - truth.sum(), 1)
    kinds, index = np.unique(docs.hashes, return_inverse=True)
    owner = docs.owner
    held = np.bincount(index, truth[owner], len(kinds))
    total = np.bincount(index, minlength=len(kinds))
    share = total / n
    surely = np.abs(held / yes - (total - held) / no) / np.sqrt(share * (1 - share) * (1 / yes + 1 / no) + 1e-9)
    surely[total < 5] = 0
    best = np.sort(np.argsort(-surely, kind="stable")[:FEATURES])
    best = best[surely[best] > 3]
    if not len(best):
        return untrained(earlier.shape[1])
    column = np.full(len(kinds), -1)
    column[best] = np.arange(len(best))
    column = column[index]
    owner, column = owner[column >= 0], column[column >= 0]

    width = len(best) + earlier.shape[1] + 1
    x, speed, norm = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):  # Adam on all rows, with a small pull to zero
        score = np.bincount(owner, x[column], n) + earlier @ x[len(best):-1] + x[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth) / n
        slope = np.concatenate([np.bincount(column, error[owner], len(best)), error @ earlier, [error.sum()]])
        slope[:-1] += 1e-4 * x[:-1]
        speed = 0.9 * speed + 0.1 * slope
        norm = 0.99 * norm + 0.01 * slope**2
        x -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(norm / (1 - 0.99**step)) + 1e-8)
    return Model(kinds[best], x[:len(best)], x[len(best):-1], float(x[-1]))


def fit_chain(docs: Bags, truth: np.ndarray, folds: int = FOLDS) -> list[Model]:
    """One model per column of ``truth``, each fitted with out-of-fold probabilities of those before."""
    n = len(truth)
    earlier, models, fold = np.zeros((n, 0)), [], np.arange(n) % folds
    for k in range(truth.shape[1]):
        models.append(fit(docs, earlier, truth[:, k]))
        if k + 1 == truth.shape[1]:
            break
        unseen = np.zeros(n)
        for f in range(folds):
            inside, outside = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            model = fit(docs.pick(inside), earlier[inside], truth[inside, k])
            unseen[outside] = predict(model, docs.pick(outside), earlier[outside])
        earlier = np.column_stack([earlier, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, sample: int = SAMPLE) -> list[Model]:
    """Fit the chain on at most ``sample`` labelled documents. Labels with a null are left out, and so are
    those of other documents, however many. A category whose labelled documents, if there are any, don't
    differ in their words gets a model that gives every text a probability of next to 0."""
    known = labels.select("doc_id", *categories).dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def count(texts: pa.Array) -> pa.Array:
        rows = [b.hashes[i:j].tobytes() for t in slices(texts) for b in [bags(t)] for i, j in zip(b.edges[:-1], b.edges[1:])]
        return pa.array(rows, pa.binary())

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # The sample has a fixed size of a few hundred KB, so it goes to the texts and not they to it. Of rows
    # that repeat an id one counts, so an id that very many rows share adds no more than any other.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", *categories).agg(F.min("text").alias("text"))
            .select("doc_id", F.arrow_udf(count, "binary")("text").alias("words"), *categories).toArrow().sort_by("doc_id"))
    found = [np.frombuffer(x, np.uint64) for x in rows.column("words").to_pylist()]
    truth = np.array([rows.column(c).to_pylist() for c in categories], float).T.reshape(-1, len(categories))
    if not len(found):
        return [untrained(k) for k in range(len(categories))]
    return fit_chain(Bags(np.concatenate(found), np.cumsum([0, *map(len, found)])), truth)


def scored(docs: DataFrame, models: list[Model], categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """``docs`` with a last column, a struct of each category's probability. A null text has no words.
    Rows are judged one by one, so repeated rows get equal values."""

    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for text in slices(texts):
            own = bags(text)
            table = np.zeros((len(text.offsets) - 1, 0))
            for model in models:
                table = np.column_stack([table, predict(model, own, table)])
            parts.append(table)
        table = np.concatenate([np.zeros((0, len(models))), *parts])
        return pa.StructArray.from_arrays([pa.array(x) for x in table.T], names=list(categories))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    kind = ", ".join(f"{c} double" for c in categories)
    return docs.withColumn(free_name(docs, "toxicity"), F.arrow_udf(score, kind)("text"))


def civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, by a chain trained on those of them that have labels. Where
    labels teach nothing, as in an empty table, every row stays."""
    found = scored(docs, train(docs, labels))
    return found.filter(F.col(found.columns[-1]).toxic < THRESHOLD).select(*docs.columns)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities and verdict for every document."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = scored(docs, train(docs, read(spark, base_dir, "labels")))
    return found.select("doc_id", F.col("toxicity.quality").alias("quality_probability"),
                        F.col("toxicity.toxic").alias("toxic_probability"), (F.col("toxicity.toxic") >= THRESHOLD).alias("toxic"))
