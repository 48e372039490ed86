"""The five-level risk classifier on Spark ML.

Labels are the threshold levels, so the model learns to imitate the thresholds from the same
rain totals (plus weather features); accuracy measures that imitation, not flood skill.

* :func:`training_table` - the ten features and the label over a lookback window (the window is cut
  before totals and trends, so early rows have short frames).
* :func:`stratified_split` - a reproducible 70/30 split within each label.  Rows are ordered by a
  seeded hash of their id inside (label, hash bucket) groups, and each bucket is offset by the sizes
  of the label's earlier buckets, so no task holds a whole label.
* :func:`fit_scaler` - training means and population deviations (a constant column divides by 1),
  applied by a generated ``SQLTransformer``.
* :func:`fit_forest` - ``RandomForestClassifier`` with 200 trees, depth 10, leaf minimum 5, three
  features per split, balanced class weights and seed 42.  Over many rows the trees grow in groups, one
  classifier each, which vote together.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormgauge.functions.levels import level_of_rank, rank_of_level
from stormgauge.operators import features, series
from stormgauge.scale import LEVELS

FEATURES = features.FEATURES
MODEL_VERSION = "1.0"
MIN_TRAINING_ROWS = 100
SPLIT_BUCKETS = 1 << 16
# Training rows times trees that grow together.  Each pair takes about 12 bytes of the executors' memory:
# how often the tree drew the row, and the node that it has reached, before and after a level.
GROWN_AT_ONCE = 400_000_000


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 200
    max_depth: int = 10
    min_instances_per_node: int = 5
    feature_subset: str = "3"
    max_bins: int = 64
    seed: int = 42


def training_table(obs: DataFrame, as_of, days: int = 180) -> DataFrame:
    """The ten features and the threshold label of every reading captured in the window."""
    win = series.lookback(obs, as_of, days=days)
    return features.model_features(win)


def split_positions(df: DataFrame, seed: int = 42, by: str = "label", key: str = "id") -> DataFrame:
    """Add ``_rank`` (1-based, within ``by``) and ``_n`` (size of the ``by`` group), ordering rows by
    a seeded hash of ``key``.  Bounded groups: see the module docstring."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    tagged = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(SPLIT_BUCKETS)))
    local = Window.partitionBy(by, "_b").orderBy("_h", key)
    numbered = tagged.withColumn("_rn", F.row_number().over(local))
    sizes = tagged.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                           F.sum("_c").over(Window.partitionBy(by)).alias("_n"))
    j = numbered.join(offsets, [by, "_b"])
    return j.withColumn("_rank", F.col("_off") + F.col("_rn")).drop("_h", "_b", "_rn", "_off")


def stratified_split(labelled: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test'): within each label of ``n`` rows the first
    ``round(test_fraction * n)`` rows of the seeded order are test; a single-row label trains.
    Rows with a NULL label are dropped."""
    ranked = split_positions(labelled.filter(F.col("label").isNotNull()), seed)
    n_test = F.when(F.col("_n") <= 1, F.lit(0)).otherwise(F.floor(F.col("_n") * test_fraction + 0.5))
    return ranked.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")) \
        .drop("_rank", "_n")


def assign_folds(labelled: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0 to folds-1), stratified: consecutive rows of each label's seeded order go to
    consecutive folds."""
    ranked = split_positions(labelled, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int")).drop("_rank", "_n")


def fit_scaler(train: DataFrame, cols: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per feature (a deviation of 0 becomes 1).  One
    aggregate; only the 2 x 10 numbers reach the driver."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = {}
    for c in cols:
        m = row[f"m_{c}"] or 0.0
        s = row[f"s_{c}"]
        out[c] = (float(m), float(s) if s else 1.0)
    return out


def scaler_transformer(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    """A pipeline stage computing ``z_<feature> = (x - mean) / deviation`` with the fitted numbers."""
    zs = ", ".join(f"(`{c}` - ({m!r})) / ({s!r}) AS `z_{c}`" for c, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {zs} FROM __THIS__")


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each feature by its z-score under ``stats``."""
    cols = [((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) if c in stats else F.col(c)
            for c in df.columns]
    return df.select(*cols)


def class_balance(labelled: DataFrame, dominant: str = LEVELS[0], limit: float = 0.9) -> DataFrame:
    """Per label: count, share, balanced weight ``n / (labels * n_label)``, and whether the lowest
    level's share exceeds ``limit`` (same flag on every row)."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    total = F.sum("rows").over(w)
    k = F.count(F.lit(1)).over(w)
    dom = F.max(F.when(F.col("label") == dominant, F.col("rows"))).over(w)
    return counts.select(
        "label", "rows",
        (F.col("rows") / total).alias("share"),
        (total / (k * F.col("rows"))).alias("weight"),
        F.coalesce(dom / total > limit, F.lit(False)).alias("imbalanced"))


def with_label_index(df: DataFrame) -> DataFrame:
    """``label_idx`` = rank - 1 as a double, tagged as a five-valued nominal attribute so the forest
    always predicts over all five levels."""
    meta = {"ml_attr": {"type": "nominal", "name": "label_idx", "vals": LEVELS}}
    return df.withColumn("label_idx", (rank_of_level(F.col("label")) - 1).cast("double").alias(
        "label_idx", metadata=meta))


def with_balanced_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach each row's class weight from :func:`class_balance` (at most five rows, broadcast)."""
    return df.join(F.broadcast(weights.select("label", F.col("weight").alias("class_weight"))), "label")


def trees_at_once(rows: int, trees: int) -> int:
    """How many of ``trees`` grow together over ``rows`` training rows, so that all groups are alike."""
    return max(n for n in range(1, trees + 1) if trees % n == 0 and (n == 1 or n * rows <= GROWN_AT_ONCE))


def fit_forest(train: DataFrame, stats: dict[str, tuple[float, float]],
               params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit scaler stage + assembler + forest on labelled, weighted training rows.  Every tree is grown from
    all rows; :func:`score` joins the votes where the forest stands in several groups."""
    size = trees_at_once(train.count(), params.num_trees)
    # Each row's node is kept from level to level; else every level would walk all trees from their roots.
    forests = [RandomForestClassifier(
        featuresCol="features", labelCol="label_idx", weightCol="class_weight",
        predictionCol=f"prediction_{i}", probabilityCol=f"probability_{i}", rawPredictionCol=f"votes_{i}",
        numTrees=size, maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances_per_node, cacheNodeIds=True, checkpointInterval=-1,
        featureSubsetStrategy=params.feature_subset, maxBins=params.max_bins, seed=params.seed + i)
        for i in range(params.num_trees // size)]
    pipeline = Pipeline(stages=[
        scaler_transformer(stats),
        VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="features"),
        *forests,
    ])
    return pipeline.fit(with_label_index(train))


def forests_of(model: PipelineModel) -> list[RandomForestClassificationModel]:
    """The equally large groups of trees that make up the model's forest."""
    return [s for s in model.stages if isinstance(s, RandomForestClassificationModel)]


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_level``, ``confidence`` and ``probabilities`` (level -> probability)."""
    for c in FEATURES:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(0.0))
    groups = [vector_to_array(f.getProbabilityCol()) for f in forests_of(model)]
    mean = F.array(*[sum(g[i] for g in groups) / len(groups) for i in range(len(LEVELS))])
    scored = model.transform(df).select(*df.columns, mean.alias("_probs"))
    probs = F.col("_probs")
    rank = F.array_position(probs, F.array_max(probs)).cast("int")
    return scored.select(
        *df.columns,
        level_of_rank(rank).alias("predicted_level"),
        F.array_max(probs).alias("confidence"),
        F.map_from_arrays(F.array(*[F.lit(v) for v in LEVELS]), probs).alias("probabilities"))


def accuracy(scored: DataFrame) -> float:
    row = scored.agg(F.avg((F.col("predicted_level") == F.col("label")).cast("double"))).first()
    return float(row[0] or 0.0)


def classification_report(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per level present as label or prediction, then
    ``accuracy``, ``macro avg`` and ``weighted avg``.  Undefined ratios are 0.

    Rows are first reduced to the confusion counts (at most 25 rows); everything after runs on that.
    """
    conf = pairs.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    per = conf.select(F.explode(F.array(
        F.struct(F.col("l").alias("level"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("p").alias("level"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted"),
                 F.lit(0).cast("long").alias("tp")))).alias("e")).select("e.*")
    levels = per.groupBy("level").agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                                      F.sum("tp").alias("tp"))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    by_level = levels.select(F.col("level").alias("label"), precision.alias("precision"), recall.alias("recall"),
                             F.col("support").cast("long").alias("support"), "tp")
    by_level = by_level.withColumn("f1", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    summary = by_level.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    by_level = by_level.select("label", "precision", "recall", "f1", "support")
    n = F.col("n").cast("double")
    acc = F.coalesce(F.try_divide(F.col("tp").cast("double"), n), F.lit(0.0))
    def row(name, p, r, f):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        F.col("n").cast("long").alias("support"))

    def weighted(c):
        return F.coalesce(F.try_divide(F.col(c), n), F.lit(0.0))

    extra = summary.select(F.explode(F.array(
        row("accuracy", acc, acc, acc),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", weighted("wp"), weighted("wr"), weighted("wf")),
    )).alias("e")).select("e.*")
    return by_level.unionByName(extra.toDF(*by_level.columns))


def feature_importance(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """The forest's normalised impurity importances, position 1 = most important (ties by name)."""
    groups = [f.featureImportances.toArray() for f in forests_of(model)]
    imp = (sum(groups) / len(groups)).tolist()
    rows = [(f, float(v)) for f, v in zip(FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def model_metadata(stats: dict[str, tuple[float, float]], train_rows: int, as_of) -> dict:
    return {
        "version": MODEL_VERSION,
        "trained_at": datetime.now(timezone.utc).isoformat(),
        "as_of": str(as_of),
        "features": FEATURES,
        "scaling": {c: {"mean": m, "std": s} for c, (m, s) in stats.items()},
        "train_rows": train_rows,
        "levels": LEVELS,
    }


def metadata_json(meta: dict) -> str:
    return json.dumps(meta, sort_keys=True)
