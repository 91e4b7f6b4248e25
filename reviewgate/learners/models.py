"""The six classifiers, fitted and applied as Spark jobs.

Boosted trees are grown in ``boosting.py``, the network is trained in ``network.py``. Logistic
regression and the random forest are Spark ML pipelines (a ``VectorAssembler`` in front of the estimator). The
kernel SVM maps features to a Nystroem approximation of the RBF kernel (the
landmark matrix is small and broadcast), trains a linear SVM on it in ``kernel_machine.py``
and calibrates its margins with a one-feature logistic regression. kNN keeps its standardised training rows.

Every fitted model scores with ``score(df) -> row_id, probability`` and is
saved to, and loaded from, one folder written with Spark's own writers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewgate.learners import neighbours
from reviewgate.learners.boosting import TREE_SCHEMA, BoostingSettings, fit_trees
from reviewgate.learners.boosting import probability as tree_probability
from reviewgate.learners.kernel_machine import KernelMap, fit_machine, rbf_kernel
from reviewgate.learners.network import WEIGHT_SCHEMA, NetworkSettings, fit_network, layers_of, log_odds, row_blocks, weight_rows
from reviewgate.learners.prepare import apply_scale, standard_scale_params
from reviewgate.session import materialized

SEED = 2024
# Models that learn on standardised features.
SCALED = frozenset({"logistic", "svm", "knn", "mlp"})


@dataclass
class FittedModel:
    name: str
    features: list[str]
    scale: list[tuple[str, float, float]] | None
    pipeline: PipelineModel | None = None
    extra: dict = field(default_factory=dict)
    train_rows: int = 0

    def prepared(self, df: DataFrame) -> DataFrame:
        return apply_scale(df, self.scale) if self.scale else df

    def score(self, df: DataFrame) -> DataFrame:
        """row_id, probability of label 1 for each row of ``df``."""
        x = self.prepared(df)
        if self.name == "knn":
            train = self.extra["train"]
            pairs = neighbours.knn_join(x, train, self.features, k=self.extra["k"])
            return (neighbours.knn_scores(pairs, train)
                    .select(F.col("query_row_id").alias("row_id"), "probability"))
        if self.name == "svm":
            return _svm_score(self, x)
        if self.name == "gbdt":
            return x.select("row_id", tree_probability(self.extra["trees"], self.features).alias("probability"))
        if self.name == "mlp":
            return x.select("row_id", _network_probability(self).alias("probability"))
        out = self.pipeline.transform(x)
        return out.select("row_id", vector_to_array("probability")[1].alias("probability"))


# Training rows per partition when rows are laid out for a fit.
ROWS_PER_PARTITION = 50_000


def canonical_layout(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` hash-partitioned on row_id into a count derived from its size,
    sorted inside each partition. Row sampling in the forest and in boosting
    is seeded per partition, so this makes a fit depend only on the seed and
    the rows, not on how the session or the input files happened to split
    them."""
    rows = df.count() if rows is None else rows
    parts = max(1, -(-rows // ROWS_PER_PARTITION))
    return df.repartition(parts, "row_id").sortWithinPartitions("row_id")


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _with_scale(name: str, train: DataFrame, features: Sequence[str]):
    if name not in SCALED:
        return None, train
    params = standard_scale_params(train, features)
    return params, apply_scale(train, params)


# Boosted trees ------------------------------------------------------------------------

def fit_gbdt(train: DataFrame, features: Sequence[str], settings: BoostingSettings | None = None) -> FittedModel:
    """Boosted trees up to the round with the best AUC on a held-out part of ``train``."""
    rows = train.count()
    trees, curve, best = fit_trees(canonical_layout(train, rows), features, settings or BoostingSettings())
    return FittedModel("gbdt", list(features), None, None,
                       {"trees": trees, "best_round": best, "stop_round": len(curve), "curve": curve}, train_rows=rows)


def total_gain(model: FittedModel) -> dict[str, float]:
    """The gain of all splits by feature, in feature order; features never split on are left out."""
    gains = dict.fromkeys(model.features, 0.0)
    for tree in model.extra["trees"]:
        if tree[4] is not None:
            gains[tree[4]] += tree[9]
    return {f: g for f, g in gains.items() if g > 0}


# Logistic regression and forest ------------------------------------------------------

def fit_logistic(train: DataFrame, features: Sequence[str]) -> FittedModel:
    """L2 logistic regression with C = 1: Spark's mean loss plus regParam/2 |w|^2
    with regParam = 1/n has the same minimiser; the intercept is not penalised."""
    scale, x = _with_scale("logistic", train, features)
    n = x.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-10)
    model = Pipeline(stages=[_assembler(features), lr]).fit(x)
    return FittedModel("logistic", list(features), scale, model, train_rows=n)


def fit_random_forest(train: DataFrame, features: Sequence[str], trees: int = 100,
                      max_depth: int = 12, min_rows_per_leaf: int = 5) -> FittedModel:
    """Gini forest on bootstrap samples with sqrt(d) candidate features per
    split. Leaves keep at least ``min_rows_per_leaf`` rows, which steadies
    the forest when most features carry no signal."""
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
                                maxDepth=max_depth, minInstancesPerNode=min_rows_per_leaf,
                                maxBins=32, seed=SEED)
    n = train.count()
    model = Pipeline(stages=[_assembler(features), rf]).fit(canonical_layout(train, n))
    return FittedModel("random_forest", list(features), None, model, train_rows=n)


# Network --------------------------------------------------------------------------------

def fit_mlp(train: DataFrame, features: Sequence[str], settings: NetworkSettings | None = None) -> FittedModel:
    """Network with hidden layers of 64 and 32 units on standardised features."""
    scale, x = _with_scale("mlp", train, features)
    n = x.count()
    layers, loss = fit_network(canonical_layout(x, n), features, n, settings or NetworkSettings())
    return FittedModel("mlp", list(features), scale, None, {"layers": layers, "loss": loss}, train_rows=n)


def _network_probability(model: FittedModel) -> Column:
    layers = model.extra["layers"]

    @F.pandas_udf(T.DoubleType())
    def probability(x: pd.Series) -> pd.Series:
        if x.empty:
            return pd.Series(dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(log_odds(layers, np.stack(x.to_numpy())), -500, 500))))

    return probability(F.array(*[F.col(f) for f in model.features]))


# kNN ------------------------------------------------------------------------------------

def fit_knn(train: DataFrame, features: Sequence[str], k: int = neighbours.K) -> FittedModel:
    scale, x = _with_scale("knn", train, features)
    kept = x.select("row_id", "label", *features).cache()
    return FittedModel("knn", list(features), scale, None, {"train": kept, "k": k}, train_rows=kept.count())


# Kernel SVM -------------------------------------------------------------------------

def _margin(features: Sequence[str], landmarks: np.ndarray, weights: np.ndarray, gamma: float) -> Column:
    """The margin of each row, from one weight for each landmark and the intercept."""
    @F.arrow_udf("double")
    def margin(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(features))
        return pa.array(rbf_kernel(x, landmarks, gamma) @ weights[:-1] + weights[-1])

    return margin(F.array(*[F.col(f) for f in features]))


def _svm_score(model: FittedModel, x: DataFrame) -> DataFrame:
    e = model.extra
    a, b = e["platt"]
    margins = x.select("row_id", _margin(model.features, e["landmarks"], e["weights"], e["gamma"]).alias("margin"))
    return margins.select("row_id", (1.0 / (1.0 + F.exp(-(F.lit(a) * F.col("margin") + F.lit(b)))))
                          .alias("probability"), "margin")


def fit_svm(train: DataFrame, features: Sequence[str], landmarks: int = 400) -> FittedModel:
    """RBF SVM (C = 1, gamma = 1 / (d x variance)) through a Nystroem feature
    map on ``landmarks`` training rows. Its margins are turned into
    probabilities by a line (Platt) that is fitted on a fifth of the rows,
    with the margins of a machine that has not seen them."""
    scale, x = _with_scale("svm", train, features)
    n = x.count()
    x = canonical_layout(x, n).cache()
    d = len(features)
    sq = sum((F.col(f) * F.col(f) for f in features), F.lit(0.0))
    total = sum((F.col(f) for f in features), F.lit(0.0))
    moments = x.agg(F.avg(sq).alias("sq"), F.avg(total).alias("tot")).first()
    variance = moments["sq"] / d - (moments["tot"] / d) ** 2
    gamma = 1.0 / (d * variance) if variance > 0 else 1.0
    picked = (x.orderBy(F.xxhash64(F.lit(SEED), F.col("row_id")), "row_id").limit(landmarks)
              .select(*features).toPandas().to_numpy(np.float64))
    sq_l = (picked * picked).sum(1)
    k_mm = np.exp(-gamma * np.maximum(sq_l[:, None] + sq_l[None, :] - 2.0 * picked @ picked.T, 0.0))
    vals, vecs = np.linalg.eigh(k_mm)
    vals = np.maximum(vals, 1e-12)
    projection = vecs @ np.diag(1.0 / np.sqrt(vals)) @ vecs.T
    kernel = KernelMap(picked, projection, gamma)

    def margins_of(machine: np.ndarray, rows: DataFrame) -> DataFrame:
        return rows.select("label", _margin(features, picked, by_landmark(machine), gamma).alias("margin"))

    def by_landmark(machine: np.ndarray) -> np.ndarray:
        return np.append(projection @ machine[:-1], machine[-1])

    apart = F.pmod(F.xxhash64(F.lit(SEED + 2), F.col("row_id")), F.lit(5)) == 0
    seen, unseen = row_blocks(x.where(~apart), features), row_blocks(x.where(apart), features)
    first = fit_machine(seen, n - n // 5, kernel)
    platt = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0, maxIter=200).fit(
        VectorAssembler(inputCols=["margin"], outputCol="m").transform(margins_of(first, x.where(apart))))
    machine = fit_machine(seen.union(unseen), n, kernel, first)
    signed = F.when(F.col("label") == 1, F.col("margin")).otherwise(-F.col("margin"))
    vectors = margins_of(machine, x).where(signed <= 1.0).count()
    for kept in (seen, unseen, x):
        kept.unpersist()
    return FittedModel("svm", list(features), scale, None,
                       {"landmarks": picked, "weights": by_landmark(machine), "gamma": gamma, "support_vectors": vectors,
                        "platt": (float(platt.coefficients[0]), float(platt.intercept))}, train_rows=n)


FITTERS = {
    "gbdt": fit_gbdt, "logistic": fit_logistic, "svm": fit_svm,
    "knn": fit_knn, "random_forest": fit_random_forest, "mlp": fit_mlp,
}


def fit_model(name: str, train: DataFrame, features: Sequence[str], **options) -> FittedModel:
    return FITTERS[name](train, features, **options)


# Persistence ------------------------------------------------------------------------

def save_model(model: FittedModel, path: str) -> None:
    """Writes the model folder, replacing an earlier save of the same model."""
    spark = SparkSession.builder.getOrCreate()  # other threads have no active session
    meta = spark.createDataFrame(
        [(model.name, model.features, model.train_rows, int(model.extra.get("k", 0)),
          float(model.extra.get("gamma", 0.0)), list(model.extra.get("platt", (0.0, 0.0))),
          int(model.extra.get("support_vectors", 0)), int(model.extra.get("best_round", 0)))],
        "name string, features array<string>, train_rows long, k int, gamma double, "
        "platt array<double>, support_vectors long, best_round int")
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")
    if model.scale:
        spark.createDataFrame(model.scale, "feature string, mean double, sd double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/scale")
    if model.pipeline is not None:
        model.pipeline.write().overwrite().save(f"{path}/model")
    if model.name == "gbdt":
        spark.createDataFrame(model.extra["trees"], TREE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
    if model.name == "mlp":
        spark.createDataFrame(weight_rows(model.extra["layers"]), WEIGHT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/weights")
    if model.name == "knn":
        model.extra["train"].write.mode("overwrite").parquet(f"{path}/train")
    if model.name == "svm":
        # The intercept has no landmark.
        rows = [(i, mark, float(w)) for i, (mark, w) in enumerate(zip([*model.extra["landmarks"].tolist(), None], model.extra["weights"]))]
        spark.createDataFrame(rows, "i int, landmark array<double>, weight double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/landmarks")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_model(spark: SparkSession, path: str) -> FittedModel | None:
    """The saved model, or None when nothing was saved at ``path``."""
    if not _exists(spark, f"{path}/meta"):
        return None
    meta = spark.read.parquet(f"{path}/meta").first()
    scale = None
    if _exists(spark, f"{path}/scale"):
        by_name = {r.feature: (r.feature, r.mean, r.sd) for r in spark.read.parquet(f"{path}/scale").collect()}
        scale = [by_name[f] for f in meta.features]
    model = FittedModel(meta.name, list(meta.features), scale, train_rows=meta.train_rows)
    if meta.name == "knn":
        model.extra = {"train": spark.read.parquet(f"{path}/train"), "k": meta.k}
    elif meta.name == "svm":
        rows = sorted(spark.read.parquet(f"{path}/landmarks").collect(), key=lambda r: r.i)
        model.extra = {"landmarks": np.array([r.landmark for r in rows[:-1]]),
                       "weights": np.array([r.weight for r in rows]), "gamma": meta.gamma,
                       "platt": tuple(meta.platt), "support_vectors": meta.support_vectors}
    elif meta.name == "gbdt":
        trees = spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees").collect()
        model.extra = {"trees": [tuple(t) for t in trees], "best_round": meta.best_round}
    elif meta.name == "mlp":
        model.extra = {"layers": layers_of(spark.read.schema(WEIGHT_SCHEMA).parquet(f"{path}/weights").collect())}
    else:
        model.pipeline = PipelineModel.load(f"{path}/model")
    return model


def logistic_coefficients(model: FittedModel) -> list[tuple[str, float]]:
    lr: LogisticRegressionModel = model.pipeline.stages[-1]
    coefs = [(f, float(c)) for f, c in zip(model.features, lr.coefficients.toArray())]
    return coefs + [("(intercept)", float(lr.intercept))]
