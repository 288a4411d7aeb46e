"""Page classifiers on MLlib: fit on training rows, score held-out rows, evaluate.

All fitting is MLlib's distributed training. The only values brought to the
driver are model-sized: coefficients, per-class sums, objective histories and
one-row metrics.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.metrics import auc_roc
from quarry.operators.sampling import uniform

SEED = 42


def is_test_row(urlid_col: str = "urlid") -> F.Column:
    """Held-out pages: integer urlid divisible by 5, so copies of a page share a side."""
    return (F.col(urlid_col).try_cast("long") % 5) == 0


def assemble(df: DataFrame, cols, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def estimator(algorithm: str, features: str = "features", label: str = "label", **overrides):
    """The MLlib estimator and settings for ``algorithm``."""
    common = {"featuresCol": features, "labelCol": label}
    if algorithm == "logistic":
        params = {"maxIter": 10, "regParam": 0.3, "elasticNetParam": 0.8, "fitIntercept": True}
        return LogisticRegression(**common, **{**params, **overrides})
    if algorithm == "svm":
        params = {"maxIter": 10, "regParam": 0.0, "fitIntercept": True}
        return LinearSVC(**common, **{**params, **overrides})
    if algorithm == "tree":
        params = {"maxDepth": 5, "maxBins": 32, "impurity": "gini", "seed": SEED}
        return DecisionTreeClassifier(**common, **{**params, **overrides})
    if algorithm == "forest":
        params = {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "impurity": "gini", "seed": SEED}
        return RandomForestClassifier(**common, **{**params, **overrides})
    if algorithm == "boosted":
        params = {"maxIter": 10, "maxDepth": 5, "maxBins": 32, "lossType": "logistic", "seed": SEED}
        return GBTClassifier(**common, **{**params, **overrides})
    raise ValueError(f"unknown algorithm {algorithm!r}")


def class_one_probability(model_output: DataFrame, algorithm: str) -> F.Column:
    if algorithm == "svm":
        return F.lit(None).cast("double")
    return F.get(vector_to_array(F.col("probability")), 1)


def fit_and_score(train: DataFrame, test: DataFrame, algorithm: str, **overrides):
    """Fit on ``train`` (with ``features``, ``label``) and score ``test``."""
    model = estimator(algorithm, **overrides).fit(train)
    scored = model.transform(test)
    return model, scored.withColumn("p1", class_one_probability(scored, algorithm))


# ------------------------------------------------------------------ naive Bayes


def naive_bayes_fit(train: DataFrame, cols, smoothing: float = 1.0) -> dict:
    """Multinomial naive Bayes in closed form: class priors and smoothed feature shares.

    One aggregate gives, per class, the row count and the sum of each
    non-negative feature; the model is those few numbers.
    """
    clipped = [F.greatest(F.col(c), F.lit(0.0)) for c in cols]
    sums = train.groupBy("label").agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.sum(x).alias(f"_s{i}") for i, x in enumerate(clipped)]).collect()
    n_total = sum(r["_n"] for r in sums)
    model = {}
    for r in sums:
        feat = [r[f"_s{i}"] or 0.0 for i in range(len(cols))]
        denom = sum(feat) + smoothing * len(cols)
        model[float(r["label"])] = {
            "log_prior": math.log(r["_n"] / n_total),
            "log_theta": [math.log((s + smoothing) / denom) for s in feat]}
    return model


def naive_bayes_score(df: DataFrame, model: dict, cols) -> DataFrame:
    """Class scores as column expressions; posterior of class 1 and the argmax prediction."""
    clipped = [F.greatest(F.col(c), F.lit(0.0)) for c in cols]

    def score(cls):
        m = model.get(cls)
        if m is None:
            return F.lit(float("-inf"))
        expr = F.lit(m["log_prior"])
        for x, lt in zip(clipped, m["log_theta"]):
            expr = expr + x * F.lit(lt)
        return expr

    s0, s1 = score(0.0), score(1.0)
    out = df.withColumn("_s0", s0).withColumn("_s1", s1)
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("_s0") - F.col("_s1")))
    return out.withColumn("p1", p1).withColumn(
        "prediction", F.when(F.col("_s1") > F.col("_s0"), 1.0).otherwise(0.0)).drop("_s0", "_s1")


# ------------------------------------------------------------------ sweeps and tuning


def hash_split(df: DataFrame, fraction: float, seed: int, key_cols) -> tuple[DataFrame, DataFrame]:
    """Reproducible split into (first, second) with ``fraction`` of rows in the first."""
    u = uniform(key_cols, seed)
    tagged = df.withColumn("_u", u)
    return tagged.where(F.col("_u") < fraction).drop("_u"), tagged.where(F.col("_u") >= fraction).drop("_u")


def side_by_side(jobs: Sequence[Callable[[], Any]], at_once: int = 4) -> list:
    """Run Spark jobs ``at_once`` at a time and return their results in order.

    Many small jobs leave most of a cluster idle between their stages; side by
    side they fill each other's gaps.
    """
    inherit = inheritable_thread_target(SparkSession.getActiveSession())
    with ThreadPool(min(at_once, max(len(jobs), 1))) as pool:
        return pool.map(lambda job: job(), [inherit(job) for job in jobs], chunksize=1)


def fit_settings(estimator, settings: Sequence[Mapping[str, Any]], train: DataFrame, judge: Callable[[Any], Any], at_once: int = 4) -> list:
    """Fit ``estimator`` with each of ``settings``, side by side over one ``train``, and return what ``judge`` says of each model.

    Cache ``train``: every fit reads it. Only the models in work are kept.
    """
    maps = [{estimator.getParam(name): value for name, value in setting.items()} for setting in settings]
    models = estimator.fitMultiple(train, maps)

    def one():
        number, model = next(models)  # safe among threads; the fit runs in here
        return number, judge(model)

    return [result for _, result in sorted(side_by_side([one] * len(maps), at_once), key=lambda found: found[0])]


def logistic_grid():
    """regParam {0.1, 0.01} x fitIntercept {true, false} x elasticNetParam {0, .25, .5, .75, 1}."""
    return [{"regParam": r, "fitIntercept": fi, "elasticNetParam": en}
            for r in (0.1, 0.01) for fi in (True, False) for en in (0.0, 0.25, 0.5, 0.75, 1.0)]


def scaled(df: DataFrame, features: str = "features", out: str = "scaled_features") -> DataFrame:
    return StandardScaler(inputCol=features, outputCol=out, withMean=False, withStd=True).fit(df).transform(df)


def auc_of(scored: DataFrame) -> float:
    return auc_roc(scored, "p1", "label").first()[0]


def mlp_estimator(layers=(4, 5, 4, 3), block_size: int = 128, max_iter: int = 100, seed: int = 1234):
    return MultilayerPerceptronClassifier(layers=list(layers), blockSize=block_size, maxIter=max_iter, seed=seed)
