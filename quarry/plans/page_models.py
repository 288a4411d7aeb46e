"""Page classification jobs: each algorithm fitted on training pages and scored
on held-out pages, plus the end-to-end job, tuning, sweeps and comparisons.

Held-out pages are those whose integer ``urlid`` is divisible by 5, so the
copies of a page always fall on the same side.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models import classifiers as clf
from quarry.models.metrics import accuracy, auc_roc
from quarry.plans.pages import FEATURES, one_hot_with_features, page_features_typed
from quarry.session import work_dir
from quarry.sources.files import write_csv

log = logging.getLogger(__name__)
OUTPUT = ["url", "label", "prediction", "probability"]


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    data = clf.assemble(page_features_typed(spark, data_dir), FEATURES)
    return data.where(~clf.is_test_row()), data.where(clf.is_test_row())


def _classifier(spark: SparkSession, data_dir: str, algorithm: str, save: bool = True) -> DataFrame:
    train, test = _split(spark, data_dir)
    model, scored = clf.fit_and_score(train, test, algorithm)
    if save:
        model.write().overwrite().save(f"{work_dir(spark, 'page_' + algorithm)}/model")
    return scored.select("url", "label", "prediction", F.col("p1").alias("probability"))


def page_classifier_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (10 iterations, regParam 0.3, elastic net 0.8) on held-out pages."""
    return _classifier(spark, data_dir, "logistic")


def page_classifier_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (10 iterations, no regularisation); prediction from the margin sign."""
    return _classifier(spark, data_dir, "svm")


def page_classifier_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree (depth 5, 32 bins, gini)."""
    return _classifier(spark, data_dir, "tree")


def page_classifier_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 5, 32 bins, gini)."""
    return _classifier(spark, data_dir, "forest")


def page_classifier_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (10 rounds, depth 5, 32 bins, logistic loss)."""
    return _classifier(spark, data_dir, "boosted")


def page_classifier_naive_bayes(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes with closed-form class scores on clipped, non-negative features."""
    typed = page_features_typed(spark, data_dir)
    train, test = typed.where(~clf.is_test_row()), typed.where(clf.is_test_row())
    model = clf.naive_bayes_fit(train, FEATURES, smoothing)
    scored = clf.naive_bayes_score(test, model, FEATURES)
    return scored.select("url", "label", "prediction", F.col("p1").alias("probability"))


def _nb_sql(smoothing: float) -> str:
    clip = {c: f"greatest({c}, 0.0)" for c in FEATURES}
    from quarry.plans.pages import TYPED_PAGE_FIELDS_SQL
    sums = ", ".join(f"SUM({clip[c]}) AS s_{c}" for c in FEATURES)
    total = " + ".join(f"s_{c}" for c in FEATURES)
    score = " + ".join(f"{clip[c]} * ln((m.s_{c} + {smoothing}) / (m.tot + {smoothing} * 22))" for c in FEATURES)
    return f"""
WITH t AS ({TYPED_PAGE_FIELDS_SQL}),
train AS (SELECT * FROM t WHERE TRY_CAST(urlid AS BIGINT) % 5 <> 0),
test AS (SELECT * FROM t WHERE TRY_CAST(urlid AS BIGINT) % 5 = 0),
m0 AS (SELECT label, COUNT(*) AS n, {sums} FROM train GROUP BY label),
m AS (SELECT *, {total} AS tot, ln(n / (SELECT COUNT(*) FROM train)) AS lp FROM m0),
s AS (SELECT test.url, test.label,
        (SELECT m.lp + {score} FROM m WHERE m.label = 0.0) AS s0,
        (SELECT m.lp + {score} FROM m WHERE m.label = 1.0) AS s1 FROM test)
"""


PAGE_CLASSIFIER_NAIVE_BAYES_SQL = _nb_sql(1.0) + """
SELECT url, label, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction, 1 / (1 + exp(s0 - s1)) AS probability FROM s
"""

SMOOTHING_VALUES = [0.001, 0.01, 0.1, 1.0, 10.0]


def page_bayes_smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set ROC area of naive Bayes for each smoothing value."""
    typed = page_features_typed(spark, data_dir)
    train, test = typed.where(~clf.is_test_row()), typed.where(clf.is_test_row())
    parts = []
    for s in SMOOTHING_VALUES:
        scored = clf.naive_bayes_score(test, clf.naive_bayes_fit(train, FEATURES, s), FEATURES)
        parts.append(auc_roc(scored, "p1", "label").select(F.lit(s).alias("smoothing"), F.col("auc_roc").alias("auc")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PAGE_BAYES_SMOOTHING_SWEEP_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + _nb_sql(s) + f"""
, p AS (SELECT label, 1 / (1 + exp(s0 - s1)) AS p1 FROM s)
SELECT CAST({s} AS DOUBLE) AS smoothing,
  (SELECT SUM(CASE WHEN a.p1 > b.p1 THEN 1.0 WHEN a.p1 = b.p1 THEN 0.5 ELSE 0.0 END) FROM p a, p b
   WHERE a.label = 1 AND b.label = 0) /
  ((SELECT COUNT(*) FROM p WHERE label = 1) * (SELECT COUNT(*) FROM p WHERE label = 0)) AS auc)""" for s in SMOOTHING_VALUES)


def page_classifier_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilayer perceptron 4-5-4-3 (block 128, 100 iterations) on a 60/40 split with seed 1234.

    The four inputs are the first four typed page features; the 60/40 split
    is a hash of the url and the seed, so it is the same on any cluster.
    """
    typed = page_features_typed(spark, data_dir)
    data = clf.assemble(typed, FEATURES[:4])
    train, test = clf.hash_split(data, 0.6, 1234, ["url"])
    model = clf.mlp_estimator().fit(train)
    scored = model.transform(test)
    return scored.select("url", "label", "prediction",
                         F.get(vector_to_array("probability"), 1).alias("probability"))


def page_logistic_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective value per iteration of the page logistic regression."""
    train, _ = _split(spark, data_dir)
    model = clf.estimator("logistic").fit(train)
    history = list(enumerate(model.summary.objectiveHistory))
    return spark.createDataFrame(history, "iteration int, objective double")


def page_logistic_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation ROC area of 20 logistic settings (80/20 within train) and the winner's test area."""
    train, test = _split(spark, data_dir)
    fit_part, validate = clf.hash_split(train, 0.8, clf.SEED, ["url"])
    fit_part, validate = fit_part.cache(), validate.cache()
    grid = clf.logistic_grid()
    judged = clf.fit_settings(clf.estimator("logistic"), grid, fit_part, lambda model: (clf.auc_of(_with_p1(model.transform(validate))), model))
    aucs = [auc for auc, _ in judged]
    best = max(range(len(grid)), key=lambda i: (aucs[i] is not None, aucs[i] or 0.0, -i))
    test_auc = clf.auc_of(_with_p1(judged[best][1].transform(test)))
    out = [(g["regParam"], g["fitIntercept"], g["elasticNetParam"], auc, i == best, test_auc if i == best else None)
           for i, (g, auc) in enumerate(zip(grid, aucs, strict=True))]
    fit_part.unpersist()
    validate.unpersist()
    return spark.createDataFrame(out, "reg_param double, fit_intercept boolean, elastic_net double, auc double, "
                                      "is_best boolean, test_auc double")


def _with_p1(scored: DataFrame, source: str = "probability") -> DataFrame:
    return scored.withColumn("p1", F.get(vector_to_array(source), 1))


def page_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC area per value of one parameter at a time.

    Iterations {1, 5, 10, 50} and L2 strength {0.001 ... 10} of logistic
    regression, step size {0.001 ... 10} of logistic regression trained by
    stochastic gradient descent, naive Bayes smoothing {0.001 ... 10}, and
    tree depth {1-5, 10, 20} for each impurity.
    """
    train, test = _split(spark, data_dir)
    train, test = train.cache(), test.cache()
    typed = page_features_typed(spark, data_dir)
    nb_train, nb_test = typed.where(~clf.is_test_row()), typed.where(clf.is_test_row())
    plain = clf.estimator("logistic", regParam=0.0, elasticNetParam=0.0)
    values = (0.001, 0.01, 0.1, 1.0, 10.0)

    def test_auc(model):
        return clf.auc_of(_with_p1(model.transform(test)))

    def bayes_auc(smoothing):
        return clf.auc_of(clf.naive_bayes_score(nb_test, clf.naive_bayes_fit(nb_train, FEATURES, smoothing), FEATURES))

    rows = []
    for name, tried in (("maxIter", (1, 5, 10, 50)), ("regParam", values)):
        aucs = clf.fit_settings(plain, [{name: value} for value in tried], train, test_auc)
        rows += [("logistic", name, "", float(value), auc) for value, auc in zip(tried, aucs, strict=True)]
    for algorithm, name, tried, judge in (("naive_bayes", "smoothing", SMOOTHING_VALUES, bayes_auc),
                                          ("logistic_sgd", "stepSize", values, partial(_sgd_auc, spark, train, test))):
        aucs = clf.side_by_side([partial(judge, value) for value in tried])
        rows += [(algorithm, name, "", value, auc) for value, auc in zip(tried, aucs, strict=True)]
    trees = [{"impurity": impurity, "maxDepth": depth} for impurity in ("gini", "entropy") for depth in (1, 2, 3, 4, 5, 10, 20)]
    aucs = clf.fit_settings(clf.estimator("tree"), trees, train, test_auc)
    rows += [("tree", "maxDepth", t["impurity"], float(t["maxDepth"]), auc) for t, auc in zip(trees, aucs, strict=True)]
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "algorithm string, parameter string, impurity string, value double, auc double")


def _sgd_auc(spark: SparkSession, train: DataFrame, test: DataFrame, step: float, iterations: int = 10) -> float:
    """Test ROC area of logistic regression trained by SGD with ``step`` (MLlib's RDD trainer).

    Only this trainer exposes a step size; rows become labelled points on
    the executors and only the model's weights come back to the driver.
    """
    from pyspark.mllib.classification import LogisticRegressionWithSGD
    from pyspark.mllib.regression import LabeledPoint
    points = train.select("label", *FEATURES).rdd.map(lambda r: LabeledPoint(r[0], list(r[1:])))
    model = LogisticRegressionWithSGD.train(points, iterations=iterations, step=step, miniBatchFraction=1.0,
                                            intercept=True)
    weights, intercept = [float(w) for w in model.weights], float(model.intercept)
    margin = F.lit(intercept)
    for w, c in zip(weights, FEATURES):
        margin = margin + F.lit(w) * F.col(c)
    scored = test.select("label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("p1"))
    return clf.auc_of(scored)


def page_regularization_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test ROC area of logistic regression per L2 strength on one 60/40 split."""
    data = clf.assemble(page_features_typed(spark, data_dir), FEATURES)
    train, test = clf.hash_split(data, 0.6, clf.SEED, ["url"])
    train, test = train.cache(), test.cache()
    strengths = (0.0, 0.001, 0.0025, 0.005, 0.01)
    aucs = clf.fit_settings(clf.estimator("logistic", elasticNetParam=0.0, maxIter=100), [{"regParam": reg} for reg in strengths], train,
                            lambda model: tuple(clf.auc_of(_with_p1(model.transform(part))) for part in (train, test)))
    rows = [(reg, *both) for reg, both in zip(strengths, aucs, strict=True)]
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "reg_param double, train_auc double, test_auc double")


def page_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC area per algorithm on raw, scaled and category-enriched features."""
    typed = one_hot_with_features(page_features_typed(spark, data_dir)).withColumnRenamed("features", "_enriched")
    base = clf.assemble(typed, FEATURES).withColumn("enriched", array_to_vector("_enriched"))
    base = clf.scaled(base, "features", "scaled_features")
    train, test = base.where(~clf.is_test_row()).cache(), base.where(clf.is_test_row()).cache()
    rows = []
    for feature_set, col in (("raw", "features"), ("scaled", "scaled_features"), ("category", "enriched")):
        for algorithm in ("logistic", "svm", "tree", "naive_bayes"):
            if algorithm == "naive_bayes":
                if feature_set != "raw":
                    continue
                scored = clf.naive_bayes_score(test, clf.naive_bayes_fit(train, FEATURES, 1.0), FEATURES)
            else:
                model = clf.estimator(algorithm, features=col).fit(train)
                scored = model.transform(test)
                raw = "rawPrediction" if algorithm == "svm" else "probability"
                scored = scored.withColumn("p1", F.get(vector_to_array(raw), 1))
            acc = accuracy(scored, "prediction", "label").first()["accuracy"]
            rows.append((algorithm, feature_set, acc, clf.auc_of(scored)))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "algorithm string, feature_set string, accuracy double, auc double")


ALGORITHMS = ("logistic", "tree", "forest", "boosted", "bayes", "svm")


def classification_job(spark: SparkSession, raw: DataFrame, algorithm: str, export_dir: str) -> DataFrame:
    """Clean raw pages, fit ``algorithm`` on training rows, score every page, export predictions.

    Writes the predictions as delimited text with a header under
    ``export_dir`` and logs the held-out accuracy.
    """
    from quarry.plans.pages import typed_pages
    typed = typed_pages(raw).withColumn("is_test", clf.is_test_row())
    if algorithm == "bayes":
        model = clf.naive_bayes_fit(typed.where(~F.col("is_test")), FEATURES)
        scored = clf.naive_bayes_score(typed, model, FEATURES)
    else:
        data = clf.assemble(typed, FEATURES)
        model = clf.estimator(algorithm).fit(data.where(~F.col("is_test")))
        scored = model.transform(data)
    out = scored.select("url", "label", "prediction", "is_test")
    write_csv(out, export_dir, header=True)
    written = spark.read.schema("url string, label double, prediction double, is_test boolean") \
        .option("header", True).csv(export_dir)
    acc = accuracy(written.where(F.col("is_test")), "prediction", "label").first()["accuracy"]
    log.info("held-out accuracy of %s: %s", algorithm, acc)
    return written


def page_classification_job(spark: SparkSession, data_dir: str, algorithm: str = "logistic") -> DataFrame:
    """The whole classification job with the default algorithm."""
    from quarry.plans.pages import raw_pages
    return classification_job(spark, raw_pages(spark, data_dir), algorithm,
                              f"{work_dir(spark, 'page_classification')}/predictions")
