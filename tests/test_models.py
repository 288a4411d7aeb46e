"""Model jobs: closed forms by hand, metrics against MLlib's evaluators, learnable data."""

import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quarry.models import classifiers as clf
from quarry.models.metrics import auc_roc
from quarry.plans import page_models
from quarry.plans import sales as sl


def test_naive_bayes_closed_form(spark):
    rows = [(1.0, 2.0, 0.0), (1.0, 1.0, -3.0), (0.0, 0.0, 4.0)]
    df = spark.createDataFrame(rows, "label double, a double, b double")
    model = clf.naive_bayes_fit(df, ["a", "b"], smoothing=1.0)
    # Class 1: sums a=3, b=0 (negative raised to 0); class 0: a=0, b=4.
    assert math.isclose(model[1.0]["log_theta"][0], math.log(4 / 5))
    assert math.isclose(model[0.0]["log_theta"][1], math.log(5 / 6))
    assert math.isclose(model[1.0]["log_prior"], math.log(2 / 3))
    scored = clf.naive_bayes_score(spark.createDataFrame([(2.0, 1.0)], "a double, b double"), model, ["a", "b"])
    r = scored.first()
    s1 = math.log(2 / 3) + 2 * math.log(4 / 5) + 1 * math.log(1 / 5)
    s0 = math.log(1 / 3) + 2 * math.log(1 / 6) + 1 * math.log(5 / 6)
    assert r.prediction == 1.0 and math.isclose(r.p1, 1 / (1 + math.exp(s0 - s1)))


def test_auc_matches_brute_force_and_mllib(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 400)
    s = np.round(y * 0.5 + rng.normal(0, 0.7, 400), 1)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(s, y)], "score double, label double")
    ours = auc_roc(df, "score", "label").first()[0]
    pos, neg = s[y == 1], s[y == 0]
    brute = np.mean([[1.0 if p > q else 0.5 if p == q else 0.0 for q in neg] for p in pos])
    assert abs(ours - brute) < 1e-12
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(df)
    assert abs(ours - theirs) < 1e-3


def test_classifier_beats_chance_on_learnable_data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, (600, 2))
    rows = [(str(i), float(a), float(b), float(a + 0.5 * b > 0)) for i, (a, b) in enumerate(x)]
    df = clf.assemble(spark.createDataFrame(rows, "urlid string, a double, b double, label double"), ["a", "b"])
    train, test = df.where(~clf.is_test_row()), df.where(clf.is_test_row())
    for algorithm in ("logistic", "tree", "svm"):
        _, scored = clf.fit_and_score(train, test, algorithm, **({"regParam": 0.0} if algorithm == "logistic" else {}))
        acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc > 0.85, algorithm


def test_sales_model_matches_least_squares(spark, small_dir):
    cleaned = sl.sales_features(sl.clean_sales(sl.sales(spark, small_dir))).toPandas()
    lab = cleaned[cleaned.Item_Outlet_Sales.notna()]
    unl = cleaned[cleaned.Item_Outlet_Sales.isna()]
    X = np.c_[np.ones(len(lab)), lab[sl.FEATURE_COLUMNS].values]
    beta = np.linalg.lstsq(X, lab.Item_Outlet_Sales.values, rcond=None)[0]
    want = np.sort(np.c_[np.ones(len(unl)), unl[sl.FEATURE_COLUMNS].values] @ beta)
    got = np.sort(sl.outlet_sales_regression(spark, small_dir).toPandas().prediction.values)
    assert len(got) == len(want) and np.allclose(got, want, rtol=1e-5, atol=1e-3)


def test_settings_side_by_side_equal_single_fits(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(0, 1, (400, 2))
    rows = [(float(a), float(b), float(a + b + rng.normal(0, 1) > 0)) for a, b in x]
    train = clf.assemble(spark.createDataFrame(rows, "a double, b double, label double"), ["a", "b"]).cache()

    def judge(model):
        return [round(float(c), 9) for c in (*model.coefficients, model.intercept)]

    settings = [{"regParam": r, "maxIter": i} for r in (0.0, 0.1, 1.0) for i in (1, 20)]
    together = clf.fit_settings(clf.estimator("logistic"), settings, train, judge, at_once=3)
    assert together == [judge(clf.estimator("logistic", **s).fit(train)) for s in settings]
    assert len({tuple(t) for t in together}) > 3
    trees = clf.fit_settings(clf.estimator("tree"), [{"maxDepth": d} for d in (3, 1, 2)], train, lambda m: m.depth)
    assert trees == [3, 1, 2]
    assert clf.side_by_side([]) == [] and clf.side_by_side([lambda: 1, lambda: 2]) == [1, 2]


def test_sweeps_and_tuning(spark, small_dir):
    sweep = page_models.page_parameter_sweep(spark, small_dir).collect()
    assert len(sweep) == 33 and all(r.auc is None or 0 <= r.auc <= 1 for r in sweep)
    logistic = {(r.parameter, r.value): r.auc for r in sweep if r.algorithm == "logistic"}
    train, test = page_models._split(spark, small_dir)
    _, scored = clf.fit_and_score(train, test, "logistic", regParam=0.1, elasticNetParam=0.0)
    assert abs(logistic["regParam", 0.1] - clf.auc_of(scored)) < 1e-9
    tuned = page_models.page_logistic_tuning(spark, small_dir).collect()
    best = [r for r in tuned if r.is_best]
    assert len(tuned) == 20 and len(best) == 1 and best[0].auc == max(r.auc for r in tuned) and best[0].test_auc is not None
    assert [r.reg_param for r in page_models.page_regularization_holdout(spark, small_dir).collect()] == [0.0, 0.001, 0.0025, 0.005, 0.01]
