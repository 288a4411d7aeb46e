"""Binary classification metrics computed exactly with distributed aggregates.

Scores are first reduced to one row per distinct score with its positive
and negative counts (an aggregate that combines map-side), then cumulative
counts over the score order come from the range-partitioned running sums of
``weighted_positions``. Nothing is collected but one-row totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import attach_one_row
from quarry.operators.ordering import weighted_positions, zip_with_index


def score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row per distinct score: positives and negatives with that score."""
    return df.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"))


def cumulative_at_or_above(counts: DataFrame) -> DataFrame:
    """For each distinct score t: tp = positives with score >= t, fp = negatives with score >= t."""
    desc = counts.select((-F.col("score")).alias("_key"), "score", "pos", "neg")
    pos = weighted_positions(desc.select("_key", F.col("pos").alias("_w")), "_key", "_w")
    neg = weighted_positions(desc.select("_key", F.col("neg").alias("_w")), "_key", "_w")
    joined = desc.join(pos.select("_key", F.col("weight_before").alias("_pb")), "_key") \
        .join(neg.select("_key", F.col("weight_before").alias("_nb")), "_key")
    return joined.select("score", "pos", "neg", (F.col("_pb") + F.col("pos")).alias("tp"),
                         (F.col("_nb") + F.col("neg")).alias("fp"))


def totals(counts: DataFrame) -> DataFrame:
    return counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def auc_roc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting half."""
    counts = score_counts(df, score, label)
    cum = cumulative_at_or_above(counts)
    t = totals(counts)
    # Negatives strictly below t = N - fp(t).
    parts = attach_one_row(cum, t).select(
        (F.col("pos") * (F.col("N") - F.col("fp")) + 0.5 * F.col("pos") * F.col("neg")).alias("_a"), "P", "N")
    return parts.agg((F.sum("_a") / (F.first("P") * F.first("N"))).alias("auc_roc"))


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus a first row (null, 0, 0)."""
    counts = score_counts(df, score, label)
    cum = attach_one_row(cumulative_at_or_above(counts), totals(counts))
    points = cum.select(F.col("score").alias("threshold"), (F.col("fp") / F.col("N")).alias("fpr"),
                        (F.col("tp") / F.col("P")).alias("tpr"))
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def precision_recall_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """Precision, recall and F1 at each distinct score threshold (predict 1 when score >= t)."""
    counts = score_counts(df, score, label)
    cum = attach_one_row(cumulative_at_or_above(counts), totals(counts))
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.col("tp") / F.col("P")
    pts = cum.select(F.col("score").alias("threshold"), precision.alias("precision"), recall.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) == 0, 0.0).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return pts.withColumn("f1", f1)


def best_f1_threshold(df: DataFrame, score: str, label: str) -> DataFrame:
    """F1 by threshold, with ``is_best`` on the highest F1 (ties: higher threshold)."""
    pts = precision_recall_points(df, score, label)
    best = pts.agg(F.max(F.struct("f1", "threshold")).alias("_b"))
    return attach_one_row(pts, best).select(
        "threshold", "precision", "recall", "f1", (F.col("threshold") == F.col("_b.threshold")).alias("is_best"))


def auc_pr(df: DataFrame, score: str, label: str) -> DataFrame:
    """Trapezoid area under precision-recall over descending thresholds, from recall 0."""
    pts = precision_recall_points(df, score, label)
    indexed = zip_with_index(pts, [F.col("threshold").desc()], "_i")
    prev = indexed.select((F.col("_i") + 1).alias("_i"), F.col("recall").alias("_r0"),
                          F.col("precision").alias("_p0"))
    joined = indexed.join(prev, "_i", "left")
    r0 = F.coalesce(F.col("_r0"), F.lit(0.0))
    p0 = F.coalesce(F.col("_p0"), F.col("precision"))
    area = (F.col("recall") - r0) * (F.col("precision") + p0) / 2
    return joined.agg(F.sum(area).alias("auc_pr"))


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.when(F.col(prediction) == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"))


def binary_metrics(df: DataFrame, score: str, label: str, threshold: float) -> DataFrame:
    """n, accuracy of ``score > threshold``, ROC area and precision-recall area."""
    scored = df.withColumn("_pred", F.when(F.col(score) > threshold, 1.0).otherwise(0.0))
    out = attach_one_row(accuracy(scored, "_pred", label), auc_roc(df, score, label))
    return attach_one_row(out, auc_pr(df, score, label))
