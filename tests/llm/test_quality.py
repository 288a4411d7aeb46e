"""Quality scores on texts made up for the tests, and on held-out labelled documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import quality, queries
from quarry.tables import read_table


def _text(rng, words, end=""):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + end for _ in range(words))


def _plain_score(model, text):
    """One labelled text after another."""
    def unit(counts):
        made = np.log1p(counts) @ model.space
        return made / max(np.linalg.norm(made), 1e-9)

    own = unit(quality.terms(text))
    near = [max(float(own @ other), 0.0) for other in model.vectors]
    least = sorted(near)[-min(model.neighbours, len(near))]
    votes = [(s ** quality.SHARPNESS * w, label) for s, w, label in zip(near, model.weights, model.labels) if s >= least - 1e-6]
    return sum(v * label for v, label in votes) / sum(v for v, _ in votes)


def test_votes_of_the_nearest_by_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, 40, "$$" if i % 4 == 0 else "")) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels, F.col("doc_id") < 80, per_class=30)
    assert 30 < len(model.labels) < 80 and abs(model.weights.sum() - 80) < 1e-6
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((found[i] >= 0.5) == (i % 4 != 0) for i in range(120))
    assert all(abs(found[i] - _plain_score(model, text)) < 0.02 for i, text in rows)


def test_terms_of_long_texts(monkeypatch):
    text = "Some words, --- and   MORE: äöü!\n" * 9
    whole = quality.terms(text)
    monkeypatch.setattr(quality, "BLOCK", 7)
    assert (quality.terms(text) == whole).all() and whole.sum() > 0
    assert quality.terms(None).sum() == quality.terms("").sum() == 0 and quality.terms("x").sum() == 2


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(None, None, 1.0), (1, "", 2.0), (1, "text", 3.0)], "doc_id long, text string, Score double")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, F.lit(True))
    assert quality.score_quality(docs, model).columns == ["doc_id", "score"]
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5] * 3
    assert quality.score_quality(docs.limit(0), model).collect() == []
    one = quality.fit_quality(docs, spark.createDataFrame([(1, 1)], labels.schema), F.lit(True))
    assert [r.score for r in quality.score_quality(docs, one).collect()] == [1.0] * 3


def test_held_out_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = queries.quality_scores(spark, folder).collect()
        assert len(rows) == read_table(spark, folder, "documents").count() and all(0 <= r.score <= 1 for r in rows)
        known = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect() if r.quality is not None}
        right = [r.predicted == known[r.doc_id] for r in rows if r.held_out and r.doc_id in known]
        assert sum(right) >= 0.93 * len(right) > 20
