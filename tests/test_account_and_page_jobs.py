"""Month close, unusual transactions, segments, page search and sentiment marks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import activity, month_close, search, sentiment
from quarry.plans.tweets import tweets
from tests.conftest import assert_same_as_sql

WITH_SQL = [(month_close.month_close_restatement, month_close.MONTH_CLOSE_RESTATEMENT_SQL),
            (activity.unusual_transactions, activity.UNUSUAL_TRANSACTIONS_SQL), (search.page_search, search.PAGE_SEARCH_SQL)]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[job.__name__ for job, _ in WITH_SQL])
def test_against_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same_as_sql(job(spark, folder), sql, folder)


def test_search_answers_any_phrase(spark, tmp_path):
    pages = spark.createDataFrame([("u1", "Red Apple", "apple  pie"), ("u1", "Red Apple", "apple  pie"), ("u2", None, "green apple"), ("u3", "Pear", None)],
                                  "url string, title string, body string")
    search.write_index(pages, str(tmp_path))
    found = search.search(spark, str(tmp_path), ["APPLE apple", "pie pear", "nothing", ""]).orderBy("phrase", "rank").collect()
    assert [(r.phrase, r["rank"], r.url) for r in found] == [("APPLE apple", 1, "u1"), ("APPLE apple", 2, "u2"), ("pie pear", 1, "u1"), ("pie pear", 2, "u3")]
    assert abs(found[0].score - 2 * np.log(4 / 3)) < 1e-12


def test_segments_are_nearest_to_their_mean(spark, small_dir):
    rows = activity.account_segments(spark, small_dir).toPandas()
    x = np.stack([rows.days_quiet, np.log1p(rows.n_txn), np.log1p(rows.spend)], axis=1).astype(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    means = np.stack([x[rows.segment == s].mean(axis=0) for s in range(1, 6)])
    far = ((x[:, None] - means) ** 2).sum(axis=2)
    own = far[np.arange(len(x)), rows.segment - 1]
    assert (own > far.min(axis=1) + 1e-9).sum() <= max(2, len(x) / 100)
    spend = rows.groupby("segment").spend.mean()
    assert list(spend.index) == [1, 2, 3, 4, 5] and spend.is_monotonic_decreasing


def test_segments_of_few_accounts(spark):
    def segments(rows):
        df = spark.createDataFrame(rows, "accountID string, days_quiet int, n_txn long, spend double")
        return {r.accountID: r.segment for r in activity.with_segments(df, 5).collect()}

    assert segments([]) == {} and segments([("a", 1, 2, 3.0), ("b", 1, 2, 3.0)]) == {"a": 1, "b": 1}
    assert segments([(str(i), 0, 1, 10.0 ** i) for i in range(5)]) == {str(i): 5 - i for i in range(5)}


def test_sentiment_marks(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = {r.id: r for r in sentiment.tweet_sentiment(spark, folder).collect()}
        posts = tweets(spark, folder).select("id", "target", F.coalesce("extended_tweet.full_text", "text").alias("text")).distinct().collect()
        marks = {p.target for p in posts if p.target is not None}
        assert set(found) == {p.id for p in posts if p.target is None}
        assert all(r.sentiment in marks and 1 / len(marks) - 1e-9 <= r.probability <= 1 for r in found.values())
        by_text = {}
        for p in posts:
            if p.id in found:
                by_text.setdefault(p.text, set()).add((found[p.id].sentiment, found[p.id].probability))
        assert all(len(given) == 1 for given in by_text.values())


def test_sentiment_is_learned_from_words(spark):
    rows = [(i, (i % 3) * 2, ["bad", "so", "good"][i % 3:i % 3 + 1] + ["word"]) for i in range(90)]
    examples = spark.createDataFrame(rows, "id long, target int, words array<string>")
    news = spark.createDataFrame([(1, ["good"]), (2, ["bad", "bad"]), (3, []), (4, ["unknown"])], "id long, words array<string>")
    found = {r.id: (r.sentiment, r.probability) for r in sentiment.mark_posts(examples, news).collect()}
    assert found[1][0] == 4 and found[2][0] == 0 and found[3] == found[4] and abs(found[3][1] - 1 / 3) < 1e-9
    report = sentiment.held_back_accuracy(examples).first()
    assert report.accuracy == 1.0 and report.commonest < 0.6
