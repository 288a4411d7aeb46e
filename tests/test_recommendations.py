"""Recommended and similar films, by brute force on small ratings made up for the tests."""

import numpy as np

from quarry.plans import recommendations as rec
from quarry.tables import read_table
from tests.conftest import assert_same_as_sql


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at int")


def test_latest_rating_counts(spark):
    rows = [(1, 5, 3, 100), (1, 5, 4, 200), (1, 5, 2, 200), (1, 5, 5, 50), (2, 5, 1, 1), (2, 5, 1, 1)]
    assert sorted(map(tuple, rec.latest_ratings(_ratings(spark, rows)).collect())) == [(1, 5, 4), (2, 5, 1)]


def test_best_unseen_films_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rec, "FILMS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    rows = [(u, int(m), int(3 + 2 * np.sign((u % 2) - 0.5) * np.sign((m % 2) - 0.5)), 1)
            for u in range(40) for m in rng.choice(25, 25 if u == 0 else 23 if u == 1 else 8, replace=False)]
    latest = rec.latest_ratings(_ratings(spark, rows))
    model = rec.fit_tastes(latest, rank=4, turns=5)
    found = {}
    for r in rec.best_unseen(model, latest, 5).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append((r["rank"], r.movie_id, r.score))
    users, films = ({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    seen = {(u, m) for u, m, _, _ in rows}
    assert set(found) == set(range(1, 40)) and len(found[1]) == 2  # the first viewer has seen everything
    for u, picks in found.items():
        wanted = sorted((float(users[u] @ v) for m, v in films.items() if (u, m) not in seen), reverse=True)[:5]
        assert [p[0] for p in picks] == list(range(1, len(wanted) + 1)) and np.allclose([p[2] for p in picks], wanted, atol=1e-5)
        assert all((u, p[1]) not in seen for p in picks)
    liked = [(u % 2) == (picks[0][1] % 2) for u, picks in found.items() if u > 1]
    assert sum(liked) > 0.9 * len(liked)


def test_recommendations_beat_the_mean(spark, small_dir):
    found = rec.film_recommendations(spark, small_dir).collect()
    ratings = read_table(spark, small_dir, "movie_ratings").collect()
    seen = {(r.user_id, r.movie_id) for r in ratings}
    assert {r.user_id for r in found} == {r.user_id for r in ratings}
    assert not seen & {(r.user_id, r.movie_id) for r in found} and len({(r.user_id, r.movie_id) for r in found}) == len(found)
    latest = rec.latest_ratings(read_table(spark, small_dir, "movie_ratings"))
    errors = rec.fit_tastes(latest).transform(latest).collect()
    mean = np.mean([r.rating for r in errors])
    assert np.mean([(r.prediction - r.rating) ** 2 for r in errors]) < np.mean([(r.rating - mean) ** 2 for r in errors])
    assert rec.prediction_error(latest).first().n_ratings > 0


def test_recommendations_for_ids_beyond_32_bits(spark, tmp_path):
    rows = [((u + 1) << 33, (m << 40) - 5, 1 + (u + m) % 5, 1) for u in range(12) for m in range(12) if (u + m) % 3]
    _ratings(spark, rows).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    found = rec.film_recommendations(spark, str(tmp_path)).collect()
    assert {(r.user_id, r.movie_id) for r in found} == {((u + 1) << 33, (m << 40) - 5) for u in range(12) for m in range(12) if (u + m) % 3 == 0}


def test_similar_films_against_sql(spark, small_dir, odd_dir, monkeypatch):
    monkeypatch.setattr(rec, "VIEWERS_AT_ONCE", 5)
    for folder in (small_dir, odd_dir):
        assert_same_as_sql(rec.similar_films(spark, folder), rec.SIMILAR_FILMS_SQL, folder)
