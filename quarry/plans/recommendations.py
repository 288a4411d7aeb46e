"""What viewers may like next, and which films resemble each other, learned from all ratings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import zip_with_index
from quarry.session import ensure_checkpoint_dir, work_dir
from quarry.tables import read_table

SEED = 7
FILMS_AT_ONCE, VIEWERS_AT_ONCE = 4096, 1024


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per viewer and film: the latest, the highest if several share its time."""
    last = F.max(F.struct("rated_at", "rating"))["rating"]
    return ratings.groupBy("user_id", "movie_id").agg(last.alias("rating"))


def fit_tastes(latest: DataFrame, rank: int = 16, turns: int = 10, strength: float = 0.1) -> ALSModel:
    """Factors of viewers and films by alternating least squares. Ids must fit 32 bits."""
    ensure_checkpoint_dir(latest.sparkSession)
    return ALS(rank=rank, maxIter=turns, regParam=strength, seed=SEED, userCol="user_id", itemCol="movie_id", ratingCol="rating",
               coldStartStrategy="drop").fit(latest)


def short_numbers(ratings: DataFrame) -> dict[str, DataFrame]:
    """For ``user_id`` and ``movie_id``, where they don't fit 32 bits: each id with a ``number`` that does."""
    columns = ["user_id", "movie_id"]
    ends = ratings.agg(*[end(c).alias(f"{end.__name__}_{c}") for c in columns for end in (F.min, F.max)]).first()
    wide = [c for c in columns if ends[f"min_{c}"] is not None and not -1 << 31 <= ends[f"min_{c}"] <= ends[f"max_{c}"] < 1 << 31]
    return {c: zip_with_index(ratings.select(c).where(F.col(c).isNotNull()).distinct(), [c], "number") for c in wide}


def prediction_error(latest: DataFrame, held_back: float = 0.1) -> DataFrame:
    """Learn without a share of the ratings and predict these: mean squared error, and that of the mean rating.

    Held-back ratings of viewers or films that are unknown without them can't be predicted and don't count.
    """
    chance = F.pmod(F.xxhash64(F.lit("held back"), "user_id", "movie_id"), F.lit(1 << 20)) / float(1 << 20)
    train, test = latest.where(chance >= held_back), latest.where(chance < held_back)
    mean = train.agg(F.avg("rating")).first()[0]
    missed = fit_tastes(train).transform(test)
    return missed.agg(F.count(F.lit(1)).alias("n_ratings"), F.avg((F.col("prediction") - F.col("rating")) ** 2).alias("mse"),
                      F.avg((F.col("rating") - F.lit(mean)) ** 2).alias("mse_of_mean"))


def best_unseen(model: ALSModel, latest: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` films with the highest predicted rating that each viewer hasn't rated; all if there are fewer.

    Every task gets the films' factors (the catalogue, not the ratings, sets
    their size) and scores some viewers against some films at a time, keeping
    the best so far, so viewers and films never meet as rows.
    """
    films = model.itemFactors.orderBy("id").toArrow()
    ids = films.column("id").to_numpy().astype(np.int64)
    factors = np.array(films.column("features").to_pylist(), np.float32).reshape(len(ids), -1)
    seen = latest.groupBy(F.col("user_id").cast("int").alias("id")).agg(F.collect_set("movie_id").alias("seen"))  # within the catalogue
    viewers = model.userFactors.join(seen, "id").select("id", "features", "seen")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, VIEWERS_AT_ONCE):
                batch = whole.slice(start, VIEWERS_AT_ONCE)
                tastes = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                seen_films = np.searchsorted(ids, batch.column(2).flatten().to_numpy())
                owners = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
                score, film = np.zeros((batch.num_rows, 0), np.float32), np.zeros((batch.num_rows, 0), np.int64)
                for first in range(0, len(ids), FILMS_AT_ONCE):
                    part = tastes @ factors[first:first + FILMS_AT_ONCE].T
                    here = (seen_films >= first) & (seen_films < first + part.shape[1])
                    part[owners[here], seen_films[here] - first] = -np.inf
                    score = np.concatenate((score, part), axis=1)
                    film = np.concatenate((film, np.broadcast_to(ids[first:first + part.shape[1]], part.shape)), axis=1)
                    best = np.argsort(-score, axis=1, kind="stable")[:, :count]
                    score, film = np.take_along_axis(score, best, 1), np.take_along_axis(film, best, 1)
                row, place = np.nonzero(np.isfinite(score))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()).take(pa.array(row)), pa.array(place + 1, pa.int32()), pa.array(film[row, place]),
                     pa.array(score[row, place].astype(np.float64))], names=["user_id", "rank", "movie_id", "score"])

    return viewers.mapInArrow(choose, "user_id long, rank int, movie_id long, score double")


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen films for every viewer, best first, with the predicted rating.

    How well ratings are predicted that weren't learned from is written to the
    work folder, in ``error`` beside the recommendations.
    """
    root = work_dir(spark, "film_recommendations")
    latest_ratings(read_table(spark, data_dir, "movie_ratings")).write.parquet(f"{root}/latest")
    latest = spark.read.parquet(f"{root}/latest")
    numbers = short_numbers(latest)
    if numbers:
        for column, ids in numbers.items():
            latest = latest.join(ids, column, "left").drop(column).withColumnRenamed("number", column)
        latest.write.parquet(f"{root}/numbered")
        latest = spark.read.parquet(f"{root}/numbered")
    prediction_error(latest).write.parquet(f"{root}/error")
    best = best_unseen(fit_tastes(latest), latest)
    for column, ids in numbers.items():
        best = best.withColumnRenamed(column, "number").join(ids, "number").drop("number")
    best.select("user_id", "rank", "movie_id", "score").write.parquet(f"{root}/recommendations")
    return spark.read.parquet(f"{root}/recommendations")


def common_ratings(latest: DataFrame) -> DataFrame:
    """For films ``a`` < ``b`` that a viewer has rated both: the sum of rating products and the number of such viewers.

    Each task adds up the products of its viewers as matrices over the catalogue
    and passes on their cells, so no pair of ratings ever becomes a row. A task
    thus needs memory for the catalogue's size squared.
    """
    ids = np.array([row[0] for row in latest.select("movie_id").distinct().orderBy("movie_id").collect()], np.int64)  # the catalogue
    rated = latest.groupBy("user_id").agg(F.collect_list("movie_id").alias("films"), F.collect_list(F.col("rating").cast("double")).alias("ratings"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, viewers = np.zeros((len(ids), len(ids))), np.zeros((len(ids), len(ids)))
        for whole in batches:
            for start in range(0, whole.num_rows, VIEWERS_AT_ONCE):
                batch = whole.slice(start, VIEWERS_AT_ONCE)
                owners = np.repeat(np.arange(batch.num_rows), batch.column(0).value_lengths().to_numpy())
                place = np.searchsorted(ids, batch.column(0).flatten().to_numpy())
                values, there = np.zeros((batch.num_rows, len(ids))), np.zeros((batch.num_rows, len(ids)))
                values[owners, place], there[owners, place] = batch.column(1).flatten().to_numpy(), 1
                products += values.T @ values
                viewers += there.T @ there
        a, b = np.nonzero(np.triu(viewers, 1))
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(products[a, b]), pa.array(viewers[a, b].astype(np.int64))],
                                         names=["a", "b", "product", "n_common"])

    parts = rated.select("films", "ratings").mapInArrow(multiply, "a long, b long, product double, n_common long")
    return parts.groupBy("a", "b").agg(F.sum("product").alias("product"), F.sum("n_common").alias("n_common"))


def similar_films(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """For every film the ``count`` others that its viewers rated most alike, by cosine similarity of the ratings."""
    root = work_dir(spark, "similar_films")
    latest_ratings(read_table(spark, data_dir, "movie_ratings")).write.parquet(f"{root}/latest")
    latest = spark.read.parquet(f"{root}/latest")
    sizes = latest.groupBy("movie_id").agg(F.sum(F.col("rating").cast("double") ** 2).alias("size")).where("size > 0")
    a, b = (sizes.select(F.col("movie_id").alias(c), F.col("size").alias(f"size_{c}")) for c in "ab")
    pairs = common_ratings(latest).join(a, "a").join(b, "b").withColumn("similarity", F.col("product") / F.sqrt(F.col("size_a") * F.col("size_b")))
    ways = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_id")),
                             F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_id"))))
    both = pairs.select(ways.alias("way"), "similarity", "n_common").select("way.*", "similarity", "n_common")
    # Rounding makes a tie of similarities that differ in their last digits only. A film has at most a catalogue of partners.
    order = Window.partitionBy("movie_id").orderBy(F.round("similarity", 9).desc(), "similar_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "movie_id", "rank", "similar_id", "similarity", "n_common")


SIMILAR_FILMS_SQL = """
WITH latest AS (
  SELECT user_id, movie_id, arg_max(rating, struct_pack(t := rated_at, r := rating)) AS rating FROM movie_ratings GROUP BY user_id, movie_id),
sizes AS (SELECT movie_id, sqrt(SUM(rating * rating)) AS size FROM latest GROUP BY movie_id HAVING size > 0),
pairs AS (
  SELECT x.movie_id, y.movie_id AS similar_id, SUM(x.rating * y.rating) AS product, COUNT(*) AS n_common
  FROM latest x JOIN latest y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL),
ranked AS (
  SELECT p.movie_id, similar_id, product / (a.size * b.size) AS similarity, n_common,
    row_number() OVER (PARTITION BY p.movie_id ORDER BY round(product / (a.size * b.size), 9) DESC, similar_id) AS rank
  FROM pairs p JOIN sizes a ON a.movie_id = p.movie_id JOIN sizes b ON b.movie_id = similar_id)
SELECT movie_id, rank, similar_id, similarity, n_common FROM ranked WHERE rank <= 10
"""
