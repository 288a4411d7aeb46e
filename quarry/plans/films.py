"""Jobs over film ratings, the film catalogue and viewer profiles: exploration,
cleaning, title terms, word vectors and train/test splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import clean_title, extract_year, hour_of_day, split_words, time_of_day
from quarry.operators.aggregates import distinct_counts, fixed_histogram, value_shares
from quarry.operators.joins import attach_one_row
from quarry.operators.ordering import contiguous_folds, exact_median, per_key_holdout, zip_with_index
from quarry.session import work_dir
from quarry.sources.files import read_csv_typed
from quarry.tables import read_table

MISSING_YEAR = 1900
AGE_BASE_YEAR = 1998
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewers")


def release_year(col) -> F.Column:
    """Release year from the date text, ``1900`` when missing or malformed."""
    return extract_year(col, MISSING_YEAR)


_YEAR_SQL = ("CASE WHEN release_date IS NOT NULL AND length(release_date) >= 4 "
             "AND regexp_full_match(right(release_date, 4), '[0-9]{4}') "
             "THEN CAST(right(release_date, 4) AS INTEGER) ELSE 1900 END")


# ------------------------------------------------------------------ ratings


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct users and films, min, max, mean and exact median rating."""
    r = ratings(spark, data_dir)
    basic = r.agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                  F.count_distinct("movie_id").alias("n_films"), F.min("rating").alias("min_rating"),
                  F.max("rating").alias("max_rating"), F.avg("rating").alias("mean_rating"))
    out = attach_one_row(basic, exact_median(r, "rating").withColumnRenamed("median", "median_rating"))
    return out.select("n_ratings", "n_users", "n_films", "min_rating", "max_rating", "mean_rating",
                      "median_rating", (F.col("n_ratings") / F.col("n_users")).alias("ratings_per_user"))


RATING_OVERVIEW_SQL = """
SELECT COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT movie_id) AS n_films,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating, AVG(rating) AS mean_rating,
       CAST(median(rating) AS DOUBLE) AS median_rating, COUNT(*) / COUNT(DISTINCT user_id) AS ratings_per_user
FROM movie_ratings
"""


def ratings_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value and their share of all ratings."""
    return value_shares(ratings(spark, data_dir), "rating")


RATINGS_BY_VALUE_SQL = """
SELECT rating, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rating count and mean, with age, gender and occupation from the profile."""
    per_user = ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    profile = viewers(spark, data_dir).select(F.col("viewer_id").alias("user_id"), "age", "gender", "occupation")
    return per_user.join(profile, "user_id", "left")


RATINGS_PER_USER_SQL = """
SELECT r.user_id, r.n_ratings, r.mean_rating, v.age, v.gender, v.occupation
FROM (SELECT user_id, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating FROM movie_ratings GROUP BY user_id) r
LEFT JOIN viewers v ON v.viewer_id = r.user_id
"""


def rating_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per time of day (UTC hour of the epoch-seconds stamp)."""
    r = ratings(spark, data_dir)
    bucket = time_of_day(hour_of_day(F.col("rated_at"))).alias("bucket")
    return r.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


RATING_TIME_OF_DAY_SQL = """
WITH h AS (SELECT rating, hour(to_timestamp(rated_at) AT TIME ZONE 'UTC') AS hr FROM movie_ratings)
SELECT CASE WHEN hr BETWEEN 7 AND 11 THEN 'morning' WHEN hr BETWEEN 12 AND 13 THEN 'lunch'
            WHEN hr BETWEEN 14 AND 17 THEN 'afternoon' WHEN hr BETWEEN 18 AND 22 THEN 'evening'
            ELSE 'night' END AS bucket, COUNT(*) AS n, AVG(rating) AS mean_rating
FROM h GROUP BY 1
"""


def ratings_user_holdout(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                         max_test: int = 100_000) -> DataFrame:
    """Each user's ratings start..stop go to test, in (user, position) order, until ``max_test``.

    Positions come from a range-partitioned global index rather than a
    per-user window, so a heavy user is spread over many tasks.
    """
    r = ratings(spark, data_dir).select(*RATING_COLUMNS)
    return per_key_holdout(r, "user_id", ["rated_at", "movie_id", "rating"], start, stop, max_test)


RATINGS_USER_HOLDOUT_SQL = """
WITH p AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS INTEGER)
                     AS position FROM movie_ratings),
c AS (SELECT user_id, position, row_number() OVER (ORDER BY user_id, position) AS k FROM p
      WHERE position BETWEEN 1 AND 10)
SELECT p.user_id, p.movie_id, p.rating, p.rated_at, p.position,
       CASE WHEN c.k IS NOT NULL AND c.k <= 100000 THEN 'test' ELSE 'train' END AS split
FROM p LEFT JOIN c ON p.user_id = c.user_id AND p.position = c.position
"""


def ratings_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k contiguous, disjoint folds in (rated_at, user, film, rating) order."""
    r = ratings(spark, data_dir).select(*RATING_COLUMNS)
    return contiguous_folds(r, ["rated_at", "user_id", "movie_id", "rating"], k)


RATINGS_KFOLD_SQL = """
SELECT user_id, movie_id, rating, rated_at,
  CAST(floor((row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) - 1) * 5
             / (SELECT COUNT(*) FROM movie_ratings)) AS INTEGER) AS fold
FROM movie_ratings
"""


def ratings_parquet_projected_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ratings as snappy and as uncompressed Parquet; read each back with two columns."""
    root = work_dir(spark, "ratings_parquet")
    r = ratings(spark, data_dir)
    parts = []
    for codec, name in (("snappy", "snappy"), ("uncompressed", "none")):
        path = f"{root}/{name}"
        r.write.mode("overwrite").option("compression", codec).parquet(path)
        back = spark.read.schema("user_id bigint, movie_id bigint").parquet(path)
        parts.append(back.select(F.lit(name).alias("codec"), "user_id", "movie_id"))
    return parts[0].unionByName(parts[1])


RATINGS_PARQUET_PROJECTED_READ_SQL = """
SELECT 'snappy' AS codec, user_id, movie_id FROM movie_ratings
UNION ALL SELECT 'none', user_id, movie_id FROM movie_ratings
"""

RATING_LINE_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at int"
VIEWER_LINE_SCHEMA = "viewer_id bigint, age int, gender string, occupation string, zip_code string"


def join_delimited_ratings(spark: SparkSession, ratings_path: str, viewers_path: str) -> DataFrame:
    """Read tab-separated ratings and pipe-separated viewers by position; attach age and occupation."""
    r = read_csv_typed(spark, ratings_path, RATING_LINE_SCHEMA, sep="\t")
    v = read_csv_typed(spark, viewers_path, VIEWER_LINE_SCHEMA, sep="|")
    joined = r.join(v.select(F.col("viewer_id").alias("user_id"), "age", "occupation"), "user_id", "left")
    return joined.select("user_id", "movie_id", "rating", "rated_at", "age", "occupation")


# ------------------------------------------------------------------ viewers


def viewer_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers per five-year age bin from 0 to 85, empty bins kept."""
    return fixed_histogram(viewers(spark, data_dir), "age", 0, 85, 5)


VIEWER_AGE_HISTOGRAM_SQL = """
SELECT CAST(b AS INTEGER) AS bin_start,
       (SELECT COUNT(*) FROM viewers WHERE age >= b AND age < b + 5) AS n
FROM range(0, 85, 5) t(b)
"""


def viewer_occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers per occupation, ranked most common first."""
    counts = viewers(spark, data_dir).groupBy("occupation").agg(F.count(F.lit(1)).alias("n"))
    ranked = zip_with_index(counts, [F.col("n").desc(), F.col("occupation").asc_nulls_first()], "_i")
    return ranked.select("occupation", "n", (F.col("_i") + 1).cast("int").alias("rank"))


VIEWER_OCCUPATION_COUNTS_SQL = """
SELECT occupation, n, CAST(row_number() OVER (ORDER BY n DESC, occupation NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT occupation, COUNT(*) AS n FROM viewers GROUP BY occupation) t
"""


def viewer_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per viewer column, null counted as a value."""
    return distinct_counts(viewers(spark, data_dir), ["viewer_id", "age", "gender", "occupation", "zip_code"])


VIEWER_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct, "
    f"COALESCE(bool_or({c} IS NULL), false) AS has_null FROM viewers"
    for c in ["viewer_id", "age", "gender", "occupation", "zip_code"])


# ------------------------------------------------------------------ catalogue


def film_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per release year and their age relative to 1998 (missing years dropped)."""
    years = films(spark, data_dir).select(release_year(F.col("release_date")).alias("year"))
    counts = years.where(F.col("year") != MISSING_YEAR).groupBy("year").agg(F.count(F.lit(1)).alias("n_films"))
    return counts.select("year", (F.lit(AGE_BASE_YEAR) - F.col("year")).alias("film_age"), "n_films")


FILM_RELEASE_YEARS_SQL = f"""
SELECT year, 1998 - year AS film_age, COUNT(*) AS n_films
FROM (SELECT {_YEAR_SQL} AS year FROM films) t WHERE year <> 1900 GROUP BY year
"""


def film_year_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the missing-year sentinel with the exact median of the valid years."""
    years = films(spark, data_dir).select("film_id", release_year(F.col("release_date")).alias("year"))
    valid = years.where(F.col("year") != MISSING_YEAR)
    out = attach_one_row(years, exact_median(valid, "year"))
    missing = F.col("year") == MISSING_YEAR
    return out.select("film_id", "year",
                      F.when(missing, F.col("median")).otherwise(F.col("year").cast("double")).alias("year_filled"),
                      missing.alias("was_missing"))


FILM_YEAR_MEDIAN_FILL_SQL = f"""
WITH y AS (SELECT film_id, {_YEAR_SQL} AS year FROM films),
m AS (SELECT CAST(median(year) AS DOUBLE) AS med FROM y WHERE year <> 1900)
SELECT film_id, year, CASE WHEN year = 1900 THEN m.med ELSE CAST(year AS DOUBLE) END AS year_filled,
       year = 1900 AS was_missing
FROM y, m
"""


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue film: cleaned title, year and rating statistics (unrated films kept).

    Ratings are aggregated per film before the join, so the join is one row
    per film on each side however popular a film is.
    """
    per_film = ratings(spark, data_dir).groupBy(F.col("movie_id").alias("film_id")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("n_users"))
    f = films(spark, data_dir).select("film_id", F.rtrim(clean_title(F.col("title"))).alias("clean_title"),
                                      release_year(F.col("release_date")).alias("year"))
    joined = f.join(per_film, "film_id", "left")
    return joined.select("film_id", "clean_title", "year", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                         "mean_rating", F.coalesce("n_users", F.lit(0)).alias("n_users"))


FILM_RATING_SUMMARY_SQL = f"""
SELECT f.film_id, rtrim(regexp_extract(f.title, '^[^(]*', 0)) AS clean_title, {_YEAR_SQL.replace('release_date', 'f.release_date')} AS year,
       COUNT(r.movie_id) AS n_ratings, AVG(r.rating) AS mean_rating, COUNT(DISTINCT r.user_id) AS n_users
FROM films f LEFT JOIN movie_ratings r ON r.movie_id = f.film_id
GROUP BY f.film_id, f.title, f.release_date
"""


def title_tokens(catalogue: DataFrame) -> DataFrame:
    """(film_id, term) for each distinct token of the cleaned title."""
    tokens = split_words(clean_title(F.col("title")))
    return catalogue.select("film_id", F.explode(F.array_distinct(tokens)).alias("term"))


def term_dictionary(tokens: DataFrame) -> DataFrame:
    """Distinct terms with dense ids in code-point order and the number of films using each."""
    terms = tokens.groupBy("term").agg(F.count_distinct("film_id").alias("n_films"))
    ranked = zip_with_index(terms, ["term"], "_i")
    return ranked.select("term", F.col("_i").cast("int").alias("term_id"), "n_films")


def film_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term dictionary of cleaned film titles."""
    return term_dictionary(title_tokens(films(spark, data_dir)))


_TITLE_TOKENS_SQL = """
SELECT DISTINCT film_id, term FROM (
  SELECT film_id, unnest(string_split(regexp_extract(title, '^[^(]*', 0), ' ')) AS term FROM films) t
WHERE term <> ''
"""

FILM_TITLE_TERMS_SQL = f"""
WITH tok AS ({_TITLE_TOKENS_SQL})
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, n_films
FROM (SELECT term, COUNT(DISTINCT film_id) AS n_films FROM tok GROUP BY term) t
"""


def film_title_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary term-presence vector per film as ascending term ids over the title dictionary."""
    catalogue = films(spark, data_dir)
    tokens = title_tokens(catalogue)
    dictionary = term_dictionary(tokens)
    ids = tokens.join(dictionary.select("term", "term_id"), "term").groupBy("film_id").agg(
        F.sort_array(F.collect_list("term_id")).alias("term_ids"))
    vocab = dictionary.agg(F.count(F.lit(1)).cast("int").alias("vocab_size"))
    out = catalogue.select("film_id").join(ids, "film_id", "left")
    out = attach_one_row(out, vocab)
    term_ids = F.coalesce(F.col("term_ids"), F.array().cast("array<int>"))
    return out.select("film_id", term_ids.alias("term_ids"), F.size(term_ids).alias("n_terms"), "vocab_size")


FILM_TITLE_TERM_VECTORS_SQL = f"""
WITH tok AS ({_TITLE_TOKENS_SQL}),
d AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
      FROM (SELECT DISTINCT term FROM tok) t),
v AS (SELECT tok.film_id, list_sort(list(d.term_id)) AS term_ids FROM tok JOIN d USING (term) GROUP BY tok.film_id)
SELECT f.film_id, coalesce(v.term_ids, []) AS term_ids, CAST(len(coalesce(v.term_ids, [])) AS INTEGER) AS n_terms,
       CAST((SELECT COUNT(*) FROM d) AS INTEGER) AS vocab_size
FROM films f LEFT JOIN v USING (film_id)
"""


def title_word_model(spark: SparkSession, data_dir: str, seed: int = 42):
    """Word2Vec (default settings, fixed seed) trained on film-title words."""
    from pyspark.ml.feature import Word2Vec
    docs = films(spark, data_dir).select(split_words(clean_title(F.col("title"))).alias("words"))
    return Word2Vec(inputCol="words", outputCol="vector", seed=seed).fit(docs)


def film_title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vocabulary word of the titles with its trained vector."""
    from pyspark.ml.functions import vector_to_array
    vectors = title_word_model(spark, data_dir).getVectors()
    return vectors.select("word", vector_to_array("vector").alias("vector"))


def _norm(c):
    return F.sqrt(F.aggregate(F.transform(c, lambda a: a * a), F.lit(0.0), lambda acc, x: acc + x))


def film_title_synonyms(spark: SparkSession, data_dir: str, word: str | None = None, k: int = 40) -> DataFrame:
    """The k words nearest ``word`` by cosine similarity (default: the most frequent title word).

    Similarities are computed as a distributed scan of the vector table
    against the one query vector, not on the driver.
    """
    from pyspark.ml.functions import vector_to_array
    model = title_word_model(spark, data_dir)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("v"))
    if word is None:
        tokens = films(spark, data_dir).select(F.explode(split_words(clean_title(F.col("title")))).alias("word"))
        in_vocab = tokens.join(vectors.select("word"), "word", "left_semi")
        top = in_vocab.groupBy("word").count().orderBy(F.col("count").desc(), F.col("word")).limit(1).collect()
        if not top:
            return vectors.select("word", F.lit(0.0).alias("similarity")).limit(0)
        word = top[0][0]
    query = vectors.where(F.col("word") == word).select(F.col("v").alias("q"))
    dot = F.aggregate(F.zip_with("v", "q", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    scored = attach_one_row(vectors.where(F.col("word") != word), query)
    sims = scored.select(F.lit(word).alias("query"), "word", (dot / (_norm(F.col("v")) * _norm(F.col("q")))).alias("similarity"))
    return sims.orderBy(F.col("similarity").desc(), F.col("word")).limit(k)
