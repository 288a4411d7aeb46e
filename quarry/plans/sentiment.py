"""Learn from posts with a sentiment mark to mark the others."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.tweets import distinct_posts, tweets
from quarry.session import work_dir


def post_words(posts: DataFrame) -> DataFrame:
    """``id``, ``target`` and the words of each post's whole text; accounts and links are no words."""
    text = F.lower(F.coalesce("extended_tweet.full_text", "text", F.lit("")))
    plain = F.regexp_replace(text, r"https?://\S+|@\w+", " ")
    return posts.select("id", "target", F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}']+|[^\p{L}\p{N}\s\p{P}]"), F.lit(0)).alias("words"))


def mark_posts(examples: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``sentiment``, the likeliest mark, and its ``probability`` to ``posts``, by naive Bayes over word counts.

    Words that no example has say nothing; a post of such words gets the
    commonest mark. ``examples`` must not be empty.
    """
    steps = Pipeline(stages=[StringIndexer(inputCol="target", outputCol="label", stringOrderType="frequencyDesc"),
                             CountVectorizer(inputCol="words", outputCol="counts"), NaiveBayes(featuresCol="counts", labelCol="label")])
    # A word that no text has keeps the vocabulary from being empty.
    marks, counts, bayes = steps.fit(examples.withColumn("words", F.concat("words", F.array(F.lit("\n"))))).stages
    names = F.array(*[F.lit(int(mark)) for mark in marks.labels])
    scored = bayes.transform(counts.transform(posts)).withColumn("chances", vector_to_array("probability"))
    best = F.array_max("chances")
    return scored.select(*posts.columns, F.get(names, (F.array_position("chances", best) - 1).cast("int")).alias("sentiment"), best.alias("probability"))


def held_back_accuracy(examples: DataFrame) -> DataFrame:
    """Accuracy on a fifth of the examples that the model hasn't seen, beside the share of their commonest mark."""
    back = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    known, unseen = examples.where(~back), examples.where(back)
    if known.isEmpty() or unseen.isEmpty():
        return examples.sparkSession.createDataFrame([(0, None, None)], "n_posts long, accuracy double, commonest double")
    judged = mark_posts(known, unseen).groupBy("target").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") == F.col("target")).alias("right"))
    return judged.agg(F.sum("n").alias("n_posts"), (F.sum("right") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("commonest"))


def tweet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentiment mark for every post without one; how well marks are predicted is written beside the result."""
    root = work_dir(spark, "tweet_sentiment")
    post_words(distinct_posts(tweets(spark, data_dir))).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    examples, unmarked = words.where("target IS NOT NULL"), words.where("target IS NULL")
    if examples.isEmpty():
        return spark.createDataFrame([], "id long, sentiment int, probability double")
    held_back_accuracy(examples).write.parquet(f"{root}/accuracy")
    mark_posts(examples, unmarked).select("id", "sentiment", "probability").write.parquet(f"{root}/marks")
    return spark.read.parquet(f"{root}/marks")
