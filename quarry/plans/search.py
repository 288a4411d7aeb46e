"""A word index over web pages, and search phrases answered from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_words
from quarry.plans.pages import PARSED_PAGES_SQL, parsed_boilerplate, raw_pages
from quarry.session import work_dir
from quarry.sources.partitioned import write_partitioned

PHRASES = ("coffee recipe", "global market review", "Café")
BUCKETS, SHARES = 64, 64


def _words(text: Column) -> Column:
    return split_words(F.lower(text))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(pages: DataFrame, table: str) -> None:
    """Write the index of ``pages`` (``url``, ``title``, ``body``): per word and page how often it occurs, in folders by word.

    Of repeated pages one counts. The pages' titles are kept beside the words.
    """
    pages.dropDuplicates(["url"]).write.parquet(f"{table}/pages")
    stored = pages.sparkSession.read.parquet(f"{table}/pages")
    words = F.concat(*[F.coalesce(_words(F.col(c)), F.array().cast("array<string>")) for c in ("title", "body")])
    counted = stored.select("url", F.explode(words).alias("word")).groupBy("word", "url").agg(F.count(F.lit(1)).alias("tf"))
    write_partitioned(counted.withColumn("bucket", _bucket(F.col("word"))), f"{table}/words", "bucket")


def search(spark: SparkSession, table: str, phrases: Sequence[str], count: int = 10) -> DataFrame:
    """The ``count`` pages that match each phrase best, by term frequency times inverse document frequency.

    Only the folders of the phrases' words are read. Pages compete in many
    shares before the best of these do, so a common word burdens no task.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    wanted = asked.select("phrase", F.explode(F.array_distinct(_words(F.col("phrase")))).alias("word")).withColumn("bucket", _bucket(F.col("word")))
    rows = wanted.collect()  # the words of the phrases
    pages = spark.read.parquet(f"{table}/pages")
    hits = spark.read.schema("word string, url string, tf long, bucket int").parquet(f"{table}/words").where(
        F.col("bucket").isin(sorted({r["bucket"] for r in rows})) & F.col("word").isin(sorted({r["word"] for r in rows})))
    found = {row["word"]: row["count"] for row in hits.groupBy("word").count().collect()}
    total = pages.count()
    weights = spark.createDataFrame([(r["phrase"], r["word"], found[r["word"]]) for r in rows if r["word"] in found], "phrase string, word string, df long")
    weights = weights.select("phrase", "word", F.log((F.lit(total) + 1) / (F.col("df") + 1)).alias("rarity"))
    scored = hits.join(F.broadcast(weights), "word").groupBy("phrase", "url").agg(F.sum(F.col("tf") * F.col("rarity")).alias("score"))
    order = [F.round("score", 9).desc(), F.col("url")]  # scores that differ in their last digits only tie
    share = F.pmod(F.xxhash64("url"), F.lit(SHARES))
    near = scored.withColumn("place", F.row_number().over(Window.partitionBy("phrase", share).orderBy(*order))).where(F.col("place") <= count)
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("phrase").orderBy(*order))).where(F.col("rank") <= count)
    return best.join(pages.select("url", "title"), "url").select("phrase", "rank", "url", "title", "score")


def page_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Index all pages, then answer ``phrases`` from the written index."""
    table = work_dir(spark, "page_search")
    write_index(parsed_boilerplate(raw_pages(spark, data_dir)), table)
    return search(spark, table, phrases)


PAGE_SEARCH_SQL = f"""
WITH pages AS (SELECT DISTINCT ON (url) * FROM ({PARSED_PAGES_SQL}) p),
words AS (
  SELECT url, unnest(list_concat(string_split(lower(coalesce(title, '')), ' '), string_split(lower(coalesce(body, '')), ' '))) AS word FROM pages),
counted AS (SELECT word, url, COUNT(*) AS tf FROM words WHERE word <> '' GROUP BY word, url),
rarity AS (SELECT word, ln(((SELECT COUNT(*) FROM pages) + 1) / (COUNT(*) + 1)) AS w FROM counted GROUP BY word),
asked AS (
  SELECT DISTINCT phrase, unnest(string_split(lower(phrase), ' ')) AS word
  FROM (VALUES {", ".join(f"('{p}')" for p in PHRASES)}) t(phrase)),
scored AS (
  SELECT phrase, url, SUM(tf * w) AS score FROM asked JOIN counted USING (word) JOIN rarity USING (word) GROUP BY phrase, url),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, url) AS INTEGER) AS rank FROM scored)
SELECT phrase, rank, url, title, score FROM ranked JOIN pages USING (url) WHERE rank <= 10
"""
