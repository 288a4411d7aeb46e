"""Jobs over the nested social-post feed: flatten, count, fold, array work,
de-duplication and format round trips (JSON, binary messages, evolving files).

Repeated deliveries of a post are identical rows, so "one row per post" is an
aggregate on ``id`` that Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import split_words
from quarry.operators.aggregates import ordered_values, word_count
from quarry.operators.columns import array_combine, array_transform
from quarry.operators.ordering import zip_with_index
from quarry.session import work_dir
from quarry.sources import protobuf as pb
from quarry.tables import read_table

HASHTAGS = "extended_tweet.entities.hashtags"

TWEET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("user", T.StructType([T.StructField("id_str", T.StringType()),
                                        T.StructField("screen_name", T.StringType())])),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("extended_tweet", T.StructType([
        T.StructField("full_text", T.StringType()),
        T.StructField("entities", T.StructType([
            T.StructField("hashtags", T.ArrayType(T.StructType([
                T.StructField("text", T.StringType()),
                T.StructField("indices", T.ArrayType(T.LongType()))])))]))])),
])

# Microsecond timestamps with offset, so JSON text keeps full precision.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_feed")


def distinct_posts(feed: DataFrame) -> DataFrame:
    """One row per post id; repeated deliveries are identical, so any copy is the row."""
    return feed.dropDuplicates(["id"])


def tweet_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post with its number of deliveries."""
    return tweets(spark, data_dir).groupBy("id").agg(
        F.any_value("created_at").alias("created_at"), F.any_value("user.id_str").alias("id_str"),
        F.any_value("text").alias("text"), F.count(F.lit(1)).alias("n_deliveries"))


TWEET_DEDUP_LATEST_SQL = """
SELECT id, any_value(created_at) AS created_at, any_value("user".id_str) AS id_str, any_value(text) AS text,
       COUNT(*) AS n_deliveries
FROM tweet_feed GROUP BY id
"""


def flat_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: position, text and [start, end) offsets."""
    exploded = posts.select("id", "created_at", F.col("user.id_str").alias("id_str"),
                            F.col("user.screen_name").alias("screen_name"),
                            F.posexplode(F.col(HASHTAGS)).alias("pos", "tag_struct"))
    return exploded.select("id", "created_at", "id_str", "screen_name", F.col("pos").cast("int").alias("pos"),
                           F.col("tag_struct.text").alias("tag"),
                           F.get(F.col("tag_struct.indices"), 0).alias("tag_start"),
                           F.get(F.col("tag_struct.indices"), 1).alias("tag_end"))


def tweet_hashtags_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten posts into hashtag occurrences (posts without hashtags give no rows)."""
    flat = flat_hashtags(distinct_posts(tweets(spark, data_dir)))
    return flat.select("id", "screen_name", "pos", "tag", "tag_start", "tag_end")


TWEET_HASHTAGS_FLAT_SQL = """
WITH t AS (SELECT DISTINCT ON (id) id, "user".screen_name AS screen_name, extended_tweet.entities.hashtags AS h
           FROM tweet_feed)
SELECT id, screen_name, CAST(i - 1 AS INTEGER) AS pos, h[i].text AS tag, h[i].indices[1] AS tag_start,
       h[i].indices[2] AS tag_end
FROM t, generate_series(1, len(h)) g(i)
WHERE h IS NOT NULL AND len(h) > 0
"""


def tweet_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per user with first and last post time, ranked by activity."""
    posts = distinct_posts(tweets(spark, data_dir))
    per_user = posts.groupBy(F.col("user.id_str").alias("id_str")).agg(
        F.max("user.screen_name").alias("screen_name"), F.count(F.lit(1)).alias("n_posts"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    ranked = zip_with_index(per_user, [F.col("n_posts").desc(), F.col("id_str").asc_nulls_first()], "_i")
    return ranked.select("id_str", "screen_name", "n_posts", "first_at", "last_at",
                         (F.col("_i") + 1).cast("int").alias("rank"))


TWEET_USER_ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM tweet_feed),
u AS (SELECT "user".id_str AS id_str, max("user".screen_name) AS screen_name, COUNT(*) AS n_posts,
             min(created_at) AS first_at, max(created_at) AS last_at FROM p GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY n_posts DESC, id_str NULLS FIRST) AS INTEGER) AS rank FROM u
"""


def tweet_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over every delivered post text."""
    return word_count(tweets(spark, data_dir), "text")


TWEET_WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM tweet_feed) w
WHERE word <> '' GROUP BY word
"""


def user_hashtag_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's hashtags in posting order folded into one text trail (and reversed)."""
    flat = flat_hashtags(distinct_posts(tweets(spark, data_dir)))
    tags = ordered_values(flat, "id_str", "tag", ["created_at", "id", "pos"])
    return tags.select("id_str", F.array_join("values", "|").alias("trail"), F.array_join(F.reverse("values"), "|").alias("reverse_trail"),
                       F.size("values").cast("long").alias("n_tags"))


USER_HASHTAG_TRAIL_SQL = """
WITH t AS (SELECT DISTINCT ON (id) id, created_at, "user".id_str AS id_str, extended_tweet.entities.hashtags AS h
           FROM tweet_feed),
f AS (SELECT id_str, created_at, id, i - 1 AS pos, h[i].text AS tag FROM t, generate_series(1, len(h)) g(i)
      WHERE h IS NOT NULL AND len(h) > 0)
SELECT id_str, string_agg(tag, '|' ORDER BY created_at, id, pos) AS trail,
       string_agg(tag, '|' ORDER BY created_at DESC, id DESC, pos DESC) AS reverse_trail, COUNT(*) AS n_tags
FROM f GROUP BY id_str
"""


def tweet_hashtag_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array operations on each post's hashtags: transform, filter, reduce, reverse, union."""
    posts = distinct_posts(tweets(spark, data_dir))
    tags = array_transform(F.coalesce(F.col(HASHTAGS), F.array()), fn=lambda h: h["text"])
    p = posts.select("id", "text", tags.alias("tags"))
    lower_tags = array_transform(F.col("tags"), fn=F.lower)
    words = array_transform(split_words(F.col("text")), fn=F.lower)
    combined = array_combine(F.col("tags"), F.col("tags"))
    return p.select(
        "id", lower_tags.alias("lower_tags"),
        array_transform(F.col("tags"), keep=lambda t: F.length(t) >= 6).alias("long_tags"),
        F.size("tags").alias("n_tags"), combined["head"].alias("first_tag"),
        combined["reversed"].alias("reversed_tags"),
        F.aggregate("tags", F.lit(0), lambda acc, t: acc + F.length(t)).alias("tag_chars"),
        array_combine(lower_tags, words)["union"].alias("all_words"))


TWEET_HASHTAG_ARRAYS_SQL = """
WITH p AS (SELECT DISTINCT ON (id) id, text,
             coalesce([h.text FOR h IN extended_tweet.entities.hashtags], []::VARCHAR[]) AS tags FROM tweet_feed),
q AS (SELECT id, tags, [lower(t) FOR t IN tags] AS lower_tags,
             [lower(w) FOR w IN string_split(text, ' ') IF w <> ''] AS words FROM p),
u AS (SELECT *, list_concat(lower_tags, words) AS both_lists FROM q)
SELECT id, lower_tags, [t FOR t IN tags IF length(t) >= 6] AS long_tags, CAST(len(tags) AS INTEGER) AS n_tags,
       tags[1] AS first_tag, list_reverse(tags) AS reversed_tags,
       CAST(coalesce(list_sum([length(t) FOR t IN tags]), 0) AS INTEGER) AS tag_chars,
       [x FOR x, i IN both_lists IF list_position(both_lists, x) = i] AS all_words
FROM u
"""


def tweet_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts as JSON lines and read them back with the feed's schema."""
    path = f"{work_dir(spark, 'tweet_json')}/posts"
    write_json_lines(tweets(spark, data_dir), path)
    return read_json_lines(spark, path, TWEET_SCHEMA)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


TWEET_JSON_ROUNDTRIP_SQL = "SELECT * FROM tweet_feed"

# Field numbers of the post message: 1 target, 2 id, 3 date, 4 user, 9 text.
POST_MESSAGE_FIELDS = [("target", 1, "int32"), ("id", 2, "int64"), ("date", 3, "string"),
                       ("user", 4, "string"), ("text", 9, "string")]
NARROW_POST_FIELDS = [("user", 4, "string"), ("text", 9, "string")]


def encoded_posts(feed: DataFrame) -> DataFrame:
    """Posts as binary messages (column ``message``), one per input row."""
    flat = feed.select(F.col("target"), F.col("id"),
                       F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("date"),
                       F.col("user.screen_name").alias("user"), F.col("text"))
    return pb.encode_messages(flat, POST_MESSAGE_FIELDS, "Post")


def tweet_protobuf_narrow_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode posts by field number, then decode with a type holding only user and text."""
    encoded = encoded_posts(tweets(spark, data_dir))
    return pb.decode_messages(encoded, NARROW_POST_FIELDS, "NarrowPost")


TWEET_PROTOBUF_NARROW_DECODE_SQL = 'SELECT "user".screen_name AS "user", text FROM tweet_feed'

WIDE_POST_SCHEMA = "target int, id bigint, created_at timestamp, user string, text string"


def read_with_schema(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder of files with a reader schema; fields a file lacks come back null."""
    return spark.read.format(fmt).schema(schema).load(path)


def read_merged_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder with the union of its files' schemas, matched by column name."""
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)
