"""Jobs over labelled web pages: typing raw tab-file fields, feature statistics,
scaling, one-hot categories, boilerplate text features and LIBSVM export.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import split_words
from quarry.operators.cleaning import coerce_numeric_column
from quarry.operators.joins import attach_one_row
from quarry.operators.ordering import zip_with_index
from quarry.session import work_dir
from quarry.sources.files import libsvm_lines, read_libsvm
from quarry.tables import read_table

# The 22 numeric page fields, in file order.
FEATURES = ["alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2", "commonlinkratio_3",
            "commonlinkratio_4", "compression_ratio", "embed_ratio", "framebased", "frameTagRatio",
            "hasDomainLink", "html_ratio", "image_ratio", "is_news", "lengthyLinkDomain", "linkwordscore",
            "news_front_page", "non_markup_alphanum_characters", "numberOfLinks", "numwords_in_url",
            "parametrizedLinkRatio", "spelling_errors_ratio"]
BOILERPLATE_SCHEMA = T.StructType([T.StructField("title", T.StringType()), T.StructField("body", T.StringType()),
                                   T.StructField("url", T.StringType())])
HASH_BUCKETS = 1 << 20


def raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_features")


def typed_pages(raw: DataFrame) -> DataFrame:
    """Raw page fields as numbers: quotes removed, missing markers and junk as 0.0."""
    return raw.select("url", "urlid", "alchemy_category",
                      *[coerce_numeric_column(F.col(c)).alias(c) for c in FEATURES],
                      coerce_numeric_column(F.col("label")).alias("label"))


def page_features_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 numeric fields and the label typed as doubles, one row per input row."""
    return typed_pages(raw_pages(spark, data_dir))


def _typed_sql(c: str) -> str:
    v = f"replace({c}, '\"', '')"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN CAST({v} AS DOUBLE) ELSE 0.0 END")


TYPED_PAGE_FIELDS_SQL = ("SELECT url, urlid, alchemy_category, "
                   + ", ".join(f"{_typed_sql(c)} AS {c}" for c in FEATURES)
                   + f", {_typed_sql('label')} AS label FROM page_features")
PAGE_FEATURES_TYPED_SQL = TYPED_PAGE_FIELDS_SQL


def feature_array(cols=FEATURES) -> Column:
    return F.array(*[F.col(c) for c in cols])


def page_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: mean, sample variance, min, max and non-zero count, in one aggregate."""
    t = page_features_typed(spark, data_dir)
    aggs = []
    for i, c in enumerate(FEATURES):
        aggs += [F.avg(c).alias(f"m{i}"), F.var_samp(c).alias(f"v{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}"), F.count_if(F.col(c) != 0).alias(f"nz{i}")]
    one = t.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"),
                              F.col(f"v{i}").alias("variance"), F.col(f"lo{i}").alias("min"),
                              F.col(f"hi{i}").alias("max"), F.col(f"nz{i}").alias("n_nonzero"))
                     for i, c in enumerate(FEATURES)])
    return one.select(F.inline(rows))


PAGE_FEATURE_STATS_SQL = f"WITH t AS ({TYPED_PAGE_FIELDS_SQL})\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, AVG({c}) AS mean, VAR_SAMP({c}) AS variance, MIN({c}) AS min, MAX({c}) AS max, "
    f"COUNT(*) FILTER (WHERE {c} <> 0) AS n_nonzero FROM t" for c in FEATURES)


def l2_normalize(arr: Column) -> Column:
    """Scale an array to unit Euclidean length; an all-zero array stays all zeros."""
    norm = F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm == 0, arr).otherwise(F.transform(arr, lambda x: x / norm))


def page_features_l2_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's feature vector scaled to unit length."""
    t = page_features_typed(spark, data_dir)
    return t.select("url", l2_normalize(feature_array()).alias("normalized"))


def scaled_features(df: DataFrame, cols, with_mean: bool = False, with_std: bool = True) -> DataFrame:
    """``df`` plus ``scaled``: each column divided by its sample deviation, optionally centred."""
    stats = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    joined = attach_one_row(df, stats)
    vals = []
    for i, c in enumerate(cols):
        x = F.col(c) - F.col(f"_m{i}") if with_mean else F.col(c)
        if with_std:
            x = F.when(F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(x / F.col(f"_s{i}"))
        vals.append(x)
    return joined.select(*df.columns, F.array(*vals).alias("scaled"))


def page_features_scaled(spark: SparkSession, data_dir: str, with_mean: bool = False,
                         with_std: bool = True) -> DataFrame:
    """Typed features scaled to unit sample standard deviation."""
    t = page_features_typed(spark, data_dir)
    return scaled_features(t, FEATURES, with_mean, with_std).select("url", "label", "scaled")


def category_index(df: DataFrame, col: str) -> DataFrame:
    """Categories ranked by descending row count (ties by text), as ``(col, category_index)``."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = zip_with_index(counts, [F.col("_n").desc(), F.col(col).asc_nulls_first()], "_i", partitions=1)
    return ranked.select(col, F.col("_i").cast("int").alias("category_index"))


def one_hot_with_features(typed: DataFrame) -> DataFrame:
    """``typed`` plus ``category_index`` and ``features`` = one-hot block, then the 22 values."""
    index = category_index(typed, "alchemy_category")
    k = index.agg(F.count(F.lit(1)).cast("int").alias("_k"))
    joined = attach_one_row(typed.join(index, "alchemy_category", "left"), k)
    one_hot = F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                          lambda i: F.when(i == F.col("category_index"), 1.0).otherwise(0.0))
    return joined.withColumn("features", F.concat(one_hot, feature_array())).drop("_k")


def page_category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index by frequency and a one-hot block placed before the numeric features."""
    out = one_hot_with_features(page_features_typed(spark, data_dir))
    return out.select("url", "alchemy_category", "category_index", "features", "label")


# ------------------------------------------------------------------ text


def parsed_boilerplate(raw: DataFrame) -> DataFrame:
    """Rows whose boilerplate is a JSON object, with its title and body; others dropped."""
    text = F.col("boilerplate")
    valid = F.try_parse_json(text).isNotNull() & text.rlike(r"^\s*\{")
    parsed = raw.where(valid).withColumn("_bp", F.from_json(text, BOILERPLATE_SCHEMA))
    return parsed.select("url", F.col("_bp.title").alias("title"), F.col("_bp.body").alias("body"))


def page_boilerplate_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and body of each page's JSON boilerplate, with the number of body words."""
    p = parsed_boilerplate(raw_pages(spark, data_dir))
    return p.select("url", "title", "body",
                    F.coalesce(F.size(split_words(F.col("body"))), F.lit(0)).cast("int").alias("n_body_words"))


PARSED_PAGES_SQL = """
SELECT url, boilerplate->>'title' AS title, boilerplate->>'body' AS body FROM page_features
WHERE json_valid(boilerplate) AND json_type(boilerplate) = 'OBJECT'
"""

PAGE_BOILERPLATE_PARSE_SQL = f"""
WITH p AS ({PARSED_PAGES_SQL})
SELECT url, title, body,
  CAST(coalesce(len(list_filter(string_split(body, ' '), lambda w: w <> '')), 0) AS INTEGER) AS n_body_words
FROM p
"""


def body_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(url, term, tf) over distinct documents: repeated rows of a url are one document."""
    docs = parsed_boilerplate(raw_pages(spark, data_dir)).dropDuplicates(["url"])
    terms = docs.select("url", F.explode(split_words(F.col("body"))).alias("term"))
    return terms.groupBy("url", "term").agg(F.count(F.lit(1)).alias("tf"))


def page_body_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) per (document, term)."""
    docs = parsed_boilerplate(raw_pages(spark, data_dir)).select("url").distinct()
    tf = body_term_counts(spark, data_dir)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = docs.agg(F.count(F.lit(1)).alias("_n"))
    out = attach_one_row(tf.join(df, "term"), n)
    return out.select("url", "term", "tf", "df",
                      (F.col("tf") * F.log((F.col("_n") + 1) / (F.col("df") + 1))).alias("tf_idf"))


PAGE_BODY_TF_IDF_SQL = f"""
WITH p AS (SELECT DISTINCT ON (url) url, body FROM ({PARSED_PAGES_SQL}) x),
t AS (SELECT url, term, COUNT(*) AS tf FROM (SELECT url, unnest(string_split(body, ' ')) AS term FROM p) y
      WHERE term <> '' GROUP BY url, term),
d AS (SELECT term, COUNT(*) AS df FROM t GROUP BY term),
n AS (SELECT COUNT(*) AS n FROM p)
SELECT t.url, t.term, t.tf, d.df, t.tf * ln((n.n + 1) / (d.df + 1)) AS tf_idf FROM t JOIN d USING (term), n
"""


def page_body_hashed_counts(spark: SparkSession, data_dir: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Hashed term counts: MurmurHash3 (seed 42) of each body token, modulo ``buckets``; colliding terms add up."""
    docs = parsed_boilerplate(raw_pages(spark, data_dir)).dropDuplicates(["url"])
    words = docs.select("url", F.coalesce(split_words(F.col("body")), F.array().cast("array<string>")).alias("words"))
    hashed = HashingTF(numFeatures=buckets, inputCol="words", outputCol="counts").transform(words)
    sparse = F.unwrap_udt("counts")
    return hashed.select("url", F.explode(F.arrays_zip(sparse["indices"].alias("bucket"), sparse["values"].alias("count"))).alias("cell")) \
        .select("url", "cell.*").toDF("url", "bucket", "count")


def page_word_totals_join_back(spark: SparkSession, data_dir: str, min_length: int = 3) -> DataFrame:
    """Every title-word occurrence of 3+ characters with the word's corpus-wide count."""
    titles = parsed_boilerplate(raw_pages(spark, data_dir))
    words = titles.select("url", F.explode(split_words(F.col("title"))).alias("word")) \
        .where(F.length("word") >= min_length)
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    return words.join(totals, "word").select("url", "word", "total")


PAGE_WORD_TOTALS_JOIN_BACK_SQL = f"""
WITH w AS (SELECT url, word FROM (SELECT url, unnest(string_split(title, ' ')) AS word FROM ({PARSED_PAGES_SQL}) p) x
           WHERE length(word) >= 3),
t AS (SELECT word, COUNT(*) AS total FROM w GROUP BY word)
SELECT w.url, w.word, t.total FROM w JOIN t USING (word)
"""


def page_features_libsvm_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed features exported as LIBSVM lines and read back as sparse vectors."""
    from pyspark.ml.functions import vector_to_array
    path = f"{work_dir(spark, 'pages_libsvm')}/lines"
    libsvm_lines(page_features_typed(spark, data_dir), "label", FEATURES).write.text(path)
    back = read_libsvm(spark, path, len(FEATURES)).select("label", vector_to_array("features").alias("_v"))
    idx = F.filter(F.sequence(F.lit(0), F.lit(len(FEATURES) - 1)), lambda i: F.get(F.col("_v"), i) != 0)
    return back.select("label", idx.alias("indices"), F.filter("_v", lambda v: v != 0).alias("values"))


PAGE_FEATURES_LIBSVM_ROUNDTRIP_SQL = f"""
WITH t AS ({TYPED_PAGE_FIELDS_SQL}),
a AS (SELECT label, [{", ".join(FEATURES)}] AS v FROM t)
SELECT label, [CAST(i - 1 AS INTEGER) FOR i IN range(1, 23) IF v[i] <> 0] AS indices,
       [x FOR x IN v IF x <> 0] AS "values"
FROM a
"""


_FEATURE_LIST_SQL = "[" + ", ".join(FEATURES) + "]"

PAGE_FEATURES_L2_NORMALIZED_SQL = f"""
WITH t AS ({TYPED_PAGE_FIELDS_SQL}),
a AS (SELECT url, {_FEATURE_LIST_SQL} AS v FROM t),
n AS (SELECT url, v, sqrt(list_sum([x * x FOR x IN v])) AS nrm FROM a)
SELECT url, CASE WHEN nrm = 0 THEN v ELSE [x / nrm FOR x IN v] END AS normalized FROM n
"""

PAGE_FEATURES_SCALED_SQL = f"""
WITH t AS ({TYPED_PAGE_FIELDS_SQL}),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in FEATURES)} FROM t)
SELECT url, label,
  [{", ".join(f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in FEATURES)}] AS scaled
FROM t, s
"""

PAGE_CATEGORY_ONE_HOT_SQL = f"""
WITH t AS ({TYPED_PAGE_FIELDS_SQL}),
c AS (SELECT alchemy_category, row_number() OVER (ORDER BY COUNT(*) DESC, alchemy_category) - 1 AS idx
      FROM t GROUP BY alchemy_category),
k AS (SELECT COUNT(*) AS k FROM c)
SELECT t.url, t.alchemy_category, CAST(c.idx AS INTEGER) AS category_index,
  list_concat([CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END FOR i IN range(k.k)], {_FEATURE_LIST_SQL}) AS features,
  t.label
FROM t JOIN c USING (alchemy_category), k
"""
