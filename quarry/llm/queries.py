"""The corpus operators applied to the tables of a data folder, with production settings.

Every function takes the session and a folder that holds ``documents.parquet``
(and, where learning needs it, ``labels.parquet`` or ``benchmark.parquet``).
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    codebooks,
    decontamination,
    fingerprints,
    language_id,
    mixing,
    quality,
    repeats,
    secrets,
    sharding,
    simhash,
    token_counts,
    toxicity,
    vectors,
    whitening,
)
from quarry.llm.batches import staged
from quarry.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_LIMIT = 2048
NEAR_WORDS, NEAR_BITS = 4, 4


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    docs = documents(spark, data_dir, "doc_id", "source", "text")
    sized = staged(docs.select("doc_id", "source", F.col("doc_id").alias("key"),
                               mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    rates = mixing.mixing_rates(sized, mixing.cyclic_weights(sized, SOURCE_WEIGHTS))
    return mixing.with_copies(sized, rates).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones outside the held-out fifth."""
    docs = documents(spark, data_dir, "doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir, "doc_id", "text"), NEAR_WORDS, NEAR_BITS)
    least = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(least, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the number of its words found."""
    found = decontamination.find_leaks(documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.words")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes and more that an earlier one holds."""
    return repeats.remove_repeats(documents(spark, data_dir, "doc_id", "text")).drop("kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in each document."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        found = secrets.scan_secrets(documents(spark, data_dir, "doc_id", "text"), f.read())

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("random"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of each document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_next(documents(spark, data_dir, "doc_id", "text"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, with each document's place in its shard."""
    text = F.col("text")
    keys = sharding.document_keys()
    rows = documents(spark, data_dir, "doc_id", "text").select(
        "doc_id", sharding.text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("crc"),
        *[k.alias(f"key_{i}") for i, k in enumerate(keys)])
    placed = sharding.shard_records(rows, F.col("size"), [F.col(f"key_{i}") for i in range(len(keys))])
    return placed.select("record.doc_id", "size", F.col("record.crc").alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document and whether it exceeds a context of 2048 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        counted = token_counts.count_tokens(documents(spark, data_dir, "doc_id", "text"), f.read())
    return counted.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the ones outside the held-out fifth."""
    docs = documents(spark, data_dir, "doc_id", "lang", "text")
    models = language_id.fit_languages(docs, ~held_out())
    return language_id.identify_languages(docs.drop("lang"), models).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, by the votes of labelled ones outside the held-out third."""
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    docs = documents(spark, data_dir, "doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"), ~held)
    return quality.score_quality(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight main components of each embedding, centred and scaled to variance one, a row for each.

    ``deviation`` is the squared distance from the mean times the squared number
    of vectors, an exact integer (null beyond 64 bits). ``identity_error``
    measures over all rows how far the components are from being uncorrelated
    and of variance one.
    """
    rows = vectors.on_grid(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding", 1024, 100_000)
    moments = whitening.measure(rows, "embedding")
    model = whitening.fit_whitening(moments, 8)
    count = F.lit(moments.count).cast("long")
    gaps = F.zip_with("embedding", F.array(*map(F.lit, moments.sums)), lambda x, total: (x * count - total).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda total, gap: (total + gap * gap).cast("decimal(38,0)"))
    done = staged(whitening.whiten(rows.withColumn("deviation", deviation.try_cast("long")), "embedding", model).drop("embedding"), "whitened")
    measured = whitening.measure(done, "whitened").covariance
    error = float(np.abs(measured - np.eye(len(measured))).max(initial=0))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), count.alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as 16 bytes, with the squared error and the error of all embeddings with the same label."""
    rows = vectors.on_grid(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"), "embedding", 256)
    books = codebooks.fit_codebooks(rows, "embedding", "vec_id")
    coded = staged(codebooks.compress(rows, "embedding", books), "embedding-codes")
    sums = staged(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "embedding-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, coded["label"].eqNullSafe(sums["same"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
