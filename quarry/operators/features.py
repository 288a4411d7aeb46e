"""Feature engineering on MLlib transformers and native expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (IDF, CountVectorizerModel, HashingTF, Normalizer, OneHotEncoder, StandardScaler,
                                StringIndexer, VectorAssembler, Word2Vec)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import zip_with_index

HASHING_BUCKETS = 1 << 20


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def index_labels(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Index categories by descending frequency, ties alphabetical (index 0 = most frequent)."""
    indexer = StringIndexer(inputCol=col, outputCol=out or f"{col}_index", stringOrderType="frequencyDesc",
                            handleInvalid="keep")
    return indexer.fit(df).transform(df)


def one_hot_vector(df: DataFrame, col: str, out: str = "one_hot") -> DataFrame:
    """1-of-k vector over the k categories, none dropped, plus one slot for null or unseen values."""
    indexed = index_labels(df, col, "_idx")
    enc = OneHotEncoder(inputCols=["_idx"], outputCols=[out], dropLast=False, handleInvalid="error")
    return enc.fit(indexed).transform(indexed).drop("_idx")


def standard_scale(df: DataFrame, col: str = "features", out: str = "scaled", with_mean: bool = False,
                   with_std: bool = True) -> DataFrame:
    """Divide each dimension by its sample standard deviation, optionally centring first."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=with_mean, withStd=with_std).fit(df).transform(df)


def l2_normalize(df: DataFrame, col: str = "features", out: str = "normalized") -> DataFrame:
    """Scale every vector to unit Euclidean length."""
    return Normalizer(inputCol=col, outputCol=out, p=2.0).transform(df)


def term_dictionary(df: DataFrame, tokens: str) -> DataFrame:
    """Distinct terms with dense ids in code-point order."""
    terms = df.select(F.explode(tokens).alias("term")).distinct()
    return zip_with_index(terms, ["term"], "term_id").select("term", F.col("term_id").cast("int"))


def binary_term_vectors(df: DataFrame, tokens: str, vocabulary: Sequence[str], out: str = "terms") -> DataFrame:
    """Sparse 0/1 term-presence vectors over a fixed vocabulary; unknown terms are ignored."""
    model = CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol=tokens, outputCol=out, binary=True)
    return model.transform(df)


def hashing_tf(df: DataFrame, tokens: str, out: str = "tf", buckets: int = HASHING_BUCKETS) -> DataFrame:
    """Hashed term counts (MurmurHash3, seed 42)."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=buckets).transform(df)


def tf_idf(df: DataFrame, tokens: str, out: str = "tf_idf", buckets: int = HASHING_BUCKETS) -> DataFrame:
    """Term count times ln((N + 1) / (df + 1)) over hashed terms."""
    tf = hashing_tf(df, tokens, "_tf", buckets)
    return IDF(inputCol="_tf", outputCol=out).fit(tf).transform(tf).drop("_tf")


def word2vec_fit(df: DataFrame, tokens: str, seed: int = 42, vector_size: int = 100, min_count: int = 5):
    """Train word vectors (MLlib defaults unless given)."""
    return Word2Vec(inputCol=tokens, outputCol="vector", seed=seed, vectorSize=vector_size,
                    minCount=min_count).fit(df)


def word_vectors(model) -> DataFrame:
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))
