"""Mix sources to target weights: repeat each document as often as its source's share asks.

Sizes are summed per source, a share of the whole is dealt out by weight, and
each source gets a repetition rate. A document is then emitted ``floor(rate)``
times plus one hash-seeded Bernoulli copy with the rate's fraction as its
probability, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import staged
from quarry.operators.ordering import zip_with_index

WORD = r"[^\x20\x09-\x0D]+"
_UNIT = 1 << 52


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the distinct values of ``source``, by code point and null last, the weights in turn."""
    ranked = zip_with_index(sources.select("source").distinct(), [F.col("source").asc_nulls_last()], "rank")
    turn = (F.col("rank") % len(weights) + 1).cast("int")
    return ranked.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))


def _copies(key: Column, rate: Column, draw: Column) -> Column:
    point = F.pmod(F.xxhash64(draw, key), F.lit(_UNIT)) / F.lit(float(_UNIT))
    return F.floor(rate).cast("int") + (point < rate - F.floor(rate)).cast("int")


def mixing_rates(sized: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
                 draws: int = 16) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``rate`` and ``draw`` (the seed of its Bernoulli copies).

    ``sized`` has ``source``, ``key`` and ``size``; ``weights`` has ``source``
    and ``weight``. The targets sum to ``share`` times all sizes; none exceeds
    ``most`` times its source, and the excess goes to the others by weight.
    Only sums travel to the driver, one pair per round of resharing, so any
    number of sources works. Of ``draws`` seeds each source takes the one whose
    copies come nearest to its target: this matters where few, very uneven
    documents make up a source. A source without words has target and rate 0.
    """
    w = weights.select(F.col("source").alias("_source"), "weight")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = staged(sums.join(w, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-sources")
    budget = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    size, weight = F.col("source_size"), F.col("weight")
    level, before = 0.0, None
    while level != before:
        full = size * most <= weight * level
        held, free = table.agg(F.coalesce(F.sum(F.when(full, size)), F.lit(0)),
                               F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0))).first()
        level, before = ((budget - most * held) / free if free else float("inf")), level
    target = F.least(size * most, F.when(size > 0, weight * level).otherwise(0.0))
    rates = table.select("source", "source_size", target.alias("target"),
                         F.when(size > 0, target / size).otherwise(0.0).alias("rate"))

    per_draw = [F.sum(F.col("size") * _copies(F.col("key"), F.col("rate"), F.lit(d))).alias(f"taken_{d}")
                for d in range(draws)]
    r = rates.withColumnRenamed("source", "_source")
    trial = (sized.join(r, F.col("source").eqNullSafe(F.col("_source")))
             .groupBy("source", "source_size", "target", "rate").agg(*per_draw))
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{d}") - F.col("target")), F.lit(d).alias("draw"))
                                    for d in range(draws)]))
    return staged(trial.select("source", "source_size", "target", "rate", nearest["draw"].alias("draw")), "mix-rates")


def with_copies(rows: DataFrame, rates: DataFrame, source: str = "source", key: str = "key") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have a source and a key."""
    r = rates.select(F.col("source").alias("_source"), "source_size", "target", "rate", "draw")
    joined = rows.join(r, F.col(source).eqNullSafe(F.col("_source")))
    return (joined.withColumn("copies", _copies(F.col(key), F.col("rate"), F.col("draw")))
            .drop("_source", "rate", "draw"))


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as many times as its copies say, columns unchanged.

    Sizes are words; ``weights`` are dealt to the sources in turn. Documents
    are told apart by ``doc_id``: rows that share an id share the draw. Null
    sources form a source of their own, empty texts follow their source's
    rate, and an empty table stays empty.
    """
    sized = staged(docs.select("source", F.col("doc_id").alias("key"), word_count(F.col("text")).alias("size")),
                   "mix-sizes")
    rates = mixing_rates(sized, cyclic_weights(sized, weights), share, most)
    packed = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), F.col("doc_id").alias("key"))
    taken = with_copies(packed, rates).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
