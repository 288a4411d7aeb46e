"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``links`` (``a``, ``b``: 64-bit integers).

    Each round merges every node into the neighbour that comes first in a
    random order, which changes from round to round, so the number of links
    falls by a constant factor whatever the graph's shape. Neighbours are
    reduced by a minimum and never gathered, so a node with many links is no
    burden. Two nodes have the same root exactly if links connect them.
    """
    edges = staged(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "components-edges")
    roots, turn = None, 0
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        def rank(c, turn=turn):
            return F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))

        first = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        into = staged(first.select(F.col("a").alias("from"), F.least(rank("a"), F.col("near"))["node"].alias("into")),
                      "components-round")
        if roots is None:
            roots = into.select(F.col("from").alias("node"), F.col("into").alias("root"))
        else:
            roots = staged(roots.join(into, roots["root"] == into["from"], "left")
                           .select("node", F.coalesce("into", "root").alias("root")), "components-roots")
        left, right = (into.select(F.col("from").alias(c), F.col("into").alias(f"new_{c}")) for c in "ab")
        moved = edges.join(left, "a").join(right, "b").where("new_a <> new_b")
        edges = staged(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), "components-edges")
        turn += 1
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
