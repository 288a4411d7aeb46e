"""The corpus pipeline on small tables with nulls and repeated rows."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.batches import ROW_GROUP_BYTES, staged
from quarry.tables import read_table


def test_stages_keep_the_columns_and_only_known_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    final = corpus_pipeline.run(spark, odd_dir)
    assert final.columns == [*docs.columns, "shard", "slot"]
    rows = final.select("doc_id", "shard", "slot").collect()
    assert {r.doc_id for r in rows} <= known
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) > len(known) / 2


def test_staged_texts_are_read_in_small_pieces(spark):
    line = F.sha2(F.concat_ws("-", "id", F.col("x")), 512)
    texts = (spark.range(5000).withColumn("x", F.explode(F.sequence(F.lit(1), F.lit(50)))).groupBy("id")
             .agg(F.concat_ws(" ", F.collect_list(line)).alias("text")).coalesce(1))
    table = staged(texts, "texts")
    footers = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in table.inputFiles()]
    groups = [m.row_group(i).total_byte_size for m in footers for i in range(m.num_row_groups)]
    assert table.count() == 5000 and sum(groups) > 3 * ROW_GROUP_BYTES
    assert max(groups) < 1.5 * ROW_GROUP_BYTES
