"""Every report against its reference SQL."""

import pytest
from quarry.sources.files import read_json_documents


def test_unreadable_documents_are_set_aside(spark, tmp_path):
    # Made-up documents: one list, one file that ends too early, one field of another type.
    texts = {"a": '[{"id": 1,\n "tag": "x"},\n {"id": 2}]', "b": '{"id": 3,\n "tag": "y', "c": '{"id": "four",\n "tag": "z"}'}
    (tmp_path / "docs").mkdir()
    for name, text in texts.items():
        (tmp_path / "docs" / f"{name}.json").write_text(text)
    schema = spark.createDataFrame([], "id long, tag string").schema
    read = read_json_documents(spark, f"{tmp_path}/docs", schema, f"{tmp_path}/aside")
    assert sorted(map(tuple, read.collect()), key=repr) == [(1, "x"), (2, None)]
    aside = {r.file: r.unreadable for r in spark.read.parquet(f"{tmp_path}/aside").collect()}
    assert aside == {f"{name}.json": texts[name] for name in "bc"}
