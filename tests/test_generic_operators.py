"""Generic operators on small rows built here, each against a hand-computed answer."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import canonical_label, category_from_prefix, clean_title, concat_columns, extract_year
from quarry.functions.udfs import flat_map_rows, row_rule_udf, scalar_udf
from quarry.operators import aggregates as ag
from quarry.operators import cleaning as cl
from quarry.operators import columns as co
from quarry.operators import features as fe
from quarry.operators import layout as lo
from quarry.operators import quality as qu
from quarry.operators.ordering import key_positions, per_key_holdout, take_while_span
from quarry.sources import protobuf as pb


def test_split_fields_and_project(spark):
    df = spark.createDataFrame([("1, x ,2.5",), ("2,y,",), (None,)], "line string")
    out = co.split_fields(df, "line", ",", [("id", "int"), ("name", "string"), ("v", "double")])
    rows = [tuple(r)[1:] for r in out.collect()]
    assert rows == [(1, "x", 2.5), (2, "y", None), (None, None, None)]
    assert co.project_columns(out, keep=["id", "v"], rename={"v": "value"}).columns == ["id", "value"]


def test_text_filters_and_tokens(spark):
    df = spark.createDataFrame([("apple pie",), ("banana",), ("a  b",)], "t string")
    assert co.filter_text(df, "t", "like", "a%").count() == 2
    assert co.filter_text(df, "t", "not_like", "a%").count() == 1
    assert co.filter_text(df, "t", "contains", "nan").count() == 1
    tokens = sorted(tuple(r) for r in co.token_rows(df, "t").collect())
    assert tokens == [("a", 1), ("apple", 5), ("b", 1), ("banana", 6), ("pie", 3)]


def test_arrays_and_maps(spark):
    df = spark.createDataFrame([([3.0, 1.0, 2.0], [2.0, 5.0], {"a": "1", "b": "2"}, {"b": "9", "c": "3"})],
                               "a array<double>, b array<double>, m map<string,string>, n map<string,string>")
    red = co.array_reduce(F.col("a"))
    comb = co.array_combine(F.col("a"), F.col("b"))
    mp = co.map_merge_lookup(F.col("m"), F.col("n"), F.lit("z"), F.lit("none"))
    r = df.select(red["sum"], red["min"], red["max"], comb["head"], comb["tail"], comb["union"],
                  mp["lookup"], mp["merged"], F.get(F.col("a"), 7)).first()
    assert tuple(r)[:6] == (6.0, 1.0, 3.0, 3.0, [1.0, 2.0], [3.0, 1.0, 2.0, 5.0])
    assert r[6] == "none" and r[7] == {"a": "1", "b": "9", "c": "3"} and r[8] is None


def test_title_year_and_labels(spark):
    df = spark.createDataFrame([("Toy Story (1995)", "01-Jan-1995", "FDX1", "LF"), ("unknown", "", "ZZ9", "reg"),
                                ("Odd ((x)", None, "DR1", "Regular")], "title string, d string, item string, fat string")
    out = df.select(clean_title(F.col("title")), extract_year(F.col("d")),
                    category_from_prefix(F.col("item"), {"FD": "Food", "DR": "Drinks"}),
                    canonical_label(F.col("fat"), {"LF": "Low Fat", "reg": "Regular"}),
                    concat_columns(["title", "d"], "/")).collect()
    assert [tuple(r) for r in out] == [("Toy Story ", 1995, "Food", "Low Fat", "Toy Story (1995)/01-Jan-1995"),
                                       ("unknown", 1900, None, "Regular", "unknown/"),
                                       ("Odd ", 1900, "Drinks", "Regular", None)]


def test_imputation(spark):
    df = spark.createDataFrame([("g1", 1.0, "S"), ("g1", None, None), ("g1", 0.0, "M"), ("g2", 3.0, "M"),
                                ("g2", 3.0, None), ("g1", 5.0, "M"), ("g3", 1900.0, None)],
                               "g string, x double, size string")
    assert sorted(r.x for r in cl.impute_mean(df, "x").collect())[0] == 0.0
    means = cl.impute_mean(df, "x").where("g = 'g1'").collect()
    assert any(abs(r.x - (1 + 0 + 3 + 3 + 5 + 1900) / 6) < 1e-9 for r in means)
    sent = cl.impute_sentinel_mean(df.na.fill(0.0, ["x"]), "x", 0.0).collect()
    assert all(r.x != 0.0 for r in sent)
    med = cl.impute_median(df.na.fill(2.0, ["x"]), "x", 1900.0).where("g = 'g3'").first().x
    assert med == 2.5
    modes = {(r.g, r.x): r.size for r in cl.impute_group_mode(df, "size", "g").collect() if r.x is None or r.g == "g2"}
    assert modes[("g1", None)] == "M" and modes[("g2", 3.0)] == "M"
    assert cl.clip_negative(spark.createDataFrame([(-1.0,), (2.0,)], "v double"), ["v"]).collect()[0].v == 0.0


def test_group_ops_and_fold(spark):
    df = spark.createDataFrame([("a", 2, 1), ("a", 3, 2), ("b", 5, 1), ("a", 1, 3)], "k string, v int, t int")
    assert {r.k: r.total for r in ag.group_sum(df, "k", "v").collect()} == {"a": 6, "b": 5}
    assert [tuple(r) for r in ag.group_count(df, "k", "count").collect()] == [("a", 3), ("b", 1)]
    assert {r.k: r["values"] for r in ag.group_collect(df, "k", "v").collect()} == {"a": [1, 2, 3], "b": [5]}
    folds = {r.k: r.folded for r in ag.ordered_fold(df, "k", "v", ["t"], prefix=">").collect()}
    assert folds == {"a": ">2|3|1", "b": ">5"}
    back = {r.k: r.folded for r in ag.ordered_fold(df, "k", "v", ["t"], reverse=True).collect()}
    assert back["a"] == "1|3|2"
    s = ag.predicate_summary(df, F.col("v") > 1, [F.col("t"), F.col("k")], "k").first()
    assert tuple(s) == (3, True, "a")
    # Observed in its own session, so this session stays usable for model training.
    other = spark.newSession()
    observed, obs = ag.accumulate_total(other.createDataFrame(df.collect(), df.schema), "v")
    observed.count()
    assert obs.get["total"] == 11


def test_layout_and_quality(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, g int")
    assert [r.id for r in lo.top_k(df, [F.col("id").desc()], 3).collect()] == [9, 8, 7]
    assert lo.repartition_rows(df, 4, ["g"]).rdd.getNumPartitions() == 4
    with lo.persist_reuse(df) as cached:
        assert cached.count() == 10
    parent = spark.createDataFrame([(1, "M"), (2, "X"), (2, "F")], "emp int, gender string")
    child = spark.createDataFrame([(1,), (3,), (None,)], "emp int")
    audit = qu.constraint_audit([qu.primary_key_violations(parent, ["emp"]),
                                 qu.enum_violations(parent, "gender", ["M", "F"], ["emp"]),
                                 qu.foreign_key_violations(child, parent, ["emp"])])
    assert sorted(tuple(r) for r in audit.collect()) == [("enum:gender", "2", 1), ("foreign_key", "3", 1),
                                                          ("primary_key", "2", 2)]
    kept = qu.cascade_delete(parent, {"child": child}, spark.createDataFrame([(1,)], "emp int"), "emp")
    assert kept["parent"].count() == 2 and kept["child"].count() == 2


def test_positions_holdout_take_while(spark):
    rows = [("u1", t) for t in [5, 1, 3, 2]] + [("u2", t) for t in [9, 8]]
    df = spark.createDataFrame(rows, "u string, t int")
    pos = {(r.u, r.t): r.position for r in key_positions(df, "u", ["t"]).collect()}
    assert pos == {("u1", 1): 1, ("u1", 2): 2, ("u1", 3): 3, ("u1", 5): 4, ("u2", 8): 1, ("u2", 9): 2}
    split = {(r.u, r.t): r.split for r in per_key_holdout(df, "u", ["t"], 1, 2, 3).collect()}
    assert sorted(k for k, v in split.items() if v == "test") == [("u1", 1), ("u1", 2), ("u2", 8)]
    amounts = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 2000.0), ("a", 3, 5.0), ("b", 1, None)],
                                    "k string, t int, v double")
    marks = {(r.k, r.t): r.in_prefix for r in take_while_span(
        amounts, "k", ["t"], F.col("v").isNotNull() & (F.col("v") <= 1000)).collect()}
    assert marks == {("a", 1): True, ("a", 2): False, ("a", 3): False, ("b", 1): False}


def test_features(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0, ["b", "a"]), ("y", 3.0, 4.0, ["a"]), ("x", 0.0, 0.0, [])],
                               "c string, f1 double, f2 double, toks array<string>")
    assembled = fe.assemble_features(df, ["f1", "f2"])
    assert fe.l2_normalize(assembled).first().normalized.toArray().tolist() == [1 / 5 ** 0.5, 2 / 5 ** 0.5]
    idx = {r.c: r.c_index for r in fe.index_labels(df, "c").collect()}
    assert idx == {"x": 0.0, "y": 1.0}
    assert fe.one_hot_vector(df, "c").first().one_hot.toArray().tolist() == [1.0, 0.0, 0.0]
    terms = {r.term: r.term_id for r in fe.term_dictionary(df, "toks").collect()}
    assert terms == {"a": 0, "b": 1}
    vecs = fe.binary_term_vectors(df, "toks", ["a", "b"]).collect()
    assert vecs[0].terms.toArray().tolist() == [1.0, 1.0] and vecs[2].terms.numNonzeros() == 0
    assert fe.tf_idf(df, "toks").count() == 3


def test_udf_extension_points(spark):
    df = spark.createDataFrame([("a", 1), ("bb", None)], "s string, n long")
    double = scalar_udf(spark, "double_len", lambda s: s.str.len() * 2, "long")
    assert [r[0] for r in df.select(double("s")).collect()] == [2, 4]
    assert spark.sql("SELECT double_len('abc')").first()[0] == 6
    rule = row_rule_udf(lambda rec: [("n", "NULL_VALUE", "missing")] if pd.isna(rec["n"]) else [], ["s", "n"])
    errs = df.select("s", F.inline(rule)).collect()
    assert [(r.s, r.fieldName) for r in errs] == [("bb", "n")]
    out = flat_map_rows(df, lambda rec: [{"c": ch} for ch in rec["s"]], "c string")
    assert sorted(r.c for r in out.collect()) == ["a", "b", "b"]


def test_protobuf_full_roundtrip(spark):
    fields = [("n", 1, "int64"), ("s", 2, "string"), ("d", 3, "double")]
    # Made-up rows for the test, with nulls and non-ASCII text.
    df = spark.createDataFrame([(1, "zoë", 1.5), (None, None, None), (-7, "", 0.0)],
                               T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType()),
                                             T.StructField("d", T.DoubleType())]))
    back = pb.protobuf_roundtrip(df, fields, "Probe")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_a_hot_key_is_folded_by_several_tasks(spark):
    rows = [("hot", i * 7919 % 2000, i) for i in range(2000)] + [("cold", 2, 1), ("cold", 1, None), ("cold", 3, 5), (None, 1, 1)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    found = {r.k: r["values"] for r in ag.ordered_values(df, "k", "v", ["t", "v"]).collect()}
    assert found == {k: [v for _, _, v in sorted((r for r in rows if r[0] == k), key=lambda r: r[1])] for k in ("hot", "cold", None)}
    ranges = ag.ordered_values(df, "k", "v", ["t", "v"])._jdf.queryExecution().toString()
    assert "rangepartitioning(k" in ranges
