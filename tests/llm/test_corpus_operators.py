"""Operators over whole corpora, on small made-up tables with odd rows."""

import hashlib
import random

from pyspark.sql import functions as F

from quarry.llm import components, fingerprints, mixing, repeats, sharding, simhash


def test_components_of_long_chains(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 400)
    links = [(a, b) for chunk in (nodes[:300], nodes[300:]) for a, b in zip(chunk, chunk[1:])]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[n] for n in nodes[:300]}) == len({roots[n] for n in nodes[300:]}) == 1
    assert roots[nodes[0]] != roots[nodes[-1]]


def test_one_of_each_near_copy_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text + " end", "b"), (3, text + " end", "b"), (None, text, "c"), (9, None, "d"), (8, "", "e"), (7, "alone here", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.one_per_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(3, text + " end", "b"), (7, "alone here", "f"), (8, "", "e")]
    assert simhash.one_per_group(docs.limit(0), 4, 4).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), rng.choice(["a", "b", "b", None]), "x") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "c", "x"), (3001, "", "c", "x")], "doc_id long, text string, source string, rate string")
    mixed = mixing.mix_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    sizes = {s: sum(len(t.split()) for _, t, own, _ in rows if own == s) for s in ("a", "b", None)}
    assert abs(words["a"] - 2 * sizes["a"]) <= 40
    rest = 1.5 * sum(sizes.values()) - 2 * sizes["a"]
    # Weights in turn by name: a 5, b 2, c 1 (without words), null 5.
    want = {None: min(2 * sizes[None], rest * 5 / 7)}
    want["b"] = rest - want[None]
    assert all(abs(words[s] - want[s]) < 0.02 * want[s] for s in want)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_documents(docs.repartition(5), (5, 2, 1)).collect()))
    assert mixing.mix_documents(docs.limit(0), (5, 2, 1)).count() == 0


def test_shards_are_equal_and_gapless(spark):
    rows = [(i, "the same long text" if i % 3 else "t" * (i % 97), "old") for i in range(4000)] + [(None, None, None)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharding.shard_documents(docs).collect()
    assert len(placed) == len(rows)
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r.shard, []).append(r)
    sizes = [sum(len(r.text or "") + 1 for r in rs) for rs in by_shard.values()]
    assert sorted(by_shard) == list(range(8)) and max(sizes) - min(sizes) <= 200
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in by_shard.values())
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_many_empty_texts_spread_over_ranges(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.col("id").cast("string"), 200)).alias("text"))
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sharding.document_keys())])
    keyed = docs.select(sharding.text_size(F.col("text")).alias("size"), key.alias("key"))
    total = keyed.agg(F.sum("size")).first()[0]
    rows = [r["count"] for r in sharding._ranged(keyed, total, 32).groupBy("part").count().collect()]
    assert sum(rows) == 30_000 and max(rows) < 4 * 30_000 / 32


def _without_repeats(docs):
    seen, results = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc_id) < doc_id:
                gone[i:i + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        results[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return results


def test_repeats_are_cut_to_the_byte(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PACK_BYTES", 4000)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    rng = random.Random(3)
    pool = ["".join(rng.choice("abcdé \n") for _ in range(rng.randint(30, 300))) for _ in range(12)] + ["-" * 400]
    docs = [(i, "".join(rng.choice(pool)[rng.randint(0, 9):] for _ in range(rng.randint(0, 4)))) for i in range(200)] + [(200, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(table).collect()}
    assert got == _without_repeats(docs)
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_a_phrase_in_ever_new_text_spreads_over_shards(spark):
    rng = random.Random(5)

    def noise(n):
        return "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))

    phrase = "a phrase of under fifty bytes, in many texts"
    docs = [(i, noise(150) + (phrase if i % 3 == 0 else "") + noise(150)) for i in range(1500)]
    docs += [(2000 + i, docs[i * 3][1][100:260]) for i in range(50)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    packs, parts = repeats.pack_documents(table), 16
    marks = repeats._repeated_anchors(packs, parts, 64)
    sent = repeats._send_stretches(packs.join(marks, "pack"), parts).groupBy("part").agg(F.sum(F.length("data")).alias("n"))
    sizes = [r.n for r in sent.collect()]
    assert len(sizes) == parts and max(sizes) < 2 * sum(sizes) / parts
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(table, 64).collect()}
    assert got == _without_repeats(docs)


def test_anchors_spread_evenly_over_ranges(spark):
    rng = random.Random(6)
    docs = [(i, "".join(rng.choice("abcdefghijklmnop ") for _ in range(3000))) for i in range(100)]
    packs, parts = repeats.pack_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)), 16
    sizes = [r.n for r in repeats._list_anchors(packs, parts).groupBy("part").agg(F.sum(F.length("data")).alias("n")).collect()]
    assert len(sizes) == parts and max(sizes) < 2 * sum(sizes) / parts


def test_a_passage_in_every_block_is_sent_whole(spark):
    rng = random.Random(7)
    passage, *noise = ["".join(rng.choice("abcdefghijklmnop ") for _ in range(300)) for _ in range(41)]
    docs = [(i, passage + text) for i, text in enumerate(noise)]
    table = spark.sparkContext.parallelize(docs, len(docs)).toDF("doc_id long, text string")
    packs = repeats.pack_documents(table)
    sent = repeats._send_stretches(packs.join(repeats._repeated_anchors(packs, 1, 16), "pack"), 1)
    assert sent.agg(F.sum(F.length("windows"))).first()[0] < 50 * len(docs)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(table, 16).collect()}
    assert got == _without_repeats(docs)


def test_fingerprints_follow_the_next_document(spark):
    rng = random.Random(4)
    docs = [(i * 3, "".join(rng.choice("abcdef ") for _ in range(rng.randint(0, 500))) or None) for i in range(60)]
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for (doc_id, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id].n_chars == len(text) and 0 <= rows[doc_id].near_next <= 1
    assert fingerprints.compare_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0
