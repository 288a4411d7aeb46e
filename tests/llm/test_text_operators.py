"""Operators that look at one text at a time, against plain versions. All texts are made up for the tests."""

import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontamination, fingerprints, language_id, secrets, simhash, suffix_order, token_counts, toxicity


def _docs(spark, texts, **more):
    names = ["doc_id long", "text string", *(f"{k} string" for k in more)]
    return spark.createDataFrame([(i, t, *more.values()) for i, t in enumerate(texts)], ", ".join(names))


def _words(rng, n, letters=string.ascii_lowercase):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_misspelt_insults_score_high():
    rng = random.Random(1)
    texts = [_words(rng, 60) for _ in range(300)]
    labels = [i % 3 == 0 for i in range(300)]
    texts = [t + " you horrible blockhead" if label else t for t, label in zip(texts, labels)]
    model = toxicity.train(texts, labels)
    clean, unseen = _words(rng, 60), _words(rng, 60) + " horible blokhead"
    assert model.score(clean) < 0.5 < model.score(texts[0])
    assert model.score(unseen) > model.score(clean)
    assert 0 <= model.score("") == model.score(None) <= 1


def test_toxicity_without_labels_or_rows(spark):
    docs = _docs(spark, [None, "", "text"], score="kept name")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    rows = toxicity.score_toxicity(docs, model).collect()
    assert [r.score for r in rows] == [0.5] * 3
    assert toxicity.without_toxic(docs, model, 0.6).collect() == docs.collect()
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_leaks_survive_two_changed_words(spark):
    rng = random.Random(2)
    item = _words(rng, 40).split()
    changed = item[:]
    changed[15], changed[20] = "other", "words"
    texts = [" ".join([_words(rng, 30), *part, _words(rng, 30)]) for part in (item, changed, item[10:26], item[:6])]
    texts += [_words(rng, 500), "", None, " ".join(["in"] * 300)]
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "too short"), (10, "one two three four five six")],
                                      "item_id long, text string")
    texts.append("it says one two three four five six here")
    docs = _docs(spark, texts, leaks="a clashing name")
    found = {r.doc_id: [(x.item_id, x.words) for x in r.leaks] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {0: [(7, 40)], 1: [(7, 38)], 2: [(7, 16)], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [(10, 6)]}
    kept = decontamination.without_leaks(docs, benchmark).collect()
    assert [r.doc_id for r in kept] == [3, 4, 5, 6, 7] and kept[0].leaks == "a clashing name"
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_masks_tolerate_any_two_changes_in_sixteen_words():
    words = np.arange(1, 17, dtype=np.uint64)
    clean = {m: decontamination.masked_hashes(words, m) for m in decontamination.MASKS}
    for a in range(16):
        for b in range(a):
            other = words.copy()
            other[[a, b]] = 99
            assert any((decontamination.masked_hashes(other, m) == clean[m]).any() for m in decontamination.MASKS)


@pytest.mark.parametrize("size", range(5, 17))
def test_every_tolerated_change_is_found(size):
    rng = random.Random(size)
    item = [f"word{i}" for i in range(size)]
    index = decontamination.BenchmarkIndex([(1, " ".join(item))])
    span = min(size, decontamination.SPAN)
    for a in range(size):
        for b in range(a + 1):
            text = ["other" if i in (a, b) else w for i, w in enumerate(item)]
            same = [w == t for w, t in zip(item, text)]
            tolerated = any(sum(same[i:i + span]) >= 0.8 * span for i in range(size - span + 1))
            found = index.leaks(" ".join([_words(rng, 9), *text, _words(rng, 9)]), 0.8)
            assert bool(found) == tolerated


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = "Été, naïve words; 12 more! " * 40 + "x" * 500
    whole = decontamination.word_hashes(text)
    monkeypatch.setattr(decontamination, "BLOCK", 64)
    assert (decontamination.word_hashes(text) == whole).all() and len(whole) == 201


def test_random_strings_keep_clear_of_known_secrets():
    """Spans invented for the test, some nested, some touching; every string counts as random."""
    rng = random.Random(5)
    for _ in range(200):
        text = " ".join("".join(rng.choices("abcXYZ", k=rng.choice([5, 20, 30]))) for _ in range(12))
        known = sorted((a, rng.randint(0, 2), a + rng.randint(1, 60)) for a in rng.choices(range(len(text)), k=rng.randint(0, 5)))
        found = secrets.random_strings(text, list, known, 1.0)
        strings = [m.span() for m in secrets.CANDIDATE.finditer(text)]
        assert found == [(a, 3, b) for a, b in strings if not any(s < b and a < e for s, _, e in known)]


def test_language_models(spark):
    rng = random.Random(3)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèßüöabc"}
    rows = [(i, lang, _words(rng, 40, alphabets[lang])) for i, lang in enumerate(sorted(alphabets) * 60)]
    docs = spark.createDataFrame(rows + [(999, None, "abc"), (998, "aa", None)], "doc_id long, lang string, text string")
    models = language_id.fit_languages(docs, F.col("doc_id") >= 60)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, models).collect()}
    assert all(found[i].lang_pred == lang for i, lang, _ in rows if i < 60)
    assert (found[998].lang_pred, found[998].score) == ("und", 0.0)
    strict = language_id.identify_languages(docs, models, least=1.1).collect()
    assert {r.lang_pred for r in strict} == {"und"}
    assert models.predict(["12 !", "", "abcd" * 400_000])[0] == ["und", "und", "aa"]


def test_confidence_rejects_what_was_never_learned(spark):
    """Invented languages: each prefers other letters of one alphabet, so that all share some sequences."""
    rng = random.Random(11)
    letters = {name: "".join(rng.sample(string.ascii_lowercase, 26)) for name in ("aa", "bb", "cc", "dd")}

    def text(name, words):
        return " ".join("".join(letters[name][min(int(rng.expovariate(0.25)), 25)] for _ in range(rng.randint(2, 8))) for _ in range(words))

    rows = [(i, name, text(name, rng.choice([20, 80, 300]))) for i, name in enumerate(["aa", "bb", "cc"] * 100)]
    models = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"), F.lit(True))
    learned = [text(name, 80) for name in ("aa", "bb", "cc") for _ in range(20)]
    unknown = [text("dd", 80) for _ in range(20)] + ["안녕하세요 세계 여러분", "Привет мир как дела", "ζ" * 500]
    names, sure = models.predict(learned)
    _, unsure = models.predict(unknown)
    assert names == ["aa"] * 20 + ["bb"] * 20 + ["cc"] * 20
    assert min(sure) > 0.5 > max(unsure)
    docs = _docs(spark, learned + unknown)
    kept = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, models, least=0.5).collect()}
    assert [kept[i] for i in range(len(docs.collect()))] == names + ["und"] * len(unknown)


def test_calibration_takes_out_its_own_texts():
    texts = ["abc abd", "abc", "xyz abc", None]
    whole, rest = (np.unique(np.concatenate([g for t in part for g in language_id.grams(t or "")]), return_counts=True)
                   for part in (texts, texts[:2]))
    left = language_id._without(whole, texts[2:])
    assert (left[0] == rest[0]).all() and (left[1] == rest[1]).all()


def test_language_models_keep_every_sequence(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=7000)) for _ in range(100)]
    docs = _docs(spark, texts, lang="aa")
    models = language_id.fit_languages(docs, F.lit(True))
    every = np.unique(np.concatenate([found for t in texts for found in language_id.grams(t)]))
    assert len(every) > 600_000 and (models.models[0].levels[0][0] == every).all()


def test_probabilities_sum_to_one():
    keys, counts = np.unique(np.concatenate(list(language_id.grams("abracadabra cadabra abba"))), return_counts=True)
    model = language_id.KneserNey(keys, counts)
    for context in [*np.unique(keys >> language_id.WIDTH)[:5], 12345]:
        every = (context << language_id.WIDTH) + np.arange(1, 4095)
        assert abs(model.probability(every).sum() - 1) < 1e-9


def test_grams_do_not_depend_on_blocks(monkeypatch):
    text = "Some words, -- and   more: äöü! " * 9
    whole = np.concatenate(list(language_id.grams(text)))
    monkeypatch.setattr(language_id, "BLOCK", 7)
    assert (np.concatenate(list(language_id.grams(text))) == whole).all()


@pytest.mark.parametrize("held", [0, 1 << 26])
def test_equal_windows_by_brute_force(monkeypatch, held):
    monkeypatch.setattr(suffix_order, "HELD", held)
    rng, window = random.Random(held), suffix_order.WINDOW
    for _ in range(40):
        letters = rng.choice([b"a", b"ab", bytes(range(1, 246))])
        pool = [bytes(rng.choice(letters) for _ in range(rng.randint(40, 160))) for _ in range(3)]
        parts = [(rng.randint(0, 5), rng.choice(pool)[rng.randint(0, 30):] + rng.choice(pool)) for _ in range(rng.randint(1, 8))]
        text = b"\0" + b"".join(p + b"\0" for _, p in parts) + b"\0" * (window + 8)
        owner = np.concatenate([[0], *(np.full(len(p) + 1, o) for o, p in parts), np.zeros(window + 8)]).astype(int)
        got = suffix_order.earlier_elsewhere(np.frombuffer(text, np.uint8), owner)
        whole = [i for i in range(len(text) - window) if 0 not in text[i:i + window]]
        least = {}
        for i in whole:
            least[text[i:i + window]] = min(least.get(text[i:i + window], 99), owner[i])
        assert all(got[i] == (least[text[i:i + window]] < owner[i]) for i in whole)


def test_winnowing_keeps_the_rightmost_minimum():
    rng = random.Random(4)
    for _ in range(30):
        text = "".join(rng.choice("ab") for _ in range(rng.randint(0, 200)))
        got = fingerprints.winnow(text, 5, 8)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        grams = fingerprints.gram_hashes(codes, 5).tolist() if len(codes) >= 12 else None
        if grams:
            want = sorted({min(range(i, i + 8), key=lambda j: (grams[j], -j)) for i in range(len(grams) - 7)})
            assert got[1].tolist() == want and got[0].tolist() == [grams[j] for j in want]
    shared = _words(rng, 20)[:80]
    a, b = (set(fingerprints.winnow(_words(rng, 50) + shared + _words(rng, 50))[0].tolist()) for _ in range(2))
    assert a & b
    assert [len(x) for x in fingerprints.winnow("")] == [0, 0]


def test_edited_short_texts_stay_alike():
    rng = random.Random(9)
    for size in (30, 50, 80, 150):
        for _ in range(50):
            text, other = (_words(rng, 60)[:size] for _ in range(2))
            edited = text[:size - size // 2] + other[:size // 2]
            prints = [fingerprints.winnow(t)[0] for t in (text, edited, other)]
            assert fingerprints.likeness(*prints[:2]) > 0 or size < 40
            assert fingerprints.likeness(prints[0], prints[2]) < 0.1


def test_random_keys_stand_out_from_digests_and_names():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encode = secrets._encoder(f.read())
    # Made-up key, not a credential.
    text = "key kJ8sQz2vXw9LpT4rBn7YhD3m and aVeryLongButReadableVariableName and 123e4567-e89b-12d3-a456-426614174000"
    found = secrets.random_strings(text, encode, [], 2.2)
    assert [text[a:b] for a, _, b in found] == ["kJ8sQz2vXw9LpT4rBn7YhD3m"]


def test_random_letters_are_reported_and_names_are_not():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encode = secrets._encoder(f.read())
    rng = random.Random(8)
    # Made-up keys, not credentials.
    for letters in (string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase):
        keys = ["".join(rng.choices(letters, k=32)) + end for end in ("", "42", "==") for _ in range(100)]
        assert sum(bool(secrets.random_strings(k, encode, [], 2.2)) for k in keys) >= 0.97 * len(keys)
    names = ["getElementsByTagNameAndClass", "maximum_number_of_open_files", "application/configuration/default",
             "DEFAULT_CONNECTION_TIMEOUT_SECONDS", "internationalization-2024", "Donaudampfschifffahrtsgesellschaft"]
    assert [n for n in names if secrets.random_strings(n, encode, [], 2.2)] == []


def test_token_counts_splice_long_texts():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counter = token_counts.TokenCounter(tokenizer, chunk=300, overlap=20)
    rng = random.Random(5)
    texts = [_words(rng, 400), "x" * 1000, "a.b" * 300 + " end of it", "don't " * 200, "日本 語" * 200, "", None, "<|endoftext|> " * 60]
    assert counter.count(texts) == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_close_fingerprints_by_brute_force(spark):
    rng = random.Random(6)
    values = [rng.getrandbits(64) - (1 << 63) for _ in range(150)]
    for v in values[:100]:
        for bit in rng.sample(range(63), rng.randint(1, 6)):
            v ^= 1 << bit
        values.append(v)
    prints = spark.createDataFrame([(v,) for v in set(values)], "fingerprint long")
    got = {tuple(r) for r in simhash.close_pairs(prints, 4).collect()}
    assert got == {(a, b) for a in set(values) for b in set(values) if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}


def test_fingerprint_variants_are_not_broadcast(spark, capsys):
    simhash.close_pairs(spark.range(100).select(F.col("id").alias("fingerprint")), 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
