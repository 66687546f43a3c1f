"""Benchmark items, quality scores and letter-only keys on made-up rows."""

import random

import pytest
import regex
from pyspark.sql import functions as F

from panelkit.llm.decontamination import benchmark_matches
from panelkit.llm.quality import quality_table, score_quality, train_quality
from panelkit.llm.secret_scan import secret_spans

WORDS = [f"w{k}" for k in range(40)]


def shingles(text, shortest):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    sizes = {5, *shortest}
    return {tuple(words[k:k + min(n, len(words))]) for n in sizes for k in range(max(len(words) - n + 1, 1))} if words else set()


def test_benchmark_matches_equal_all_comparisons(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([1, 2, 3, 4, 5, 6, 9, 20, 20, 60])] + [(20, ""), (21, None), (22, "?!"), (3, "again another text"), (None, text(9))]
    named = [t for i, t in items if t and i is not None]
    docs = [(100 + k, text(rng.randint(0, 60)) + rng.choice([" ", "\n", ", "]) + rng.choice(named).upper() + " " + text(rng.randint(0, 300))) for k in range(60)]
    # Nearly whole items, short texts, odd ones, repeated ids.
    docs += [(200 + k, " ".join(t.split()[:-1])) for k, t in enumerate(named)] + [(300, None), (301, "--"), (302, "w1"), (100, docs[0][1]), (None, named[5])]
    wanted = {}
    for i, t in items:
        if i is not None:
            words = regex.findall(r"[\p{L}\p{N}]+", (t or "").lower())
            n = min(5, len(words))
            wanted.setdefault(i, set()).update(tuple(words[k:k + n]) for k in range(len(words) - n + 1) if words)
    short = {len(s) for runs in wanted.values() for s in runs if len(s) < 5}
    expected = {(d, i, len(runs), len(runs & shingles(t, short))) for d, t in docs if d is not None for i, runs in wanted.items()
                if runs and len(runs & shingles(t, short)) >= 0.8 * len(runs)}
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(expected) > 80 and len(rows) == len(set(rows)) and set(rows) == expected


def test_benchmark_matches_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_matches(docs, items).count() == 1
    assert benchmark_matches(docs, items.where("false")).count() == benchmark_matches(docs.where("false"), items).count() == 0


def test_quality_of_wordless_texts_and_lacking_labels(spark):
    texts = [(k, " ".join(WORDS[:10 + k % 20]) if k % 4 else "zz " * 30) for k in range(40)]
    docs = spark.createDataFrame([*texts, (90, None), (91, ""), (92, " \n"), (None, "w1 w2")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(40)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert scores[90] == scores[91] == scores[92] == pytest.approx(0.75) and scores[4] < 0.5 < scores[5]
    good = score_quality(docs, train_quality(docs, labels.where("quality = 1")))
    assert {r["score"] for r in good.collect()} == {1.0}
    unlabelled = quality_table(docs, labels.where("false")).collect()
    assert len(unlabelled) == 44 and {r["score"] for r in unlabelled} == {0.5}
    assert quality_table(docs.where("false"), labels.where("false")).count() == 0


def test_keys_of_letters_are_found_and_long_words_are_not(spark):
    rng = random.Random(6)
    low = "abcdefghijklmnopqrstuvwxyz"
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    rows = [("key", f"see {key(letters, n)} there") for letters in (low, low.upper(), low + low.upper()) for n in (24, 32, 40) for _ in range(40)]
    words = """internationalisation electroencephalography Donaudampfschifffahrtsgesellschaft Rechtsschutzversicherungsgesellschaften
    anticonstitutionnellement otorrinolaringologicamente getUserAccountSettingsFromDatabase path/to/the/example/folder -------------------------
    some_very_long_variable_name_here AbstractSingletonProxyFactoryBean Kraftfahrzeughaftpflichtversicherung incomprehensibilities
    ====================== pseudopseudohypoparathyroidism counterrevolutionaries""".split()
    rows += [("word", f"see {word} there") for word in words]
    found = {r[0]: r[1] for r in secret_spans(spark.createDataFrame(rows, "doc_id string, text string")).groupBy("doc_id").agg(
        F.avg((F.size("spans") > 0).cast("int"))).collect()}
    assert found["key"] > 0.95 and found["word"] == 0
