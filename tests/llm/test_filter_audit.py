"""The filter audit against applying the filters one after another, for every order."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from panelkit.llm.filter_audit import filter_audit, removal_runs

NAMES = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
WORD = re.compile("[^\x20\x09-\x0d]+")


def applied(docs, labels):
    """Rows as the audit returns them, by brute force over (id, text, part) rows."""
    def fails(i, text):
        words = WORD.findall(text)
        ids = [j for j, other, _ in docs if (other or "") == text and j is not None]
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search("[#$%&*|]", text)), "E": bool(ids) and (i is None or min(ids) < i)}

    parts = {}
    for i, text, part in docs:
        parts.setdefault(part or "", []).append((i, fails(i, text or "")))
    out = {}
    for part, rows in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                total[name] += len(gone)
                failing = sum(f[name] for _, f in rows)
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in rows)
                lost = lambda k: sum((labels.get(i) or (0, 0))[k] == 1 for i in gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, lost(0), lost(1)]
        for (own, order, step), row in out.items():
            if own == part:
                row.append(total[order[step - 1]])
    return out


def text(words, distinct=None, end=""):
    return " ".join(f"word{i % (distinct or words)}" for i in range(words)) + end


# Made-up documents: every filter alone and several together, copies, missing cells, a repeated id.
DOCS = [(1, text(250), "a"), (2, text(250), "a"), (3, text(250), "b"), (4, text(250, 90), "a"), (5, text(250, 125), "a"), (6, text(199), None), (7, text(200), ""),
        (8, text(210, end=" " + "X" * 60), "b"), (9, text(210, end=" 5%"), "b"), (10, text(40, 3, " A|B" + "Q" * 40), "b"), (11, None, "a"), (12, "", "b"),
        (13, "\n\t ", "b"), (None, text(250), "a"), (None, "alone", "a"), (14, "é" * 50 + "A", "b"), (14, "é" * 50 + "A", "b"), (14, "other", "b"), (15, "é" * 49 + "A", "b")]
LABELS = {1: (1, 0), 2: (1, 1), 4: (0, 1), 9: (1, None), 12: (None, 1)}


def frames(spark, docs=DOCS):
    labels = [(i, *v) for i, v in LABELS.items()] + [(2, 1, 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("part", F.lit("another")),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_equals_every_order_applied(spark):
    got = filter_audit(*frames(spark))
    assert got.columns == NAMES
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in NAMES[3:]] for r in got.collect()} == applied(DOCS, LABELS)


def test_given_documents(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    expected = applied([tuple(r) for r in docs.select("doc_id", "text", "source").collect()],
                       {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels.collect()})
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in NAMES[3:]] for r in filter_audit(docs, labels).collect()} == expected


def test_own_rules_and_empty_tables(spark):
    docs, labels = frames(spark)
    assert filter_audit(docs.where("false"), labels).count() == 0
    got = filter_audit(docs, labels.where("false"), {"x": "characters > 49", "y": "words < 0"}, duplicates=None)
    assert {(r["filter_order"], r["step"]): r["removed"] for r in got.where("part = 'b'").collect()} == {
        ("xy", 1): 7, ("xy", 2): 0, ("yx", 1): 0, ("yx", 2): 7}


@pytest.mark.parametrize("fails", range(32))
def test_runs_cover_each_order_once(fails):
    covered = [order for _, start, end in removal_runs(fails, 5) for order in range(start, end)]
    assert sorted(covered) == (list(range(120)) if fails else [])
