"""What each of several document filters removes under every order of applying them.

A document's fate depends only on the set of filters that it fails.  Sets are
counted per part of the corpus, and all orders are then worked out from these
few counts: orders are numbered in lexicographic order (by their Lehmer code), so
the orders that begin alike are neighbours.  A set's removal at a step covers
one run of neighbours for each beginning that leads there.  Its count is added
where a run begins and taken off where it ends, and a running sum over all
orders gives the totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import hashed_words
from panelkit.session import materialize, ship_package

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_MEASURES = ("words", "distinct_words", "capitals", "characters", "marks")


#: Four usual filters over the measures of a text; each is true for a text that fails it.
QUALITY_RULES = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * characters",
    "D": "marks > 0",
}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = np.zeros(256, dtype=np.int64)
    kinds[0x80:0xC0] = 1
    kinds[ord("A"):ord("Z") + 1] = 2
    kinds[list(b"#$%&*|")] = 3
    for batch in batches:
        texts = batch.column("text")
        found = []
        for text, (_, words, _, _) in zip(texts, hashed_words(texts)):
            data = text.as_buffer() or b""
            inner, capitals, marks = np.bincount(kinds[np.frombuffer(data, dtype=np.uint8)], minlength=4)[1:]
            found.append((len(words), len(np.unique(words)), capitals, len(data) - inner, marks, sha256(data).digest()))
        columns = list(zip(*found)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [*[c for c, name in zip(batch.columns, batch.schema.names) if name != "text"],
             *[pa.array(c, pa.int64()) for c in columns[:5]], pa.array(columns[5], pa.binary())],
            [*[name for name in batch.schema.names if name != "text"], *_MEASURES, "same"])


def removal_runs(fails: int, filters: int) -> list[tuple[int, int, int]]:
    """Where a document that fails a set of filters (a bit mask) is removed: step, first order, end.

    Bit i stands for the i-th filter.  Orders are numbered lexicographically and
    steps from 0.
    """
    passed = [i for i in range(filters) if not fails >> i & 1]
    runs = []
    for step in range(min(len(passed) + 1, filters)):
        width = factorial(filters - 1 - step)
        for first in permutations(passed, step):
            rest = [i for i in range(filters) if i not in first]
            start = sum(sum(later < one for later in range(filters) if later not in first[:k + 1]) * factorial(filters - 1 - k)
                        for k, one in enumerate(first))
            runs.extend((step, start + place * width, start + (place + 1) * width) for place, i in enumerate(rest) if fails >> i & 1)
    return runs


def order_totals(counts: pd.DataFrame, names: Sequence[str]) -> pd.DataFrame:
    """All orders and steps for one part, from its counts per failed set: columns fails, n, good and toxic."""
    n, orders = len(names), factorial(len(names))
    ends = np.zeros((3, n, orders + 1), dtype=np.int64)
    for fails, *amounts in counts[["fails", "n", "good", "toxic"]].itertuples(index=False):
        for step, start, end in removal_runs(int(fails), n):
            ends[:, step, start] += amounts
            ends[:, step, end] -= amounts
    removed, good, toxic = ends.cumsum(axis=2)[:, :, :orders].transpose(0, 2, 1)
    letters = np.array(list(permutations(range(n))))
    fails, amount = counts["fails"].to_numpy(), counts["n"].to_numpy()
    failing = np.array([amount[fails >> i & 1 == 1].sum() for i in range(n)])
    alone = np.array([amount[fails == 1 << i].sum() for i in range(n)])
    everywhere = np.bincount(letters.ravel(), removed.ravel(), n).astype(np.int64)
    table = {"kept": amount.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing[letters] - removed,
             "unique_fails": alone[letters], "good_lost": good, "toxic_lost": toxic, "shapley": everywhere[letters]}
    return pd.DataFrame({"filter_order": np.repeat(["".join(names[i] for i in order) for order in letters], n),
                         "step": np.tile(np.arange(1, n + 1), orders)} | {c: table[c].ravel() for c in _COUNTS})


def filter_audit(docs: DataFrame, labels: DataFrame, rules: Mapping[str, str] = QUALITY_RULES, duplicates: str | None = "E",
                 id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What every filter removes at every step of every order, for each part of the documents.

    ``rules`` maps one-letter names to conditions that are true where a document
    fails (null: it passes), over its text's words, distinct_words, capitals (A to
    Z), characters and marks (``#$%&*|``).  Words are runs of bytes other than
    space and tab to carriage return.  The filter named by
    ``duplicates`` fails a text that a smaller id also has, anywhere in the
    table, whatever other filters remove.  A missing text counts as an empty one,
    a missing part as an empty name, and of rows that share text and id none is a
    duplicate of the other.  A row without an id is one if any row with the same text
    has an id.  ``labels`` has ``quality`` and ``toxic`` (1: yes) by id; repeated
    rows count once.

    One row per part, filter_order and step (whose filter is that letter of the
    order), with long counts: kept after the step, removed in it, redundant
    (failing, removed before), unique_fails (failing this filter alone),
    good_lost and toxic_lost (removed here with that label) and shapley (what the
    filter removes, summed over all orders).  No documents give no rows.
    """
    ship_package(docs.sparkSession)
    names = [*rules, *([duplicates] if duplicates else [])]
    mask = reduce(lambda a, b: a + b, [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(rules.values())], F.lit(0))
    measured = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                           F.col(text_col).cast("string").alias("text")).mapInArrow(
        _measure, "id bigint, part string, " + ", ".join(f"{c} bigint" for c in _MEASURES) + ", same binary")
    judged = materialize(measured.select("id", "part", mask.alias("fails"), "same"))
    if duplicates:
        # Joined by id as well, so the rows of a frequent text spread over all tasks.
        first = judged.groupBy("same").agg(F.min("id").alias("first"))
        judged = (judged.join(first.withColumnRenamed("same", "_same"), F.col("id").eqNullSafe(F.col("first")) & (F.col("same") == F.col("_same")), "left")
                  .withColumn("fails", F.col("fails") + F.when(F.col("_same").isNull(), 1 << len(rules)).otherwise(0)))
    known = labels.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    counts = judged.select("id", "part", "fails").join(known, "id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), amount("good"), amount("toxic"))

    def totals(key, part):
        return order_totals(part, names).assign(part=key[0])

    # A part has at most one row for each set of filters here.
    return counts.groupBy("part").applyInPandas(
        totals, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _COUNTS))
