"""Benchmark items inside documents, by size-partitioned MinHash containment.

An item is looked up by its MinHash values, the smallest hashes among its word
shingles, in the full shingles of every document.  This asymmetric use finds a
short item in a document of any length, where comparing two equal sketches
would fail: the item's share of a long document's sketch is next to nothing.
Items are partitioned by size, and each partition takes as many minima as its
largest item needs, so that a document that contains the required share of an
item always meets one.  Documents met this way are compared on all shingles.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize

#: Rows of two or three numbers that may be broadcast, about 24 MB; beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000


def word_shingles(text: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; a shorter text is one run, an empty one none.

    Words are runs of letters and digits in lower case, so that changes of
    punctuation, line breaks and case do not hide a passage.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    runs = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - length, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(length))))
    # The one-element array binds the words, so that they are split once and not for each run.
    hashes = F.element_at(F.transform(F.array(words), runs), 1)
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[\p{L}\p{N}]"), hashes)


def _word_count(text: Column) -> Column:
    return F.size(F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " "))


def _small(df: DataFrame) -> DataFrame:
    """Marked for broadcast if a count proves it small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", shingle: int = 5,
                      containment: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of whose distinct shingles it contains the given share or more.

    Returns ``doc_id, item_id, item_shingles, common_shingles``, once for each
    pair.  Texts that are null or have no letters or digits match nothing.  An item
    of fewer words than a shingle is one run, which matches wherever a document has it.
    Rows that repeat an id count as one document or item; rows without an id
    cannot be named and are left out.
    """
    known = (items.where(F.col(item_id_col).isNotNull())
             .select(F.col(item_id_col).cast("bigint").alias("item_id"),
                     F.explode(word_shingles(F.col(item_text_col), shingle)).alias("shingle")).distinct())
    known = materialize(known)
    # Documents are also cut into runs as short as the shortest items, for the few lengths that occur.
    short = [r["n"] for r in items.where(F.col(item_text_col).rlike(r"[\p{L}\p{N}]")).select(
        _word_count(F.col(item_text_col)).alias("n")).where(F.col("n") < shingle).distinct().collect()]
    runs = lambda text: F.concat(*(word_shingles(text, n) for n in [shingle, *sorted(short)]))
    # Sizes are rounded up to a power of two: the upper bound of the item's partition.
    sets = known.groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
    bound = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles").cast("double"))))
    minima = F.floor(bound * (1 - containment) + 1e-9).cast("int") + 1
    wanted = materialize(sets.select("item_id", F.explode(F.slice("shingles", F.lit(1), minima)).alias("shingle")))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("doc_id"),
                                                         F.col(text_col).alias("text"))
    candidates = materialize(
        texts.select("doc_id", F.explode(runs(F.col("text"))).alias("shingle"))
        .join(_small(wanted), "shingle").select("doc_id", "item_id").distinct())
    met = _small(candidates.select("doc_id").distinct())
    common = (texts.join(met, "doc_id").select("doc_id", F.explode(runs(F.col("text"))).alias("shingle"))
              .join(_small(known), "shingle").distinct()
              .groupBy("doc_id", "item_id").agg(F.count("*").alias("common_shingles")))
    sizes = known.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    return (common.join(candidates, ["doc_id", "item_id"], "left_semi").join(sizes, "item_id")
            .where(F.col("common_shingles") >= F.col("item_shingles") * containment - 1e-9)
            .select("doc_id", "item_id", "item_shingles", "common_shingles"))
