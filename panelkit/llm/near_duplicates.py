"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document's sketch holds, for each register, the smallest of exponentially
distributed values that its shingles draw there, truncated to exponentially
spaced levels.  Sketches of similar sets agree in many registers, so documents
that agree in a whole band of registers become candidates.  Inside such a
bucket a likelihood ratio over all registers of two documents, given their set
sizes, discards the pairs that are clearly too different; the others are
compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.groups import sorted_groups
from panelkit.llm.words import hashed_words, mix, shingle_set
from panelkit.operators.components import connected_components
from panelkit.session import ship_package, write_table

REGISTERS = 256
#: Neighbouring register levels differ by this factor.
LEVEL_BASE = 1.001
#: Candidate pairs whose registers are e**SLACK times likelier under some lower similarity are dropped.
SLACK = 14.0
#: The most documents of a bucket that one comparison holds at a time, for each of its two sides.
BLOCK_DOCS = 1000
#: A pair right at the threshold shares no band with at most this probability.
MISS = 1e-8


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of hashed shingles.

    Each shingle draws an ascending series of exponential values and a random
    register for each.  Values are drawn until no later one can lower a register.
    """
    lowest = np.full(REGISTERS, np.inf)
    reached = np.zeros(len(shingles))
    drawn = 0
    draws = int(REGISTERS * (np.log(REGISTERS) + 3) / len(shingles)) + 1
    while True:
        steps = np.arange(drawn, drawn + draws, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(shingles[:, None] + steps)
        values = -np.log(((random >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52)
        np.cumsum(values, axis=1, out=values)
        values += reached[:, None]
        np.minimum.at(lowest, (random & np.uint64(REGISTERS - 1)).astype(np.intp).ravel(), values.ravel())
        reached = values[:, -1]
        drawn += draws
        if lowest.max() <= reached.min():
            break
        draws = max(1, draws // 2)
    levels = np.floor(12000 - np.log(lowest) / np.log(LEVEL_BASE))
    return np.clip(levels, 0, 65535).astype(np.uint16)


def band_width(threshold: float) -> int:
    """The widest band with which a pair at the threshold is missed with probability MISS at most."""
    fits = [r for r in range(1, 33) if (1 - threshold ** r) ** (REGISTERS // r) <= MISS]
    return max(fits, default=1)


def plausible(own: np.ndarray, own_size: int, others: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which other sketches may belong to sets of at least the threshold's similarity.

    The counts of larger, equal and smaller registers follow a trinomial law
    given by the set sizes and the similarity.  Its likelihood at the threshold
    is compared with the highest that the counts allow.
    """
    equal = (others == own).sum(axis=1)
    less = (others < own).sum(axis=1)
    counts = np.stack([less, equal, REGISTERS - equal - less], axis=1).astype(float)
    share = own_size / (own_size + sizes)
    law = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (LEVEL_BASE - 1) / LEVEL_BASE) / np.log(LEVEL_BASE)
    above, below = law(share - (1 - share) * threshold), law(1 - share - share * threshold)
    expected = np.stack([above, np.maximum(1 - above - below, 1e-9), below], axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(counts > 0, counts * np.log(counts / (REGISTERS * expected)), 0).sum(axis=1)
    fits = np.minimum(sizes, own_size) >= threshold * np.maximum(sizes, own_size) * (1 - 1e-12)
    return fits & ((equal >= REGISTERS * expected[:, 1]) | (ratio <= SLACK))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs with ``percent`` similarity or more would.

    Searches breadth first: a set is compared only with those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([sketch(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    elements = [flat[end - size:end] for end, size in zip(ends, sizes)]
    marked = np.zeros(int(flat.max()) + 1, dtype=np.int64)
    rest, links = np.arange(len(sets)), []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            likely = np.flatnonzero(plausible(sketches[one], sizes[one], sketches[rest], sizes[rest], percent / 100))
            if not len(likely):
                continue
            near = rest[likely]
            marked[elements[one]] = 1
            starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
            common = np.add.reduceat(marked[np.concatenate([elements[k] for k in near])], starts)
            marked[elements[one]] = 0
            linked = 100 * common >= percent * (sizes[near] + sizes[one] - common)
            links.extend((one, int(k)) for k in near[linked])
            queue.extend(near[linked].tolist())
            rest = np.delete(rest, likely[linked])
    return links


def _describe(length: int, rows_per_band: int):
    bands = REGISTERS // rows_per_band
    salt = np.arange(bands, dtype=np.uint64) << np.uint64(32)
    weights = mix(np.arange(1, rows_per_band + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, keys = [], [], [], []
            for _, words, _, _ in hashed_words(batch.column(1), lower=True):
                found = shingle_set(words, length)
                sizes.append(len(found))
                first.append(mix(found).sum(dtype=np.uint64))
                second.append(mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64))
                if len(found):
                    levels = sketch(found)[:bands * rows_per_band].reshape(bands, rows_per_band)
                    keys.append(mix((levels * weights).sum(axis=1, dtype=np.uint64) + salt).view(np.int64))
                else:
                    keys.append(np.empty(0, dtype=np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(first, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(second, dtype=np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
            ], ["id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _compare(length: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "side", "other"]):
            ids = group.column("id").to_numpy()
            sets = [shingle_set(words, length) for text in group.column("text").chunks
                    for _, words, _, _ in hashed_words(text, lower=True)]
            whole = [k for k, s in enumerate(sets) if len(s)]
            links = spanning_links([sets[k] for k in whole], percent) if len(whole) > 1 else []
            if links:
                ends = ids[np.array(whole)[np.array(links)]]
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Every document's near-duplicate group: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of distinct ``shingle``-word runs
    (A to Z lower-cased) overlap in ``percent`` of their union or more.  A text
    with fewer words is one run; one without words, or null, is linked with
    nothing.  ``component_id`` is the smallest id that links reach, and the
    document with that id is ``kept``.  Each row is judged by its own text, also
    where ids repeat; a row without id has no group, a null ``component_id``,
    and is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = write_table(texts.mapInArrow(
        _describe(shingle, band_width(percent / 100)),
        "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), spark, "sketches")
    named = described.where("id is not null and n_shingles > 0")
    # Copies need no comparison: the smallest id of each distinct set stands for them.
    classes = named.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    firsts = named.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    in_bands = firsts.select("id", F.explode("bands").alias("bucket"))
    # Buckets with the same members need to be looked at once only.
    buckets = (in_bands.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"))
               .where("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("n") / BLOCK_DOCS)
    members = (in_bands.join(buckets.select("bucket", "n"), "bucket")
               .withColumn("own", F.pmod(F.xxhash64("id"), blocks))
               .withColumn("across", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
               .select("id", "bucket", F.least("own", "across").alias("side"), F.greatest("own", "across").alias("other")))
    links = (texts.join(members, "id").repartition("bucket", "side", "other")
             .sortWithinPartitions("bucket", "side", "other")
             .mapInArrow(_compare(shingle, percent), "a bigint, b bigint"))
    found = connected_components(links)
    classes = (classes.join(found, F.col("first") == F.col("node"), "left")
               .select("set_a", "set_b", F.coalesce("component", "first").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (described.drop("bands").join(classes, ["set_a", "set_b"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    (component.isNull() | (component == F.col("id"))).alias("kept")))
