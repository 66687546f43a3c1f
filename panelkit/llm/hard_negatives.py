"""Hard negatives for contrastive training: wrong answers nearly as close to an anchor as its positives.

Every vector is turned by one random rotation and reduced to the signs of its
components.  With the code goes its alignment: the inner product of the unit
vector and the unit vector that the signs stand for.  Counting common bits gives
an anchor's product with a code, and from it an estimate of the true inner
product.  What the code leaves out is at right angles to it, so the Cauchy-Schwarz
inequality bounds the estimate's error, without any chance of a miss.  Only
pairs whose interval can still matter are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.groups import sorted_groups
from panelkit.llm.vector_search import scaled_components
from panelkit.session import ship_package, write_table

#: Vectors and anchors that one comparison holds.
BLOCK_VECTORS, BLOCK_ANCHORS = 8192, 512
#: Bits for each component of an anchor when common bits are counted.
ANCHOR_BITS = 4
SEED = 20240607


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    short = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, short))), axis=1).view(np.uint64)


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's signs after the rotation, its length, and its alignment with its signs."""
    turned = vectors @ rotation(vectors.shape[1])
    lengths = np.sqrt((turned * turned).sum(axis=1))
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]) / np.where(lengths > 0, lengths, 1)
    return _packed(turned > 0), lengths, alignment


def intervals(anchors: np.ndarray, codes: np.ndarray, lengths: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of every anchor's inner product with every coded vector."""
    width = anchors.shape[1]
    turned = anchors @ rotation(width)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << ANCHOR_BITS) - 1), 1e-12)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    common = np.zeros((len(anchors), len(codes)), dtype=np.uint32)
    for bit in range(ANCHOR_BITS):
        plane = _packed(levels >> bit & 1)
        for word in range(codes.shape[1]):
            common += np.left_shift(np.bitwise_count(plane[:, word, None] & codes[None, :, word]), bit, dtype=np.uint32)
    ones = np.bitwise_count(codes).sum(axis=1)
    rounded = low + step * levels
    # The product with signs of +1 and -1, scaled to a vector of length one.
    along = common * (2 * step / np.sqrt(width)) + (2 * low * ones - rounded.sum(axis=1, keepdims=True)) / np.sqrt(width)
    blur = np.sqrt(((turned - rounded) ** 2).sum(axis=1, keepdims=True))
    own = np.sqrt((turned * turned).sum(axis=1, keepdims=True))
    reach = np.maximum(np.abs(along) - blur, 0)
    np.sqrt(np.maximum(own ** 2 - reach ** 2, 0), out=reach)
    reach *= np.sqrt(np.maximum(1 - alignment ** 2, 0)) * lengths
    reach += (alignment * lengths) * blur + 1e-6 * own * lengths + 1e-6
    along *= alignment * lengths
    return along - reach, along + reach


def _highest(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores; ties go to the smaller id."""
    at = np.arange(len(scores))
    if len(at) > count:
        at = np.flatnonzero(scores >= np.partition(scores, len(at) - count)[len(at) - count])
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def _scored(anchor: np.ndarray, vectors: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some vectors' places and integer inner products with one anchor."""
    return at, np.rint(vectors[at] @ anchor).astype(np.int64)


def nearest_of_label(anchors: dict, vectors: dict, count: int) -> Iterator[tuple]:
    """The anchors' highest scores among a block's vectors of the same label: anchor, None, None, vector and score."""
    for label in np.unique(anchors["label"]):
        mine, theirs = np.flatnonzero(anchors["label"] == label), np.flatnonzero(vectors["label"] == label)
        if not len(theirs):
            continue
        low, high = intervals(anchors["vector"][mine], *(vectors[c][theirs] for c in ("code", "length", "alignment")))
        low[anchors["id"][mine, None] == vectors["id"][theirs]] = -np.inf
        if len(theirs) > count:
            # So many are at least as high, so nothing below can be among the highest.
            high[high < np.partition(low, len(theirs) - count, axis=1)[:, [len(theirs) - count]]] = -np.inf
        for row, likely in zip(mine, high):
            at, scores = _scored(anchors["vector"][row], vectors["vector"], theirs[(likely > -np.inf) & (vectors["id"][theirs] != anchors["id"][row])])
            for k in _highest(vectors["id"][at], scores, count):
                yield anchors["id"][row], None, None, vectors["id"][at[k]], scores[k]


def highest_in_range(anchors: dict, vectors: dict, count: int, shares: tuple[int, int]) -> Iterator[tuple]:
    """For each positive of each anchor, the highest scores of other labels within a share of the positive's."""
    low, high = intervals(anchors["vector"], vectors["code"], vectors["length"], vectors["alignment"])
    for row, (ids, positives) in enumerate(zip(anchors["positive_ids"], anchors["positive_scores"])):
        least, most = (share * positives for share in shares)
        likely = (vectors["label"] != anchors["label"][row]) & (100 * high[row] >= least.min()) & (100 * low[row] <= most.max())
        at, scores = _scored(anchors["vector"][row], vectors["vector"], np.flatnonzero(likely))
        for i, positive in enumerate(ids):
            fit = np.flatnonzero((100 * scores >= least[i]) & (100 * scores <= most[i]))
            for k in fit[_highest(vectors["id"][at[fit]], scores[fit], count)]:
                yield anchors["id"][row], positive, positives[i], vectors["id"][at[k]], scores[k]


def _matrix(column: pa.ChunkedArray, width: int, kind) -> np.ndarray:
    column = pa.concat_arrays(column.chunks)
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), dtype=kind)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _encode(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code, length, alignment = sign_codes(_matrix(pa.chunked_array([batch.column("vector")]), width, np.float64))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(code.view(np.int64)), pa.list_(pa.int64())), pa.array(length), pa.array(alignment)],
                    [*batch.schema.names, "code", "length", "alignment"])

    return run


def _compare(coded: DataFrame, asked: DataFrame, width: int, search, schema: str) -> DataFrame:
    """``search`` over every block of anchors with every block of vectors."""
    counts = coded.count(), asked.count()
    blocks, groups = -(-counts[0] // BLOCK_VECTORS) or 1, -(-counts[1] // BLOCK_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    none = F.array().cast("array<bigint>")
    both = coded.select("id", "label", "vector", "code", "length", "alignment", none.alias("positive_ids"), none.alias("positive_scores"))
    mine = asked.select("id", "label", "vector", none.alias("code"), F.lit(0.0).alias("length"), F.lit(0.0).alias("alignment"),
                        "positive_ids", "positive_scores")
    dealt = (both.select("*", F.lit(False).alias("asks"), one(blocks).alias("block"), every(groups).alias("group"))
             .union(mine.select("*", F.lit(True).alias("asks"), every(blocks).alias("block"), one(groups).alias("group"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["block", "group"]):
            asks = group.column("asks").to_numpy()
            if asks.all() or not asks.any():
                continue
            sides = []
            for part in (group.filter(pa.array(asks)), group.filter(pa.array(~asks))):
                side = {c: part.column(c).to_numpy() for c in ("id", "length", "alignment", "label", "positive_ids", "positive_scores")}
                side["vector"] = _matrix(part.column("vector"), width, np.float64)
                side["code"] = _matrix(part.column("code"), -(-width // 64), np.int64).view(np.uint64)
                sides.append(side)
            found = list(search(*sides))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)],
                                                 ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return (dealt.repartition(blocks * groups, "block", "group").sortWithinPartitions("block", "group").mapInArrow(run, schema))


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95),
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of floor(scale * x); ties go to the smaller id.  An
    anchor's positives are the highest-scoring other rows of its label.  For each
    of them come the highest-scoring rows of other labels whose score is from
    ``shares[0]`` to ``shares[1]`` percent of the positive's, ranked from 1: higher ones may
    be mislabelled positives, lower ones teach little.  ``anchors`` are rows of
    ``vectors``.  Rows without id or label, and those whose vector is null or holds
    a null or non-finite component, take no part; shorter vectors count as filled up
    with zeros, and of rows with one id each stands for itself among the candidates.  Every
    vector is compared with every anchor.  Sums must stay below 2**53.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                                  scaled_components(F.col(vector_col), scale).alias("vector")).where(
        "id is not null and label is not null and vector is not null")
    width = max(1, usable(vectors).agg(F.max(F.size("vector"))).first()[0] or 1)
    coded = write_table(usable(vectors).mapInArrow(
        _encode(width), "id bigint, label bigint, vector array<bigint>, code array<bigint>, length double, alignment double"), spark, "sign-codes")
    asked = usable(anchors).dropDuplicates(["id"])
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"
    none = F.array().cast("array<bigint>")
    near = _compare(coded, asked.select("*", none.alias("positive_ids"), none.alias("positive_scores")), width,
                    lambda a, v: nearest_of_label(a, v, positives), schema)
    chosen = _first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("found_id", "score"))).alias("chosen"))
    pairs = write_table(asked.join(chosen, "id").select(
        "id", "label", "vector", F.col("chosen.found_id").alias("positive_ids"), F.col("chosen.score").alias("positive_scores")), spark, "anchor-positives")
    found = _compare(coded, pairs, width, lambda a, v: highest_in_range(a, v, negatives, shares), schema)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
