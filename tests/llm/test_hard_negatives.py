"""Hard negatives against all scores computed at once."""

import math

import numpy as np
import pytest

from panelkit.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def mined(rows, anchors, positives=5, negatives=3):
    usable = [(i, np.floor(256 * np.array(v, dtype=float)).astype(int), label) for i, v, label, *_ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, va, la in usable:
        if a in anchors:
            scored = sorted((-int(va @ v), i, label) for i, v, label in usable if i != a)
            for p, positive, _ in [s for s in scored if s[2] == la][:positives]:
                fit = [(n, i) for n, i, label in scored if label != la and 50 * -p <= 100 * -n <= 95 * -p]
                out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:negatives], 1)}
    return out


def made(seed, n, width):
    """Invented vectors around few centres, with copies and ties."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    v = (centres[rng.integers(0, 4, n)] + rng.normal(size=(n, width)) * 0.7).astype(np.float32)
    v[n // 2:n // 2 + 5] = v[0]
    return [(i, v[i].tolist(), int(rng.integers(0, 3)), "clash") for i in range(n)]


@pytest.mark.parametrize("width,blocks", [(3, 8192), (64, 50), (70, 8192)])
def test_equals_all_scores(spark, monkeypatch, width, blocks):
    monkeypatch.setattr(hn, "BLOCK_VECTORS", blocks)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", min(blocks, 512))
    rows = made(width, 300, width)
    odd = [(1000, None, 1, ""), (1010, rows[0][1], None, ""), (1020, [float("nan")] * width, 1, ""), (1030, [None] * width, 1, ""), (1040, [0.0] * width, 2, "")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = [tuple(r) for r in hn.hard_negatives(df, df.where("vec_id % 10 = 0")).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == mined(rows + odd, {i for i, *_ in rows + odd if i % 10 == 0})


def test_intervals_hold_every_product():
    rng = np.random.default_rng(5)
    v, q = rng.integers(-900, 900, (400, 33)).astype(float), rng.integers(-900, 900, (50, 33)).astype(float)
    v[0] = 0
    q[1] = 0
    q[2] = v[3]
    low, high = hn.intervals(q, *hn.sign_codes(v))
    assert ((low <= q @ v.T) & (q @ v.T <= high)).all()
    # They are worth having: narrower than what lengths alone allow.
    assert (high - low).mean() < 1.5 * np.linalg.norm(q, axis=1).mean() * np.linalg.norm(v, axis=1).mean()


def test_empty_and_lonely(spark):
    df = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 2, "")], SCHEMA)
    assert hn.hard_negatives(df, df).count() == 0
    assert hn.hard_negatives(df.where("false"), df.where("false")).count() == 0
