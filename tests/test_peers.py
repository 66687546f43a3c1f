import numpy as np
import pytest

from panelkit.operators import peers
from panelkit.operators.peers import LIKENESS, OUTCOMES, peer_comparison

SCHEMA = "iso_code string, location string, continent string, " + ", ".join(f"{c} double" for c in (*LIKENESS, *OUTCOMES))


@pytest.mark.parametrize("block,n", [(4096, 60), (9, 60), (4096, 4), (4096, 1), (4096, 0)])
def test_peers_equal_all_distances(spark, monkeypatch, block, n):
    monkeypatch.setattr(peers, "BLOCK_UNITS", block)
    rng = np.random.default_rng(n)
    # Few different values make many ties; one attribute is constant.
    rows = [(f"U{k:02d}", f"unit {k}", "N", *map(float, rng.integers(0, 4, 3)), 1.0, *(None if rng.random() < 0.2 else float(x) for x in rng.integers(0, 99, 2))) for k in range(n)]
    odd = [("R", "roll-up", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("M", "gap", "N", None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    got = {r["iso_code"]: r for r in peer_comparison(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows}
    x = np.array([r[3:7] for r in rows]).reshape(-1, 4)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1) if n else x
    for k, row in enumerate(rows):
        order = sorted((round(float(np.sqrt(((z[k] - z[j]) ** 2).sum())), 9), rows[j][0], j) for j in range(n) if j != k)[:5]
        mine = got[row[0]]
        known = [rows[j][7] for *_, j in order if rows[j][7] is not None]
        assert mine["peers"] == [code for _, code, _ in order]
        assert mine["peer_cases_per_million"] == (pytest.approx(np.mean(known)) if known else None)
