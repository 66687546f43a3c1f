"""What deliveries did, against applying them one after another."""

import pytest

from panelkit.operators.publish import set_aside
from panelkit.plans.panel_jobs import delivery_report_job
from panelkit.sources.panel import PANEL_COLUMNS, read_panel
from panelkit.sources.tables import read_corrections


def greatest(rows):
    return max(rows, key=lambda r: [(v is not None, v if v is not None else 0) for v in r])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_equals_replaying_the_deliveries(spark, request, folder):
    source = request.getfixturevalue(folder)
    at, cases = PANEL_COLUMNS.index("date"), PANEL_COLUMNS.index("new_cases")
    held, deliveries, undated = {}, {}, {}
    for r in read_panel(spark, source).select(*PANEL_COLUMNS).collect():
        if r["date"]:
            held.setdefault((r["iso_code"], r["date"]), []).append(tuple(r))
    held = {k: greatest(rows) for k, rows in held.items()}
    for when, number, *row in read_corrections(spark, source).select("delivered_at", "delivery_id", *PANEL_COLUMNS).collect():
        keys = deliveries.setdefault((when, number), {})
        undated[when, number] = undated.get((when, number), 0) + (row[at] is None)
        if row[at]:
            keys.setdefault((row[0], row[at]), []).append(tuple(row))
    expected, order = {}, sorted(deliveries)
    for turn, one in enumerate(order):
        later = set().union(*(deliveries[d] for d in order[turn + 1:]))
        out = dict(keys=len(deliveries[one]), added=0, changed=0, unchanged=0, changed_cells=0, new_cases_change=0.0, replaced_later=0, undated_rows=undated[one])
        for key, rows in deliveries[one].items():
            new, old = greatest(rows), held.get(key)
            cells = sum(a != b for a, b in zip(new, old)) if old else 0
            out["added" if old is None else "changed" if cells else "unchanged"] += 1
            out["changed_cells"] += cells
            out["new_cases_change"] += (new[cases] or 0) - ((old[cases] if old else 0) or 0)
            out["replaced_later"] += key in later
            held[key] = new
        expected[one] = out
    got = {(r["delivered_at"], r["delivery_id"]): {k: v for k, v in r.asDict().items() if k not in ("delivered_at", "delivery_id")}
           for r in delivery_report_job(spark, source).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())


def test_unusable_rows_are_set_aside_with_the_first_reason(spark, sf0001):
    panel, corrections = read_panel(spark, sf0001), read_corrections(spark, sf0001)
    known = {r[0] for r in panel.select("iso_code").distinct().collect()}
    reason = lambda r: "no date" if r["date"] is None else "no code" if r["iso_code"] is None else None if r["iso_code"] in known else "unknown code"
    expected = sorted(x for df in (panel, corrections) for x in map(reason, df.select("iso_code", "date").collect()) if x)
    assert sorted(r["reason"] for r in set_aside(panel, corrections).collect()) == expected
