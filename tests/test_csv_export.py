"""Loading comma-separated exports: odd cells, and headers that differ between files."""

import csv

from panelkit.plans.panel_jobs import csv_panel_load_job
from panelkit.sources.csv_export import read_csv_export
from panelkit.sources.panel import PANEL_COLUMNS

# Names made up for the test, with everything that a cell may hold.
NAMES = ["Plain", " both ends ", "two  spaces", "a, b", 'said "so"', '"', "back\\slash", 'end\\', "line\nbreak", "line\r\nbreak",
         'quote"\n,"mix', "Ünïts", "x" * 5000, "#comment", "'single'"]


def write(path, columns, rows, **options):
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator="\n", **options)
        out.writerow(columns)
        out.writerows([[row.get(c) for c in columns] for row in rows])


def test_cells_come_back_unchanged(spark, tmp_path):
    rows = [{"iso_code": f"C{i}", "location": name, "date": "2021-01-03", "population": i} for i, name in enumerate(NAMES)]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        write(tmp_path / f"{quoting}.csv", PANEL_COLUMNS, rows, quoting=quoting)
        got = read_csv_export(spark, str(tmp_path / f"{quoting}.csv")).collect()
        assert {r["iso_code"]: r["location"] for r in got} == {f"C{i}": name for i, name in enumerate(NAMES)}


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "an export"
    folder.mkdir()
    write(folder / "1.csv", ["iso_code", "location", "date", "total_cases"], [
        {"iso_code": "A", "location": "one\nname", "date": "2021-01-03", "total_cases": "5"}])
    write(folder / "2.csv", ["total_cases", 'more "or\nless"', "date", "location", "iso_code"], [
        {"iso_code": "B", "location": "two", "date": "2021-02-30", "total_cases": "1,204", 'more "or\nless"': "z"}])
    (folder / "3.csv").write_text("﻿iso_code,location,date\nC,NA\nD,,2021-01-04\n", encoding="utf-8")
    (folder / "4.csv").write_text("")
    got = {r["iso_code"]: (r["location"], str(r["date"]), r["total_cases"]) for r in csv_panel_load_job(spark, str(folder)).collect()}
    assert got == {"A": ("one\nname", "2021-01-03", 5.0), "B": ("two", "None", None), "C": (None, "None", None), "D": (None, "2021-01-04", None)}


def test_an_export_without_rows_is_an_empty_panel(spark, tmp_path):
    write(tmp_path / "empty.csv", PANEL_COLUMNS, [])
    assert read_csv_export(spark, str(tmp_path)).columns == PANEL_COLUMNS
    assert csv_panel_load_job(spark, str(tmp_path)).count() == 0
