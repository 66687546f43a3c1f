import datetime as dt
import math

from pyspark.sql import functions as F

from panelkit.functions.cleaning import MISSING_TOKENS, lenient_date, lenient_double, null_missing
from panelkit.operators.quality import panel_quality_report
from tests.panel_fixture import raw_panel, typed_panel


def test_numbers_parse_leniently(spark):
    cells = ["12", " 12 ", "1234.0", "-3.5", "+2", "1e3", ".5", "1,204", "n.d.", "12 345",
             "approx. 40", "?", "NaN", "inf", "Infinity", "1e999", "0x10", "1d", "", None, "NA"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r["c"]: r["v"] for r in df.select("c", lenient_double("c").alias("v")).collect()}
    assert got["12"] == 12.0 and got[" 12 "] == 12.0 and got["1234.0"] == 1234.0
    assert got["-3.5"] == -3.5 and got["+2"] == 2.0 and got["1e3"] == 1000.0 and got[".5"] == 0.5
    for junk in ["1,204", "n.d.", "12 345", "approx. 40", "?", "NaN", "inf", "Infinity", "1e999",
                 "0x10", "1d", "", "NA"]:
        assert got[junk] is None, junk


def test_dates_need_exact_calendar_days(spark):
    cells = ["2021-01-03", "2021-02-30", "2020-02-29", "30.06.2021", "TBD", "not-a-date", "",
             "2021-1-3", " 2021-01-03"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r["c"]: r["d"] for r in df.select("c", lenient_date("c").alias("d")).collect()}
    assert got["2021-01-03"] == dt.date(2021, 1, 3)
    assert got["2020-02-29"] == dt.date(2020, 2, 29)
    assert all(got[c] is None for c in cells if c not in ("2021-01-03", "2020-02-29"))


def test_tokens_are_case_sensitive_and_untrimmed(spark):
    cells = MISSING_TOKENS + ["na", " NA", "Null "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r["c"]: r["v"] for r in df.select("c", null_missing("c").alias("v")).collect()}
    assert all(got[t] is None for t in MISSING_TOKENS)
    assert got["na"] == "na" and got[" NA"] == " NA" and got["Null "] == "Null "


def test_typing_keeps_every_row(spark):
    typed = typed_panel(spark)
    assert typed.count() == 9
    dune = typed.where(F.col("location") == "Dune").collect()
    assert sorted((r["date"] is None) for r in dune) == [False, True]
    world = typed.where(F.col("iso_code") == "ALL").first()
    assert world["continent"] is None


def test_quality_counts_add_up(spark):
    report = panel_quality_report(raw_panel(spark)).collect()
    assert len(report) == 31
    for r in report:
        assert r["null_cells"] + r["token_cells"] + r["invalid_cells"] + r["valid_cells"] == 9
    by_name = {r["column_name"]: r for r in report}
    assert by_name["date"]["invalid_cells"] == 1
    assert by_name["total_deaths"]["token_cells"] == 3  # 'NA' and two empty cells
    assert by_name["continent"]["token_cells"] == 1
    assert not math.isnan(by_name["iso_code"]["valid_cells"])


def test_csv_export_reads_as_text(spark, tmp_path):
    from panelkit.sources.csv_export import read_csv_export
    from panelkit.sources.panel import type_panel
    from tests.panel_fixture import F1_CSV
    # made-up rows; one quoted cell holds a thousands separator
    path = tmp_path / "export.csv"
    path.write_text(F1_CSV.replace("AAA,North,Alda,2021-01-03,100,", 'AAA,North,Alda,2021-01-03,"1,100",') + "\n")
    typed = type_panel(read_csv_export(spark, str(path)))
    rows = typed.collect()
    assert len(rows) == 9
    first = [r for r in rows if r["iso_code"] == "AAA" and r["date"] and r["date"].day == 3][0]
    assert first["total_cases"] is None  # "1,100" is not a decimal number
    cora = [r for r in rows if r["location"] == "Cora"][0]
    assert cora["total_deaths"] is None and cora["population"] == 0.0


def test_number_parse_is_written_once_for_all_columns(spark):
    from panelkit.sources.panel import NUMERIC_COLUMNS, TYPED_PANEL_SCHEMA, type_panel
    # made-up cells: each column holds its own position, some of them spoilt
    cells = {c: {3: "1d", 5: "1e999", 7: ""}.get(i, f" {i}.5 ") for i, c in enumerate(NUMERIC_COLUMNS)}
    raw = raw_panel(spark).limit(1).withColumns({c: F.lit(v) for c, v in cells.items()})
    typed = type_panel(raw)
    assert typed.schema == TYPED_PANEL_SCHEMA
    row = typed.first()
    assert [row[c] for c in NUMERIC_COLUMNS] == [None if i in (3, 5, 7) else i + 0.5 for i in range(len(NUMERIC_COLUMNS))]
    # One pattern for numbers and one for dates: spelled out for every column, they make slow code.
    plan = type_panel(raw_panel(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 2
