"""Small hand-made panels used by the unit tests (all rows are invented)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.panel import PANEL_COLUMNS, RAW_PANEL_SCHEMA, type_panel

# A dirty panel: a gap in a cumulative series, a zero and a missing population,
# an NA token, a bad date and a roll-up row (continent empty).
F1_CSV = """iso_code,continent,location,date,total_cases,new_cases,total_deaths,population,human_development_index
AAA,North,Alda,2021-01-03,100,100,1,1000000,0.900
AAA,North,Alda,2021-01-10,300,200,,1000000,0.900
AAA,North,Alda,2021-01-17,,0,4,1000000,
BBB,North,Brin,2021-01-03,0,0,0,500000,0.904
BBB,North,Brin,2021-01-10,200,200,2,500000,0.904
CCC,South,Cora,2021-01-10,50,50,NA,0,0.880
DDD,South,Dune,2021-01-10,10,10,0,,0.840
DDD,South,Dune,not-a-date,99,,,,0.840
ALL,,World,2021-01-10,560,460,2,2000000,0.881"""


def raw_rows(csv_text: str) -> list[tuple]:
    lines = csv_text.strip().splitlines()
    header = lines[0].split(",")
    out = []
    for line in lines[1:]:
        cells = dict(zip(header, line.split(",")))
        out.append(tuple(cells.get(c) for c in PANEL_COLUMNS))
    return out


def raw_panel(spark: SparkSession, csv_text: str = F1_CSV) -> DataFrame:
    return spark.createDataFrame(raw_rows(csv_text), RAW_PANEL_SCHEMA)


def typed_panel(spark: SparkSession, csv_text: str = F1_CSV) -> DataFrame:
    return type_panel(raw_panel(spark, csv_text))
