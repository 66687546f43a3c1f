"""panelkit: panel-data analytics on Spark.

A panel is a table with one row per reporting unit and date.  The library
types a raw text export, answers per-unit and per-date questions about it,
summarises distributions, clusters the units and builds a similarity graph
between them.  Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
