"""Jobs: each reads the tables of a source folder, runs one analysis and
returns its result as a DataFrame.  They take ``(spark, source_dir)`` plus
keyword parameters with the dashboard's defaults."""
