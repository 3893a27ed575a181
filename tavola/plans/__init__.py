"""The reports: DataFrame functions plus jobs that read a table folder.

Each report is a function from input DataFrames to a result DataFrame, built
only from Spark built-ins, and a ``*_job(spark, base)`` function that reads the
tables under ``base`` and calls it.  Where a report's result can be stated in
plain SQL, the module also carries that SQL (DuckDB dialect, over views named
after the tables) as an independent statement of the expected rows; the tests
compare the two.
"""
