"""Ready-to-run jobs over a folder of the relay's tables.

Every job is a function ``(spark, folder) -> DataFrame``: it reads the tables it
needs from ``folder``, runs on Spark, writes any outputs the job is for below
the session's checkpoint folder, and returns its result as a DataFrame.  Where a
job's result can be stated in SQL, the module carries that statement as a
constant (DuckDB dialect, tables as views of the same names) for testing.
"""
