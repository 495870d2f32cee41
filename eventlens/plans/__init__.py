"""The named jobs.  Each is a function of ``(spark, data_dir)`` returning a
DataFrame; ``data_dir`` holds one ``<table>.parquet`` per input table.  Job
parameters are keyword arguments whose defaults are the production values.

Where SQL can state a job's result independently, its module carries that SQL
as a constant named for what it computes (DuckDB dialect, tables as views of
the same names); the tests compare the job with it.
"""
