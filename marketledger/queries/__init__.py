"""Reports, jobs and streams, exposed as ``(spark, data_dir)`` functions that return a DataFrame.

``data_dir`` is a read-only directory of input tables. A query that runs a job creates a scratch
warehouse for it in the session's shared directory and returns the job's report.

Most queries have a matching ``<NAME>_SQL`` constant: a reference implementation in plain DuckDB
SQL over views named after the input tables. It is not designed to scale; the tests compare the
query's result against it.
"""
