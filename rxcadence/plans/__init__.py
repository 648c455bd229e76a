"""Ready-made batch jobs.

Each job takes a session and the folder of the input tables and returns its result. Jobs that save
something also take an `output_dir`. The `*_sql` modules state the same results in plain DuckDB
SQL, as an independent definition for the tests.
"""
