"""Predefined reports and jobs that run on a snapshot of the input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame; date-dependent queries also take
`as_of`. Queries that persist tables write to a new store in the shared directory and never modify
`data_dir`. Where a query has a DuckDB equivalent for the default `as_of`, the reference SQL is in
the corresponding `*_sql` module, and the tests compare the two results.
"""
