"""Named, ready-to-run queries over a dataset folder.

Every public function takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write
to a new scratch folder and read the output back; the source dataset is never modified. Each
`*_sql` module provides equivalent DuckDB SQL, and the tests compare the results.
"""
